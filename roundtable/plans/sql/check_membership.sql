-- Daily-challenge and completion calls, one per call_id, accepted when the caller is a member.
WITH calls AS (
    SELECT DISTINCT ON (call_id) call_id, fn, actor_id, group_id
    FROM api_calls
    WHERE fn IN ('ensure_daily_challenge', 'complete_challenge')
    ORDER BY call_id, received_at
)
SELECT c.call_id, c.fn,
       EXISTS (SELECT 1 FROM group_members m
               WHERE m.group_id = c.group_id AND m.user_id = c.actor_id) AS accepted
FROM calls c
