-- Join and leave calls, one per call_id, accepted only when the caller acts on their own account.
WITH calls AS (
    SELECT DISTINCT ON (call_id) call_id, fn, actor_id, target_user_id
    FROM api_calls
    WHERE fn IN ('join_group', 'leave_group')
    ORDER BY call_id, received_at
)
SELECT call_id, fn, coalesce(actor_id = target_user_id, false) AS accepted
FROM calls
