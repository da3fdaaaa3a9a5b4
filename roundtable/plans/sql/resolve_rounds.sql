-- Completion calls with their status: not_member, round_not_found or ok, and the round's type.
WITH calls AS (
    SELECT DISTINCT ON (call_id) call_id, actor_id, group_id, round_id
    FROM api_calls
    WHERE fn = 'complete_challenge'
    ORDER BY call_id, received_at
),
flagged AS (
    SELECT c.*,
           EXISTS (SELECT 1 FROM group_members m
                   WHERE m.group_id = c.group_id AND m.user_id = c.actor_id) AS is_member,
           (SELECT r.round_type FROM rounds r WHERE r.id = c.round_id AND r.group_id = c.group_id) AS found_type,
           EXISTS (SELECT 1 FROM rounds r WHERE r.id = c.round_id AND r.group_id = c.group_id) AS found
    FROM calls c
)
SELECT call_id, group_id, round_id,
       CASE WHEN NOT is_member THEN 'not_member' WHEN NOT found THEN 'round_not_found' ELSE 'ok' END AS status,
       CASE WHEN is_member AND found THEN found_type END AS round_type
FROM flagged
