-- Memberships left after applying every valid leave call (own membership, joined at or before the call).
WITH calls AS (
    SELECT DISTINCT ON (call_id) call_id, actor_id, group_id, target_user_id, ts
    FROM api_calls WHERE fn = 'leave_group'
    ORDER BY call_id, received_at
),
valid AS (
    SELECT * FROM calls
    WHERE actor_id IS NOT NULL AND target_user_id IS NOT NULL AND actor_id = target_user_id AND group_id IS NOT NULL
)
SELECT m.id, m.group_id, m.user_id, m.joined_at
FROM group_members m
WHERE NOT EXISTS (SELECT 1 FROM valid v
                  WHERE v.group_id = m.group_id AND v.target_user_id = m.user_id
                    AND (m.joined_at IS NULL OR m.joined_at <= v.ts))
