-- Decision per join call in (ts, call_id) order, with the group its code names.
WITH calls AS (
    SELECT DISTINCT ON (call_id) call_id, actor_id, target_user_id, invite_code, ts
    FROM api_calls WHERE fn = 'join_group'
    ORDER BY call_id, received_at
),
codes AS (SELECT invite_code, count(*) AS holders, min(id) AS gid FROM game_groups GROUP BY invite_code),
pre AS (
    SELECT c.*, CASE WHEN k.holders = 1 THEN k.gid END AS group_id,
           CASE WHEN NOT coalesce(c.actor_id = c.target_user_id, false) THEN 'not_owner'
                WHEN k.holders IS NULL THEN 'unknown_code'
                WHEN k.holders > 1 THEN 'ambiguous_code' END AS pre_status
    FROM calls c LEFT JOIN codes k ON k.invite_code = c.invite_code
),
flagged AS (
    SELECT p.*, EXISTS (SELECT 1 FROM group_members m
                        WHERE m.group_id = p.group_id AND m.user_id = p.target_user_id
                          AND m.joined_at < p.ts) AS member_first
    FROM pre p
),
firsts AS (
    SELECT group_id, target_user_id, arg_min(call_id, (ts, call_id)) AS first_call
    FROM flagged WHERE pre_status IS NULL AND NOT member_first
    GROUP BY group_id, target_user_id
)
SELECT f.call_id, f.group_id,
       CASE WHEN f.pre_status IS NOT NULL THEN f.pre_status
            WHEN f.member_first OR x.first_call <> f.call_id THEN 'already_member'
            ELSE 'accepted' END AS status
FROM flagged f
LEFT JOIN firsts x ON x.group_id = f.group_id AND x.target_user_id = f.target_user_id
