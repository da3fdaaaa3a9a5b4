-- Per group: join calls resolved to it, accepted joins, and accepted joiners who wrote a
-- definition in one of its rounds at or after the accepted call.
WITH decisions AS (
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
),
calls AS (
    SELECT DISTINCT ON (call_id) call_id, target_user_id, ts
    FROM api_calls WHERE fn = 'join_group'
    ORDER BY call_id, received_at
),
joins AS (
    SELECT d.group_id, c.target_user_id AS user_id, c.ts AS joined
    FROM decisions d JOIN calls c ON c.call_id = d.call_id
    WHERE d.status = 'accepted'
),
per_group AS (
    SELECT group_id, count(*) AS join_calls, count(*) FILTER (WHERE status = 'accepted') AS accepted_joins
    FROM decisions WHERE group_id IS NOT NULL GROUP BY group_id
),
went_on AS (
    SELECT j.group_id, count(DISTINCT j.user_id) AS joiners_who_wrote
    FROM joins j
    WHERE EXISTS (SELECT 1 FROM submissions s JOIN rounds r ON r.id = s.round_id
                  WHERE r.group_id = j.group_id AND s.user_id = j.user_id AND s.created_at >= j.joined)
    GROUP BY j.group_id
)
SELECT g.group_id, coalesce(p.join_calls, 0) AS join_calls, coalesce(p.accepted_joins, 0) AS accepted_joins,
       coalesce(w.joiners_who_wrote, 0) AS joiners_who_wrote
FROM (SELECT DISTINCT id AS group_id FROM game_groups WHERE id IS NOT NULL) g
LEFT JOIN per_group p ON p.group_id = g.group_id
LEFT JOIN went_on w ON w.group_id = g.group_id
