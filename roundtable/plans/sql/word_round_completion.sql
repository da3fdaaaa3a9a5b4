-- Per word round: current members, members who submitted, members who voted, and completeness.
WITH members AS (
    SELECT DISTINCT group_id, user_id FROM group_members WHERE group_id IS NOT NULL AND user_id IS NOT NULL
),
r AS (SELECT id AS round_id, group_id FROM rounds WHERE round_type = 'word'),
stats AS (
    SELECT r.round_id, r.group_id,
           (SELECT count(*) FROM members m WHERE m.group_id = r.group_id) AS members,
           (SELECT count(*) FROM members m WHERE m.group_id = r.group_id
              AND EXISTS (SELECT 1 FROM submissions s WHERE s.round_id = r.round_id AND s.user_id = m.user_id)) AS submitted,
           (SELECT count(*) FROM members m WHERE m.group_id = r.group_id
              AND EXISTS (SELECT 1 FROM votes v WHERE v.round_id = r.round_id AND v.voter_id = m.user_id)) AS voted
    FROM r
)
SELECT round_id, group_id, members, submitted, voted,
       members > 0 AND submitted = members AND voted = members AS complete
FROM stats
