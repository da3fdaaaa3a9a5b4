-- Per group: members, rounds, word rounds, share of word rounds complete, distinct authors.
WITH members AS (
    SELECT DISTINCT group_id, user_id FROM group_members WHERE group_id IS NOT NULL AND user_id IS NOT NULL
),
completion AS (
    SELECT r.id AS round_id, r.group_id,
           (SELECT count(*) FROM members m WHERE m.group_id = r.group_id) AS n,
           (SELECT count(*) FROM members m WHERE m.group_id = r.group_id
              AND EXISTS (SELECT 1 FROM submissions s WHERE s.round_id = r.id AND s.user_id = m.user_id)) AS sub,
           (SELECT count(*) FROM members m WHERE m.group_id = r.group_id
              AND EXISTS (SELECT 1 FROM votes v WHERE v.round_id = r.id AND v.voter_id = m.user_id)) AS vot
    FROM rounds r WHERE r.round_type = 'word'
),
stats AS (
    SELECT g.group_id,
           (SELECT count(*) FROM members m WHERE m.group_id = g.group_id) AS members,
           (SELECT count(*) FROM rounds r WHERE r.group_id = g.group_id) AS rounds,
           (SELECT count(*) FROM rounds r WHERE r.group_id = g.group_id AND r.round_type = 'word') AS word_rounds,
           (SELECT count(*) FROM completion c WHERE c.group_id = g.group_id AND c.n > 0 AND c.sub = c.n AND c.vot = c.n)
               AS complete,
           (SELECT count(DISTINCT s.user_id) FROM submissions s JOIN rounds r ON r.id = s.round_id
            WHERE r.group_id = g.group_id) AS authors
    FROM (SELECT DISTINCT id AS group_id FROM game_groups WHERE id IS NOT NULL) g
)
SELECT group_id, members, rounds, word_rounds,
       CASE WHEN word_rounds > 0 THEN complete / word_rounds END AS complete_share, authors
FROM stats
