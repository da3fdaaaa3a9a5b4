-- Per group: distinct bank words used in its word rounds and bank words still unused.
WITH bank AS (SELECT DISTINCT id FROM words WHERE id IS NOT NULL),
used AS (
    SELECT r.group_id, count(DISTINCT r.word_id) AS used
    FROM rounds r WHERE r.round_type = 'word' AND r.word_id IN (SELECT id FROM bank)
    GROUP BY r.group_id
)
SELECT g.group_id, coalesce(u.used, 0) AS used, (SELECT count(*) FROM bank) - coalesce(u.used, 0) AS unused
FROM (SELECT DISTINCT id AS group_id FROM game_groups WHERE id IS NOT NULL) g
LEFT JOIN used u ON u.group_id = g.group_id
