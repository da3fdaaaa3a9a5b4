-- Per player: distinct bank words given in any of their groups and bank words never met.
WITH bank AS (SELECT DISTINCT id FROM words WHERE id IS NOT NULL),
pairs AS (
    SELECT DISTINCT user_id, group_id FROM group_members WHERE user_id IS NOT NULL AND group_id IS NOT NULL
),
seen AS (
    SELECT p.user_id, count(DISTINCT r.word_id) AS seen
    FROM pairs p
    LEFT JOIN rounds r ON r.group_id = p.group_id AND r.round_type = 'word' AND r.word_id IN (SELECT id FROM bank)
    GROUP BY p.user_id
)
SELECT user_id, seen, (SELECT count(*) FROM bank) - seen AS unseen FROM seen
