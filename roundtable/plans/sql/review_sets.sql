-- Per group, the ids of its seven newest word rounds, newest first; NULL when it has none.
WITH recent AS (
    SELECT group_id, recency, round_id
    FROM (SELECT group_id, id AS round_id,
                 row_number() OVER (PARTITION BY group_id ORDER BY created_at DESC NULLS LAST, id DESC) AS recency
          FROM rounds WHERE round_type = 'word' AND group_id IS NOT NULL)
    WHERE recency <= 7
),
sets AS (SELECT group_id, list(round_id ORDER BY recency) AS review_round_ids FROM recent GROUP BY group_id)
SELECT g.group_id, s.review_round_ids
FROM (SELECT DISTINCT id AS group_id FROM game_groups WHERE id IS NOT NULL) g
LEFT JOIN sets s ON s.group_id = g.group_id
