-- Each group's seven most recently created word rounds.
SELECT group_id, recency, round_id
FROM (SELECT group_id, id AS round_id,
             CAST(row_number() OVER (PARTITION BY group_id ORDER BY created_at DESC NULLS LAST, id DESC) AS INTEGER)
                 AS recency
      FROM rounds WHERE round_type = 'word' AND group_id IS NOT NULL)
WHERE recency <= 7
