-- Newest round per group and game day, and the number of rounds that day.
SELECT group_id, round_date, round_id, round_type, rounds_that_day
FROM (SELECT group_id, round_date, id AS round_id, round_type,
             count(*) OVER (PARTITION BY group_id, round_date) AS rounds_that_day,
             row_number() OVER (PARTITION BY group_id, round_date ORDER BY created_at DESC NULLS LAST, id DESC) AS rn
      FROM rounds WHERE group_id IS NOT NULL AND round_date IS NOT NULL)
WHERE rn = 1
