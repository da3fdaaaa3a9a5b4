-- Rounds with a date after filling missing ones from the UTC creation date.
SELECT id, coalesce(round_date, CAST(timezone('UTC', created_at) AS DATE)) AS round_date,
       round_date IS NULL AS backfilled
FROM rounds
WHERE coalesce(round_date, CAST(timezone('UTC', created_at) AS DATE)) IS NOT NULL
