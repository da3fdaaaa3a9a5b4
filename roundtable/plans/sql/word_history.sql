-- Times each group was given each word, and the first time.
SELECT group_id, word_id, count(*) AS times_used, min(created_at) AS first_used
FROM rounds
WHERE round_type = 'word' AND group_id IS NOT NULL AND word_id IS NOT NULL
GROUP BY group_id, word_id
