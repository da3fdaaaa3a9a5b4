SELECT word_id, count(*) AS ref_count
FROM rounds
WHERE word_id IN (SELECT id FROM words WHERE id IS NOT NULL)
GROUP BY word_id
