WITH reviews AS (
  SELECT id AS review_id, group_id, review_round_ids AS listed
  FROM rounds
  WHERE round_type = 'review' AND len(review_round_ids) > 0
), asked AS (
  SELECT review_id, group_id, CAST(unnest(range(1, len(listed) + 1)) AS INTEGER) AS position, unnest(listed) AS round_id
  FROM reviews
), covered AS (
  SELECT id AS round_id, min(word_id) AS word_id FROM rounds GROUP BY id
), bank AS (
  SELECT DISTINCT ON (id) id AS word_id, word, definition FROM words ORDER BY id, word, definition
)
SELECT review_id, group_id, position, round_id, word_id, word, definition
FROM asked LEFT JOIN covered USING (round_id) LEFT JOIN bank USING (word_id)
