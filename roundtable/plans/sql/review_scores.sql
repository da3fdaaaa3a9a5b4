-- Per review round: each player's earliest result counted once; perfect and invalid
-- results, and the mean accuracy of valid ones (0 < total, 0 <= score <= total).
WITH firsts AS (
    SELECT DISTINCT ON (round_id, user_id) round_id, user_id, score, total
    FROM review_completions
    WHERE round_id IS NOT NULL AND user_id IS NOT NULL
    ORDER BY round_id, user_id, completed_at NULLS LAST, id
),
review_rounds AS (SELECT id AS round_id, group_id FROM rounds WHERE round_type = 'review' AND id IS NOT NULL),
per_round AS (
    SELECT round_id, count(*) AS results,
           count(*) FILTER (WHERE total > 0 AND score >= 0 AND score <= total AND score = total) AS perfect,
           count(*) FILTER (WHERE NOT (total > 0 AND score >= 0 AND score <= total)) AS invalid,
           avg(CASE WHEN total > 0 AND score >= 0 AND score <= total THEN score / total END) AS mean_accuracy
    FROM firsts GROUP BY round_id
)
SELECT r.round_id, r.group_id, coalesce(p.results, 0) AS results, coalesce(p.perfect, 0) AS perfect,
       coalesce(p.invalid, 0) AS invalid, p.mean_accuracy
FROM review_rounds r LEFT JOIN per_round p ON p.round_id = r.round_id
