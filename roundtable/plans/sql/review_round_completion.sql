-- Per review round: current members, members with a result, their summed scores, and completeness.
WITH members AS (
    SELECT DISTINCT group_id, user_id FROM group_members WHERE group_id IS NOT NULL AND user_id IS NOT NULL
),
r AS (SELECT id AS round_id, group_id FROM rounds WHERE round_type = 'review'),
first_results AS (
    SELECT round_id, user_id, score, total
    FROM (SELECT *, row_number() OVER (PARTITION BY round_id, user_id ORDER BY completed_at NULLS LAST, id) AS rn
          FROM review_completions WHERE round_id IS NOT NULL AND user_id IS NOT NULL)
    WHERE rn = 1
),
finished AS (
    SELECT f.round_id, count(*) AS finished, sum(f.score) AS score_sum, sum(f.total) AS total_sum
    FROM first_results f JOIN r ON r.round_id = f.round_id
    JOIN members m ON m.group_id = r.group_id AND m.user_id = f.user_id
    GROUP BY f.round_id
),
stats AS (
    SELECT r.round_id, r.group_id,
           (SELECT count(*) FROM members m WHERE m.group_id = r.group_id) AS members,
           coalesce(f.finished, 0) AS finished,
           CAST(coalesce(f.score_sum, 0) AS BIGINT) AS score_sum,
           CAST(coalesce(f.total_sum, 0) AS BIGINT) AS total_sum
    FROM r LEFT JOIN finished f ON f.round_id = r.round_id
)
SELECT round_id, group_id, members, finished, score_sum, total_sum,
       members > 0 AND finished = members AS complete
FROM stats
