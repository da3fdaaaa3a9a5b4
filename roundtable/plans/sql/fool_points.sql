-- Fooled voters and points per round and author of a fake.
WITH first_votes AS (
    SELECT round_id, voter_id, id, submission_id
    FROM (SELECT *, row_number() OVER (PARTITION BY round_id, voter_id ORDER BY created_at NULLS LAST, id) AS rn
          FROM votes)
    WHERE rn = 1
),
counted AS (
    SELECT v.round_id, v.voter_id, v.id AS vote_id, s.user_id AS author_id,
           coalesce(s.is_truth, false) AS is_truth, r.group_id, r.word_id, r.round_type
    FROM first_votes v
    JOIN rounds r ON r.id = v.round_id
    JOIN submissions s ON s.id = v.submission_id AND s.round_id = v.round_id
    WHERE v.voter_id <> s.user_id
)
SELECT group_id, round_id, author_id, count(*) AS fools, 2 * count(*) AS points
FROM counted WHERE NOT is_truth GROUP BY group_id, round_id, author_id
