-- Results per word round.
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
SELECT r.id AS round_id, r.group_id,
       (SELECT count(*) FROM submissions s WHERE s.round_id = r.id) AS submissions,
       (SELECT count(*) FROM submissions s WHERE s.round_id = r.id AND s.is_truth) AS truth_submissions,
       (SELECT count(*) FROM counted c WHERE c.round_id = r.id) AS counted_votes,
       (SELECT count(*) FROM counted c WHERE c.round_id = r.id AND c.is_truth) AS correct_guesses,
       (SELECT count(*) FROM counted c WHERE c.round_id = r.id AND NOT c.is_truth) AS fooled
FROM rounds r WHERE r.round_type = 'word'
