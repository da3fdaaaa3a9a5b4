-- Per bank word: word rounds, counted votes, correct guesses and their share.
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
),
bank AS (SELECT id, min(word) AS word FROM words WHERE id IS NOT NULL GROUP BY id),
stats AS (
    SELECT b.id AS word_id, b.word,
           (SELECT count(*) FROM rounds r WHERE r.word_id = b.id AND r.round_type = 'word') AS rounds_used,
           (SELECT count(*) FROM counted c WHERE c.word_id = b.id AND c.round_type = 'word') AS counted_votes,
           (SELECT count(*) FROM counted c WHERE c.word_id = b.id AND c.round_type = 'word' AND c.is_truth)
               AS correct_guesses
    FROM bank b
)
SELECT word_id, word, rounds_used, counted_votes, correct_guesses,
       CASE WHEN counted_votes > 0 THEN correct_guesses / counted_votes END AS correct_share
FROM stats
