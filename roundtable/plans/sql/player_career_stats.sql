-- Per player: groups, definitions, counted votes, players fooled and correct guesses.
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
players AS (
    SELECT user_id FROM group_members WHERE user_id IS NOT NULL
    UNION SELECT user_id FROM submissions WHERE user_id IS NOT NULL
    UNION SELECT voter_id FROM votes WHERE voter_id IS NOT NULL
)
SELECT p.user_id,
       (SELECT count(DISTINCT group_id) FROM group_members m WHERE m.user_id = p.user_id) AS memberships,
       (SELECT count(*) FROM submissions s WHERE s.user_id = p.user_id) AS definitions,
       (SELECT count(*) FROM counted c WHERE c.voter_id = p.user_id) AS votes_counted,
       (SELECT count(*) FROM counted c WHERE c.author_id = p.user_id AND NOT c.is_truth) AS fooled_others,
       (SELECT count(*) FROM counted c WHERE c.voter_id = p.user_id AND c.is_truth) AS correct_guesses
FROM players p
