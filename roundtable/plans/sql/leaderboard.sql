-- Score totals ranked within each group, with usernames.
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
parts AS (
    SELECT group_id, author_id AS user_id, 1 AS fools, 0 AS correct FROM counted WHERE NOT is_truth
    UNION ALL
    SELECT group_id, voter_id, 0, 1 FROM counted WHERE is_truth
    UNION ALL
    SELECT group_id, user_id, 0, 0 FROM group_members WHERE group_id IS NOT NULL AND user_id IS NOT NULL
),
totals AS (
    SELECT group_id, user_id, CAST(2 * sum(fools) + sum(correct) AS BIGINT) AS total_points,
           CAST(sum(fools) AS BIGINT) AS fools, CAST(sum(correct) AS BIGINT) AS correct_guesses
    FROM parts GROUP BY group_id, user_id
)
SELECT t.group_id, t.user_id, p.username, t.total_points, t.fools, t.correct_guesses,
       CAST(rank() OVER (PARTITION BY t.group_id ORDER BY t.total_points DESC) AS INTEGER) AS standing
FROM totals t LEFT JOIN profiles p ON p.id = t.user_id
