-- Violations per table, check kind and rule over all integrity checks.
WITH u AS (
SELECT 'profiles' AS table_name, 'profiles_pk' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM profiles t JOIN (SELECT id FROM profiles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d USING (id)
UNION ALL
SELECT 'profiles' AS table_name, 'profiles_username' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM profiles t JOIN (SELECT username FROM profiles WHERE username IS NOT NULL GROUP BY username HAVING count(*) > 1) d USING (username)
UNION ALL
SELECT 'game_groups' AS table_name, 'groups_pk' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM game_groups t JOIN (SELECT id FROM game_groups WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d USING (id)
UNION ALL
SELECT 'game_groups' AS table_name, 'groups_invite_code' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM game_groups t JOIN (SELECT invite_code FROM game_groups WHERE invite_code IS NOT NULL GROUP BY invite_code HAVING count(*) > 1) d USING (invite_code)
UNION ALL
SELECT 'group_members' AS table_name, 'members_pk' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM group_members t JOIN (SELECT id FROM group_members WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d USING (id)
UNION ALL
SELECT 'group_members' AS table_name, 'members_pair' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM group_members t JOIN (SELECT group_id, user_id FROM group_members WHERE group_id IS NOT NULL AND user_id IS NOT NULL GROUP BY group_id, user_id HAVING count(*) > 1) d USING (group_id, user_id)
UNION ALL
SELECT 'words' AS table_name, 'words_pk' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM words t JOIN (SELECT id FROM words WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d USING (id)
UNION ALL
SELECT 'words' AS table_name, 'words_word' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM words t JOIN (SELECT word FROM words WHERE word IS NOT NULL GROUP BY word HAVING count(*) > 1) d USING (word)
UNION ALL
SELECT 'rounds' AS table_name, 'rounds_pk' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM rounds t JOIN (SELECT id FROM rounds WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d USING (id)
UNION ALL
SELECT 'submissions' AS table_name, 'submissions_pk' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM submissions t JOIN (SELECT id FROM submissions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d USING (id)
UNION ALL
SELECT 'submissions' AS table_name, 'submissions_pair' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM submissions t JOIN (SELECT round_id, user_id FROM submissions WHERE round_id IS NOT NULL AND user_id IS NOT NULL GROUP BY round_id, user_id HAVING count(*) > 1) d USING (round_id, user_id)
UNION ALL
SELECT 'votes' AS table_name, 'votes_pk' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM votes t JOIN (SELECT id FROM votes WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d USING (id)
UNION ALL
SELECT 'votes' AS table_name, 'votes_pair' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM votes t JOIN (SELECT round_id, voter_id FROM votes WHERE round_id IS NOT NULL AND voter_id IS NOT NULL GROUP BY round_id, voter_id HAVING count(*) > 1) d USING (round_id, voter_id)
UNION ALL
SELECT 'review_completions' AS table_name, 'reviews_pk' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM review_completions t JOIN (SELECT id FROM review_completions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d USING (id)
UNION ALL
SELECT 'review_completions' AS table_name, 'reviews_pair' AS constraint_name, CAST(t.id AS BIGINT) AS row_id
FROM review_completions t JOIN (SELECT round_id, user_id FROM review_completions WHERE round_id IS NOT NULL AND user_id IS NOT NULL GROUP BY round_id, user_id HAVING count(*) > 1) d USING (round_id, user_id)
UNION ALL
SELECT 'group_progress' AS table_name, 'progress_pk' AS constraint_name, CAST(t.group_id AS BIGINT) AS row_id
FROM group_progress t JOIN (SELECT group_id FROM group_progress WHERE group_id IS NOT NULL GROUP BY group_id HAVING count(*) > 1) d USING (group_id)
),
n AS (
SELECT 'profiles' AS table_name, 'id' AS column_name, CAST(id AS BIGINT) AS row_id FROM profiles WHERE id IS NULL
UNION ALL
SELECT 'profiles' AS table_name, 'username' AS column_name, CAST(id AS BIGINT) AS row_id FROM profiles WHERE username IS NULL
UNION ALL
SELECT 'game_groups' AS table_name, 'id' AS column_name, CAST(id AS BIGINT) AS row_id FROM game_groups WHERE id IS NULL
UNION ALL
SELECT 'game_groups' AS table_name, 'name' AS column_name, CAST(id AS BIGINT) AS row_id FROM game_groups WHERE name IS NULL
UNION ALL
SELECT 'game_groups' AS table_name, 'invite_code' AS column_name, CAST(id AS BIGINT) AS row_id FROM game_groups WHERE invite_code IS NULL
UNION ALL
SELECT 'group_members' AS table_name, 'id' AS column_name, CAST(id AS BIGINT) AS row_id FROM group_members WHERE id IS NULL
UNION ALL
SELECT 'words' AS table_name, 'id' AS column_name, CAST(id AS BIGINT) AS row_id FROM words WHERE id IS NULL
UNION ALL
SELECT 'words' AS table_name, 'word' AS column_name, CAST(id AS BIGINT) AS row_id FROM words WHERE word IS NULL
UNION ALL
SELECT 'words' AS table_name, 'definition' AS column_name, CAST(id AS BIGINT) AS row_id FROM words WHERE definition IS NULL
UNION ALL
SELECT 'rounds' AS table_name, 'id' AS column_name, CAST(id AS BIGINT) AS row_id FROM rounds WHERE id IS NULL
UNION ALL
SELECT 'rounds' AS table_name, 'round_type' AS column_name, CAST(id AS BIGINT) AS row_id FROM rounds WHERE round_type IS NULL
UNION ALL
SELECT 'rounds' AS table_name, 'round_date' AS column_name, CAST(id AS BIGINT) AS row_id FROM rounds WHERE round_date IS NULL
UNION ALL
SELECT 'submissions' AS table_name, 'id' AS column_name, CAST(id AS BIGINT) AS row_id FROM submissions WHERE id IS NULL
UNION ALL
SELECT 'submissions' AS table_name, 'definition' AS column_name, CAST(id AS BIGINT) AS row_id FROM submissions WHERE definition IS NULL
UNION ALL
SELECT 'votes' AS table_name, 'id' AS column_name, CAST(id AS BIGINT) AS row_id FROM votes WHERE id IS NULL
UNION ALL
SELECT 'review_completions' AS table_name, 'id' AS column_name, CAST(id AS BIGINT) AS row_id FROM review_completions WHERE id IS NULL
UNION ALL
SELECT 'review_completions' AS table_name, 'score' AS column_name, CAST(id AS BIGINT) AS row_id FROM review_completions WHERE score IS NULL
UNION ALL
SELECT 'review_completions' AS table_name, 'total' AS column_name, CAST(id AS BIGINT) AS row_id FROM review_completions WHERE total IS NULL
UNION ALL
SELECT 'group_progress' AS table_name, 'group_id' AS column_name, CAST(group_id AS BIGINT) AS row_id FROM group_progress WHERE group_id IS NULL
UNION ALL
SELECT 'group_progress' AS table_name, 'words_completed' AS column_name, CAST(group_id AS BIGINT) AS row_id FROM group_progress WHERE words_completed IS NULL
UNION ALL
SELECT 'group_progress' AS table_name, 'cycle_count' AS column_name, CAST(group_id AS BIGINT) AS row_id FROM group_progress WHERE cycle_count IS NULL
UNION ALL
SELECT 'group_progress' AS table_name, 'review_due' AS column_name, CAST(group_id AS BIGINT) AS row_id FROM group_progress WHERE review_due IS NULL
UNION ALL
SELECT 'group_progress' AS table_name, 'current_streak' AS column_name, CAST(group_id AS BIGINT) AS row_id FROM group_progress WHERE current_streak IS NULL
UNION ALL
SELECT 'group_progress' AS table_name, 'longest_streak' AS column_name, CAST(group_id AS BIGINT) AS row_id FROM group_progress WHERE longest_streak IS NULL
),
d AS (
SELECT id AS round_id, 'phase' AS column_name, phase AS value
FROM rounds WHERE phase IS NOT NULL AND phase NOT IN ('submitting', 'voting', 'results')
UNION ALL
SELECT id, 'round_type', round_type
FROM rounds WHERE round_type IS NOT NULL AND round_type NOT IN ('word', 'review')
),
o AS (
SELECT 'game_groups' AS table_name, 'created_by' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.created_by AS BIGINT) AS missing_id
FROM game_groups c WHERE c.created_by IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM profiles UNION SELECT id FROM signups) p WHERE p.id = c.created_by)
UNION ALL
SELECT 'group_members' AS table_name, 'group_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.group_id AS BIGINT) AS missing_id
FROM group_members c WHERE c.group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM game_groups p WHERE p.id = c.group_id)
UNION ALL
SELECT 'group_members' AS table_name, 'user_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.user_id AS BIGINT) AS missing_id
FROM group_members c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM profiles UNION SELECT id FROM signups) p WHERE p.id = c.user_id)
UNION ALL
SELECT 'rounds' AS table_name, 'group_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.group_id AS BIGINT) AS missing_id
FROM rounds c WHERE c.group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM game_groups p WHERE p.id = c.group_id)
UNION ALL
SELECT 'rounds' AS table_name, 'word_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.word_id AS BIGINT) AS missing_id
FROM rounds c WHERE c.word_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM words p WHERE p.id = c.word_id)
UNION ALL
SELECT 'rounds' AS table_name, 'truth_holder_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.truth_holder_id AS BIGINT) AS missing_id
FROM rounds c WHERE c.truth_holder_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM profiles UNION SELECT id FROM signups) p WHERE p.id = c.truth_holder_id)
UNION ALL
SELECT 'submissions' AS table_name, 'round_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.round_id AS BIGINT) AS missing_id
FROM submissions c WHERE c.round_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rounds p WHERE p.id = c.round_id)
UNION ALL
SELECT 'submissions' AS table_name, 'user_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.user_id AS BIGINT) AS missing_id
FROM submissions c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM profiles UNION SELECT id FROM signups) p WHERE p.id = c.user_id)
UNION ALL
SELECT 'votes' AS table_name, 'round_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.round_id AS BIGINT) AS missing_id
FROM votes c WHERE c.round_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rounds p WHERE p.id = c.round_id)
UNION ALL
SELECT 'votes' AS table_name, 'voter_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.voter_id AS BIGINT) AS missing_id
FROM votes c WHERE c.voter_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM profiles UNION SELECT id FROM signups) p WHERE p.id = c.voter_id)
UNION ALL
SELECT 'votes' AS table_name, 'submission_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.submission_id AS BIGINT) AS missing_id
FROM votes c WHERE c.submission_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM submissions p WHERE p.id = c.submission_id)
UNION ALL
SELECT 'review_completions' AS table_name, 'round_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.round_id AS BIGINT) AS missing_id
FROM review_completions c WHERE c.round_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM rounds p WHERE p.id = c.round_id)
UNION ALL
SELECT 'review_completions' AS table_name, 'user_id' AS column_name, CAST(c.id AS BIGINT) AS row_id, CAST(c.user_id AS BIGINT) AS missing_id
FROM review_completions c WHERE c.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM (SELECT id FROM profiles UNION SELECT id FROM signups) p WHERE p.id = c.user_id)
UNION ALL
SELECT 'group_progress' AS table_name, 'group_id' AS column_name, CAST(c.group_id AS BIGINT) AS row_id, CAST(c.group_id AS BIGINT) AS missing_id
FROM group_progress c WHERE c.group_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM game_groups p WHERE p.id = c.group_id)
),
allv AS (
    SELECT table_name, 'unique' AS check_kind, constraint_name AS rule FROM u
    UNION ALL SELECT table_name, 'not_null', column_name FROM n
    UNION ALL SELECT 'rounds', 'domain', column_name FROM d
    UNION ALL SELECT table_name, 'foreign_key', column_name FROM o
)
SELECT table_name, check_kind, rule, count(*) AS violations FROM allv GROUP BY table_name, check_kind, rule
