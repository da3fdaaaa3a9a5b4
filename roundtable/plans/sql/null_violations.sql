-- One row per row and required column holding NULL.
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
