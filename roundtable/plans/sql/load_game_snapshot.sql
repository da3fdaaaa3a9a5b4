-- Rows and distinct first-column keys per table.
SELECT 'profiles' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM profiles
UNION ALL
SELECT 'signups' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM signups
UNION ALL
SELECT 'game_groups' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM game_groups
UNION ALL
SELECT 'group_members' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM group_members
UNION ALL
SELECT 'words' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM words
UNION ALL
SELECT 'rounds' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM rounds
UNION ALL
SELECT 'submissions' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM submissions
UNION ALL
SELECT 'votes' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM votes
UNION ALL
SELECT 'review_completions' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys FROM review_completions
UNION ALL
SELECT 'group_progress' AS table_name, count(*) AS row_count, count(DISTINCT group_id) AS distinct_keys FROM group_progress
UNION ALL
SELECT 'api_calls' AS table_name, count(*) AS row_count, count(DISTINCT call_id) AS distinct_keys FROM api_calls
