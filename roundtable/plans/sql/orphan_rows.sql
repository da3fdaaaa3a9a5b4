-- References whose non-NULL value matches no parent row.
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
