-- Rows whose non-NULL key values repeat in another row of the same table.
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
