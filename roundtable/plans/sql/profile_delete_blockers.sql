-- Profiles whose delete is refused by groups they created or rounds they hold the truth in.
SELECT created_by AS profile_id, 'group_creator' AS reason, count(*) AS ref_count
FROM game_groups WHERE created_by IN (SELECT id FROM profiles) GROUP BY created_by
UNION ALL
SELECT truth_holder_id, 'truth_holder', count(*)
FROM rounds WHERE truth_holder_id IN (SELECT id FROM profiles) GROUP BY truth_holder_id
