-- Stored progress rows plus a zeroed row for every group that lacks one.
SELECT group_id, words_completed, cycle_count, review_due, current_streak, longest_streak, last_active_date,
       false AS inserted
FROM group_progress
UNION ALL
SELECT DISTINCT g.id, CAST(0 AS INTEGER), CAST(0 AS INTEGER), false, CAST(0 AS INTEGER), CAST(0 AS INTEGER),
       CAST(NULL AS DATE), true
FROM game_groups g
WHERE g.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM group_progress p WHERE p.group_id = g.id)
