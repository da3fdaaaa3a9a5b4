-- Rows deleted and kept per table when groups without membership rows are deleted with their cascade.
WITH roots AS (
    SELECT id FROM game_groups
    WHERE id IS NOT NULL AND id NOT IN (SELECT group_id FROM group_members WHERE group_id IS NOT NULL)
),
dead_rounds AS (SELECT id FROM rounds WHERE group_id IN (SELECT id FROM roots) AND id IS NOT NULL),
dead_subs AS (SELECT id FROM submissions WHERE round_id IN (SELECT id FROM dead_rounds) AND id IS NOT NULL),
counts AS (
    SELECT 'game_groups' AS table_name, count(*) AS total,
           count(*) FILTER (WHERE id IN (SELECT id FROM roots)) AS deleted FROM game_groups
    UNION ALL SELECT 'group_members', count(*), count(*) FILTER (WHERE group_id IN (SELECT id FROM roots))
    FROM group_members
    UNION ALL SELECT 'rounds', count(*), count(*) FILTER (WHERE group_id IN (SELECT id FROM roots)) FROM rounds
    UNION ALL SELECT 'submissions', count(*), count(*) FILTER (WHERE round_id IN (SELECT id FROM dead_rounds))
    FROM submissions
    UNION ALL SELECT 'votes', count(*), count(*) FILTER (WHERE round_id IN (SELECT id FROM dead_rounds)
                                                         OR submission_id IN (SELECT id FROM dead_subs)) FROM votes
    UNION ALL SELECT 'review_completions', count(*),
                     count(*) FILTER (WHERE round_id IN (SELECT id FROM dead_rounds)) FROM review_completions
    UNION ALL SELECT 'group_progress', count(*), count(*) FILTER (WHERE group_id IN (SELECT id FROM roots))
    FROM group_progress
)
SELECT table_name, deleted, total - deleted AS remaining FROM counts
