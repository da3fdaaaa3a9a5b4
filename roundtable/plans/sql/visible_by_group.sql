-- Per member: distinct groups, rounds and progress rows of the groups they belong to.
WITH seen AS (
    SELECT DISTINCT user_id, group_id FROM group_members WHERE user_id IS NOT NULL AND group_id IS NOT NULL
)
SELECT s.user_id AS viewer_id, count(*) AS visible_groups,
       CAST(sum((SELECT count(*) FROM rounds r WHERE r.group_id = s.group_id)) AS BIGINT) AS visible_rounds,
       CAST(sum((SELECT count(*) FROM group_progress p WHERE p.group_id = s.group_id)) AS BIGINT) AS visible_progress
FROM seen s GROUP BY s.user_id
