-- Per member: membership rows of their groups and distinct fellow members among them.
WITH seen AS (
    SELECT DISTINCT user_id, group_id FROM group_members WHERE user_id IS NOT NULL AND group_id IS NOT NULL
)
SELECT s.user_id AS viewer_id, count(*) AS visible_memberships,
       count(DISTINCT CASE WHEN m.user_id <> s.user_id THEN m.user_id END) AS co_members
FROM seen s JOIN group_members m ON m.group_id = s.group_id
GROUP BY s.user_id
