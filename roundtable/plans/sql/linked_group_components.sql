-- Components of groups linked by shared members, named by their smallest group id.
WITH RECURSIVE pairs AS (
    SELECT DISTINCT group_id, user_id FROM group_members WHERE group_id IS NOT NULL AND user_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.group_id AS a, b.group_id AS b FROM pairs a JOIN pairs b USING (user_id)
),
reach(g, r) AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.g, links.b FROM reach JOIN links ON links.a = reach.r
),
comp AS (SELECT g AS group_id, min(r) AS component_id FROM reach GROUP BY g)
SELECT group_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_groups FROM comp
