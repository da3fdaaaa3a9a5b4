-- Per member: submissions, votes and review results in rounds of the groups they belong to.
WITH seen AS (
    SELECT DISTINCT user_id, group_id FROM group_members WHERE user_id IS NOT NULL AND group_id IS NOT NULL
),
per_group AS (
    SELECT r.group_id,
           sum((SELECT count(*) FROM submissions s WHERE s.round_id = r.id)) AS subs,
           sum((SELECT count(*) FROM votes v WHERE v.round_id = r.id)) AS votes,
           sum((SELECT count(*) FROM review_completions c WHERE c.round_id = r.id)) AS reviews
    FROM rounds r WHERE r.group_id IS NOT NULL GROUP BY r.group_id
)
SELECT s.user_id AS viewer_id,
       CAST(coalesce(sum(p.subs), 0) AS BIGINT) AS visible_submissions,
       CAST(coalesce(sum(p.votes), 0) AS BIGINT) AS visible_votes,
       CAST(coalesce(sum(p.reviews), 0) AS BIGINT) AS visible_reviews
FROM seen s LEFT JOIN per_group p ON p.group_id = s.group_id
GROUP BY s.user_id
