-- Weekly cohort retention of groups: cohort = week (Monday) of a group's first counted
-- completion day; for every week offset up to the last active week, the cohort's groups
-- active in that week.
WITH calls AS (
    SELECT DISTINCT ON (call_id) call_id, actor_id, group_id, round_id, ts
    FROM api_calls
    WHERE fn = 'complete_challenge'
    ORDER BY call_id, received_at
),
accepted AS (
    SELECT c.*, r.round_type, CAST(timezone('UTC', c.ts) AS DATE) AS day
    FROM calls c
    JOIN rounds r ON r.id = c.round_id AND r.group_id = c.group_id
    WHERE EXISTS (SELECT 1 FROM group_members m WHERE m.group_id = c.group_id AND m.user_id = c.actor_id)
),
days AS (
    SELECT group_id, day, call_id, round_id, round_type
    FROM (SELECT *, row_number() OVER (PARTITION BY group_id, day ORDER BY ts, call_id) AS rn FROM accepted)
    WHERE rn = 1
),
active AS (SELECT DISTINCT group_id, CAST(date_trunc('week', day) AS DATE) AS week FROM days),
cohorts AS (SELECT group_id, min(week) AS cohort_week FROM active GROUP BY group_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_groups FROM cohorts GROUP BY cohort_week),
spine AS (
    SELECT s.cohort_week, s.cohort_groups,
           unnest(range(0, CAST((l.last_week - s.cohort_week) / 7 AS BIGINT) + 1)) AS week_offset
    FROM sizes s CROSS JOIN (SELECT max(week) AS last_week FROM active) l
),
counts AS (
    SELECT c.cohort_week, CAST((a.week - c.cohort_week) / 7 AS BIGINT) AS week_offset, count(*) AS active_groups
    FROM active a JOIN cohorts c ON c.group_id = a.group_id
    GROUP BY 1, 2
)
SELECT s.cohort_week, CAST(s.week_offset AS INTEGER) AS week_offset, s.cohort_groups,
       coalesce(c.active_groups, 0) AS active_groups,
       coalesce(c.active_groups, 0) / s.cohort_groups AS retention
FROM spine s LEFT JOIN counts c ON c.cohort_week = s.cohort_week AND c.week_offset = s.week_offset
