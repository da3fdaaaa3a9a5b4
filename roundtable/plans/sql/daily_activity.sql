-- Per day of the window: playing groups, rounds by type, definitions, votes and distinct callers.
WITH days AS (
    SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-10-01', DATE '2026-12-30', INTERVAL 1 DAY) t(d)
)
SELECT d.day,
       (SELECT count(DISTINCT group_id) FROM rounds r WHERE r.round_date = d.day) AS active_groups,
       (SELECT count(*) FROM rounds r WHERE r.round_date = d.day AND r.round_type = 'word') AS word_rounds,
       (SELECT count(*) FROM rounds r WHERE r.round_date = d.day AND r.round_type = 'review') AS review_rounds,
       (SELECT count(*) FROM submissions s WHERE CAST(timezone('UTC', s.created_at) AS DATE) = d.day) AS submissions,
       (SELECT count(*) FROM votes v WHERE CAST(timezone('UTC', v.created_at) AS DATE) = d.day) AS votes,
       (SELECT count(DISTINCT actor_id) FROM api_calls c
        WHERE CAST(timezone('UTC', c.ts) AS DATE) = d.day
          AND c.fn IN ('ensure_daily_challenge', 'complete_challenge', 'join_group', 'leave_group')) AS active_users
FROM days d
