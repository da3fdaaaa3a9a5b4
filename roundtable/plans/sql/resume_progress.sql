-- Stored progress continued with the counted completion days after each group's last active date.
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
base AS (
    SELECT group_id, words_completed AS w0, cycle_count AS c0, review_due AS d0, current_streak AS s0,
           longest_streak AS l0, last_active_date AS last0
    FROM group_progress
),
fresh AS (
    SELECT d.*, coalesce(b.w0, 0) AS w0, coalesce(b.c0, 0) AS c0, coalesce(b.d0, false) AS d0,
           coalesce(b.s0, 0) AS s0, coalesce(b.l0, 0) AS l0, b.last0
    FROM days d LEFT JOIN base b USING (group_id)
    WHERE b.last0 IS NULL OR d.day > b.last0
),
h1 AS (
    SELECT *, coalesce(lag(day) OVER (PARTITION BY group_id ORDER BY day), last0) AS prev,
           w0 + sum(CASE WHEN round_type = 'word' THEN 1 ELSE 0 END) OVER wr AS words,
           c0 + sum(CASE WHEN round_type = 'review' THEN 1 ELSE 0 END) OVER wr AS cycles
    FROM fresh
    WINDOW wr AS (PARTITION BY group_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
h2 AS (
    SELECT *, CASE WHEN prev IS NULL OR day - prev <> 1 THEN day END AS start,
           CASE WHEN round_type = 'word' AND words % 7 = 0 THEN true
                WHEN round_type = 'review' THEN false END AS mark
    FROM h1
),
history AS (
    SELECT group_id, day, l0,
           CAST(CASE WHEN max(start) OVER wr IS NULL THEN s0 + (day - last0)
                     ELSE day - max(start) OVER wr + 1 END AS INTEGER) AS streak,
           CAST(words AS INTEGER) AS words_completed,
           CAST(cycles AS INTEGER) AS cycle_count,
           coalesce(last_value(mark IGNORE NULLS) OVER wr, d0) AS review_due
    FROM h2
    WINDOW wr AS (PARTITION BY group_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
state AS (
    SELECT group_id, words_completed, cycle_count, review_due, streak AS current_streak,
           CAST(greatest(longest, l0) AS INTEGER) AS longest_streak, day AS last_active_date
    FROM (SELECT *, max(streak) OVER (PARTITION BY group_id) AS longest,
                 row_number() OVER (PARTITION BY group_id ORDER BY day DESC) AS rn
          FROM history)
    WHERE rn = 1
)
SELECT * FROM state
UNION ALL
SELECT group_id, words_completed, cycle_count, review_due, current_streak, longest_streak, last_active_date
FROM group_progress p
WHERE NOT EXISTS (SELECT 1 FROM state s WHERE s.group_id = p.group_id)
