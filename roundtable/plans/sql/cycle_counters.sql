-- Counted word days and review days per group.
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
)
SELECT group_id, CAST(count(*) FILTER (WHERE round_type = 'word') AS INTEGER) AS words_completed,
       CAST(count(*) FILTER (WHERE round_type = 'review') AS INTEGER) AS cycle_count
FROM days GROUP BY group_id
