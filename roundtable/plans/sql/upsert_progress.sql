-- Stored progress with the expiry changes of 2026-10-01 merged in by group_id.
WITH changes AS (
    SELECT group_id, CAST(0 AS INTEGER) AS current_streak, TIMESTAMPTZ '2026-10-01 08:00:00+00' AS updated_at
    FROM group_progress
    WHERE last_active_date IS NOT NULL AND last_active_date < DATE '2026-09-30' AND current_streak > 0
)
SELECT p.group_id, p.words_completed, p.cycle_count, p.review_due,
       CASE WHEN c.group_id IS NOT NULL THEN c.current_streak ELSE p.current_streak END AS current_streak,
       p.longest_streak, p.last_active_date,
       CASE WHEN c.group_id IS NOT NULL THEN c.updated_at ELSE p.updated_at END AS updated_at
FROM group_progress p LEFT JOIN changes c ON c.group_id = p.group_id
