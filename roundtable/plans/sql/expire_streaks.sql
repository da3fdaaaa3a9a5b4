-- Change rows zeroing positive streaks last active before 2026-09-30, as of 2026-10-01 08:00 UTC.
SELECT group_id, CAST(0 AS INTEGER) AS current_streak, longest_streak, last_active_date,
       TIMESTAMPTZ '2026-10-01 08:00:00+00' AS updated_at
FROM group_progress
WHERE last_active_date IS NOT NULL AND last_active_date < DATE '2026-09-30' AND current_streak > 0
