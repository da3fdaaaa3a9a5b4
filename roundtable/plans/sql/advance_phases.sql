WITH members AS (
  SELECT DISTINCT group_id, user_id FROM group_members WHERE group_id IS NOT NULL AND user_id IS NOT NULL
), asked AS (
  SELECT DISTINCT id, group_id FROM rounds WHERE round_type IS DISTINCT FROM 'review'
), waiting AS (
  -- Per round and group: members who have not submitted, and members who have not voted.
  SELECT a.id, a.group_id,
         count(*) FILTER (WHERE (a.id, m.user_id) NOT IN
           (SELECT (round_id, user_id) FROM submissions WHERE round_id IS NOT NULL AND user_id IS NOT NULL)) AS to_write,
         count(*) FILTER (WHERE (a.id, m.user_id) NOT IN
           (SELECT (round_id, voter_id) FROM votes WHERE round_id IS NOT NULL AND voter_id IS NOT NULL)) AS to_vote
  FROM asked a JOIN members m ON m.group_id = a.group_id
  WHERE a.id IS NOT NULL
  GROUP BY a.id, a.group_id
)
SELECT r.id AS round_id, r.phase AS old_phase,
       CASE WHEN r.round_type IS NOT DISTINCT FROM 'review' THEN r.phase
            WHEN w.to_vote = 0 AND (r.phase = 'voting' OR r.phase = 'submitting' AND w.to_write = 0) THEN 'results'
            WHEN r.phase = 'submitting' AND w.to_write = 0 THEN 'voting'
            ELSE r.phase END AS new_phase
FROM rounds r LEFT JOIN waiting w ON w.id = r.id AND w.group_id = r.group_id
