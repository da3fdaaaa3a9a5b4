WITH requested AS (
  SELECT DISTINCT id AS profile_id FROM profiles WHERE id IS NOT NULL
), judged AS (
  SELECT profile_id,
         CASE WHEN profile_id IN (SELECT created_by FROM game_groups WHERE created_by IS NOT NULL) THEN 'group_creator'
              WHEN profile_id IN (SELECT truth_holder_id FROM rounds WHERE truth_holder_id IS NOT NULL)
              THEN 'truth_holder' ELSE 'deleted' END AS status
  FROM requested
), numbered_votes AS (
  SELECT row_number() OVER () AS vote, voter_id, submission_id FROM votes
), lost_votes AS (
  SELECT vote, voter_id AS profile_id FROM numbered_votes
  UNION
  SELECT v.vote, s.user_id FROM numbered_votes v JOIN submissions s ON s.id = v.submission_id
), lost AS (
  SELECT profile_id, 'votes' AS kind FROM lost_votes
  UNION ALL SELECT user_id, 'members' FROM group_members
  UNION ALL SELECT user_id, 'submissions' FROM submissions
  UNION ALL SELECT user_id, 'reviews' FROM review_completions
)
SELECT profile_id, status,
       count(*) FILTER (WHERE status = 'deleted' AND kind = 'members') AS members,
       count(*) FILTER (WHERE status = 'deleted' AND kind = 'submissions') AS submissions,
       count(*) FILTER (WHERE status = 'deleted' AND kind = 'votes') AS votes,
       count(*) FILTER (WHERE status = 'deleted' AND kind = 'reviews') AS reviews
FROM judged LEFT JOIN lost USING (profile_id)
GROUP BY profile_id, status
