-- Decision per signup id, in (ts, id) order: id_taken, null_username, username_taken or accepted.
WITH s AS (
    SELECT DISTINCT ON (id) id, ts,
           coalesce(CASE WHEN json_valid(raw_user_meta_data)
                         THEN json_extract_string(raw_user_meta_data, '$.username') END,
                    split_part(email, '@', 1)) AS username
    FROM signups ORDER BY id, ts
),
flags AS (
    SELECT s.*, id IN (SELECT id FROM profiles) AS id_taken,
           coalesce(username IN (SELECT username FROM profiles WHERE username IS NOT NULL), false) AS name_taken
    FROM s
),
winners AS (
    SELECT username, arg_min(id, (ts, id)) AS winner
    FROM flags WHERE NOT id_taken AND username IS NOT NULL AND NOT name_taken
    GROUP BY username
)
SELECT f.id, f.username, f.ts AS created_at,
       CASE WHEN f.id_taken THEN 'id_taken'
            WHEN f.username IS NULL THEN 'null_username'
            WHEN f.name_taken OR w.winner <> f.id THEN 'username_taken'
            ELSE 'accepted' END AS status
FROM flags f LEFT JOIN winners w ON w.username = f.username
