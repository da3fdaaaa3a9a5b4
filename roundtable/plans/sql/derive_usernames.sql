-- Username per signup id: metadata username when present and not null, else the email's local part.
WITH s AS (SELECT DISTINCT ON (id) id, email, raw_user_meta_data AS meta FROM signups ORDER BY id, ts)
SELECT id,
       coalesce(CASE WHEN json_valid(meta) THEN json_extract_string(meta, '$.username') END,
                split_part(email, '@', 1)) AS username
FROM s
