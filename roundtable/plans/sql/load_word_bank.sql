-- Status of each word row loaded into an empty bank: loaded, null_word or duplicate_word.
SELECT id, word,
       CASE WHEN word IS NULL THEN 'null_word'
            WHEN id = min(id) OVER (PARTITION BY word) THEN 'loaded'
            ELSE 'duplicate_word' END AS status
FROM words
