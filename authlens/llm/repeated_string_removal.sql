-- Every byte of every text is a row here, written as two hex digits.
WITH bytes AS (
    SELECT doc_id, unnest(digits) AS byte, unnest(range(len(digits))) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS digits FROM documents)
), windows AS (
    SELECT *, string_agg(byte, '') OVER (PARTITION BY doc_id ORDER BY place
                                         ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS content
    FROM bytes
), repeats AS (
    SELECT *, length(content) = 100 AND min(doc_id) OVER (PARTITION BY content) < doc_id AS is_repeat
    FROM windows
), covered AS (
    SELECT doc_id, place, byte,
           bool_or(is_repeat) OVER (in_order ROWS 49 PRECEDING) AS removed,
           bool_or(is_repeat) OVER (in_order ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS goes_on
    FROM repeats
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND goes_on IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
