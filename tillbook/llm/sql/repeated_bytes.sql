-- The 200 bytes from every position are counted, and a byte goes if a repeated string covers it.
WITH strings AS (
    SELECT doc_id, place, content[place:place + 199] AS string
    FROM (
        SELECT doc_id, encode(text) AS content, unnest(range(1, strlen(text) + 1)) AS place
        FROM documents
    )
), repeated AS (
    SELECT string FROM strings WHERE octet_length(string) = 200 GROUP BY string HAVING count(*) > 1
), bytes AS (
    SELECT doc_id, place, hex(string[:1]) AS byte,
        bool_or(string IN (FROM repeated)) OVER covering AS removed
    FROM strings
    WINDOW covering AS (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING)
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER in_order AS opens
    FROM bytes
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(place) AS n_bytes,
    count(*) FILTER (removed) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
        AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
