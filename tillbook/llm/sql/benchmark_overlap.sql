-- Every run of up to ten words of a document is looked up among the phrases of the benchmark.
WITH texts AS (
    SELECT row_number() OVER () AS text_no, doc_id, item_id::VARCHAR AS item_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS found
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), runs AS (
    SELECT doc_id, item_id, place, list(word) OVER ten AS run
    FROM (
        SELECT * EXCLUDE (found), unnest(found) AS word, generate_subscripts(found, 1) AS place
        FROM texts
    )
    WINDOW ten AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), phrases AS (
    SELECT item_id, run AS phrase FROM runs WHERE doc_id IS NULL AND (len(run) = 10 OR place = 1)
), openings AS (
    SELECT doc_id, place, run, unnest((SELECT list(DISTINCT len(phrase)) FROM phrases)) AS size
    FROM runs WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM openings JOIN phrases ON run[:size] = phrase AND size = len(phrase)
)
SELECT doc_id, n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(found) AS n_words FROM texts WHERE doc_id IS NOT NULL)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
