WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
), runs AS (
    SELECT is_item, id, generate_subscripts(words, 1) AS start,
        unnest(list_transform(words, lambda word, place: words[place:place + 9])) AS run
    FROM texts
), windows AS (
    SELECT id AS item_id, run FROM runs WHERE is_item AND (len(run) = 10 OR start = 1)
), passages AS MATERIALIZED (
    SELECT id AS doc_id, start, width, run[1:width] AS run
    FROM runs, (SELECT DISTINCT len(run) AS width FROM windows)
    WHERE NOT is_item AND width <= len(runs.run)
), hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM passages JOIN windows USING (run)
), totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(totals.n_hit, 0) AS n_hit,
    coalesce(totals.n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals ON totals.doc_id = texts.id
WHERE NOT is_item
