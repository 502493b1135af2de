-- The words of each document within ten consecutive words of a benchmark item, from all windows of both sides.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), placed AS MATERIALIZED (
    SELECT row_no, id, is_item, n_words, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS onward
    FROM (
        SELECT row_no, id, is_item, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
), item_windows AS MATERIALIZED (
    SELECT DISTINCT id AS item_id, onward[1] AS opening, onward AS phrase
    FROM placed WHERE is_item AND len(onward) = least(n_words, 10)
), document_windows AS (
    SELECT row_no, place, width, onward[1:width] AS phrase
    FROM placed JOIN (SELECT DISTINCT opening, len(phrase) AS width FROM item_windows) ON onward[1] = opening
    WHERE NOT is_item AND len(onward) >= width
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT row_no, item_id, unnest(range(place, place + width)) AS word_no
        FROM document_windows JOIN item_windows USING (phrase)
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
