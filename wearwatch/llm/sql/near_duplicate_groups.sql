-- The components of all links of at least 85% in five-word shingles, from an exact join on the shingles themselves.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward,
                                      lead(word, 3) OVER onward, lead(word, 4) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL
), shared AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT DISTINCT a.doc_id AS one, b.doc_id AS other
    FROM shared JOIN sized a ON a.row_no = shared.one JOIN sized b ON b.row_no = shared.other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reachable (doc_id, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT doc_id, n_shingles, coalesce(root, doc_id) AS component_id, coalesce(root = doc_id, true) AS kept
FROM sized LEFT JOIN (SELECT doc_id, min(other) AS root FROM reachable GROUP BY doc_id) USING (doc_id)
