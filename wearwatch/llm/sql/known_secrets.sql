-- The secrets of a known form. A match ends after all the matches and gaps up to it, which gives its place.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body FROM documents
), searches AS (
    SELECT row_no, 1 AS turn, 'assign' AS kind, 2 AS value_group, 8 AS min_length,
           '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)' AS pattern,
           translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM texts
    UNION ALL SELECT row_no, 2, 'access', 0, 16, 'AKIA[A-Z0-9]+', body FROM texts
    UNION ALL SELECT row_no, 3, 'hex', 0, 32, '[0-9a-f]+', body FROM texts
), matches AS (
    SELECT * EXCLUDE (body, found), unnest(found) AS matched, generate_subscripts(found, 1) AS place,
           unnest(regexp_split_to_array(body, pattern)) AS gap
    FROM (SELECT *, regexp_extract_all(body, pattern) AS found FROM searches)
), spans AS (
    SELECT *, sum(length(gap) + length(matched)) OVER (PARTITION BY row_no, kind ORDER BY place) AS stop,
           stop - length(matched) AS start
    FROM matches WHERE matched IS NOT NULL
), secrets AS (
    FROM spans WHERE length(if(value_group = 0, matched, regexp_extract(matched, pattern, 2))) >= min_length
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign, count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, turn), '')) AS base_sha256
FROM texts LEFT JOIN secrets USING (row_no)
GROUP BY row_no, doc_id
