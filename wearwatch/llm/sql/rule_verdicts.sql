-- The counts of each text and the default rules that it fails.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM triples WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS word_no FROM repeated) GROUP BY row_no
), stopping AS (
    -- The commonest function words of English, German, French and Spanish.
    SELECT row_no, count(*) AS n FROM placed
    WHERE lower(word) IN (SELECT unnest(regexp_extract_all('
        the of and to in a is that it for on was as with be by are this at from
        der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
        de la le et les des en un du une que est pour qui dans par plus pas au sur
        de la que el en y a los del se las por un para con no una su al lo', '\S+')))
    GROUP BY row_no
), counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]+', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           length(body) - length(replace(body, '!', '')) AS n_exclamations,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           coalesce(covered.n, 0) AS n_repeat_words, coalesce(stopping.n, 0) AS n_stop_words
    FROM texts LEFT JOIN covered USING (row_no) LEFT JOIN stopping USING (row_no)
), judged AS (
    SELECT *, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           concat_ws(',',
               if(n_words < 50, 'too_short', NULL),
               if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
               if(2 * word_chars < 5 * n_words OR word_chars > 12 * n_words, 'word_length', NULL),
               if(10 * n_symbols > n_words, 'symbols', NULL),
               if(4 * n_exclamations > n_words, 'exclamations', NULL),
               if(50 * n_stop_words < n_words, 'few_stop_words', NULL),
               if(5 * n_dup_lines > 3 * len(lines), 'repeated_lines', NULL),
               if(n_words < 2 * len(lines), 'short_lines', NULL)) AS failed_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
