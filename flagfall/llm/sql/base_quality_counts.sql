WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parts
), windows AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER eight AS run
    FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY start <= n_words - 7
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS places
    FROM (SELECT doc_id, unnest(generate_series(start, start + 7)) AS place FROM repeats)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
