WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS text_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT text_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), passages AS (
    SELECT *, string_agg(word, ' ') OVER onward AS passage, count(*) OVER onward AS length
    FROM words
    WINDOW onward AS (PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT text_no, place, word, length = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats
    FROM passages
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY text_no ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (text_no)
GROUP BY text_no, doc_id
