-- Each document with the smallest id that it reaches over links of 5-word shingle similarity 0.8.
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM reachable JOIN sizes USING (doc_id)
GROUP BY ALL
