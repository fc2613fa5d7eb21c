WITH RECURSIVE docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(
        translate(whole, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
doc_words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
shingles AS (
    SELECT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM doc_words QUALIFY place <= greatest(n_words - 4, 1)
    UNION
    SELECT doc_id, whole FROM docs WHERE len(words) = 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, min(other) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
