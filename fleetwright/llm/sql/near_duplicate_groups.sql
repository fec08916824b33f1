WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS overlap FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT shared.doc_id, other, 2 * overlap = a.n_shingles + b.n_shingles AS is_equal
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 75 * (a.n_shingles + b.n_shingles - overlap)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE links.doc_id = sizes.doc_id AND is_equal), doc_id) AS class_id
FROM sizes
