WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), sets AS (
    SELECT doc_id,
           list_distinct([
               concat_ws(' ', words[i], words[i + 1], words[i + 2])
               FOR i IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
           ]) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT r.doc_id, l.other_id FROM reachable r JOIN links l ON l.doc_id = r.reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
