-- Components of all pairs of documents whose sets of word pairs are at least 80% alike.
WITH RECURSIVE places AS (
    SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS following, len(words) AS n_words
    FROM ({{lowered_words}})
), members AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle
        FROM places WHERE following IS NOT NULL OR n_words = 1
    )
), sets AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN members USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT reach.doc_id, links.partner FROM reach JOIN links ON reach.reached = links.doc_id
)
SELECT doc_id, any_value(size) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id
