WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, if(
        len(words) < 2, words, list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))])
    ) AS shingles
    FROM split
),
members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS (
    SELECT one.doc_id, other.doc_id AS target
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT reached.doc_id, links.target FROM reached JOIN links ON links.doc_id = reached.target
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
