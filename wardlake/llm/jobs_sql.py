"""DuckDB reference queries for the jobs expressible in SQL, written for clarity over speed."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
SELECT q.vec_id AS query_id,
       row_number() OVER (
           PARTITION BY q.vec_id ORDER BY list_dot_product(q.vector, v.vector) DESC, v.vec_id
       )::INT AS rank,
       v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
WHERE q.vec_id % 20 = 0
QUALIFY rank <= 20"""

EXACT_DUPLICATE_GROUPS = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(normal) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal
      FROM documents)
WINDOW equal AS (PARTITION BY normal)"""

TEXTS_WITHOUT_REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)),
runs AS (
    SELECT *, line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS run
    FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY place)),
repeats AS (
    SELECT *, coalesce(regexp_matches(run, '[^\x20\x09-\x0D]'), false)
              AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS later
    FROM runs),
judged AS (
    SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS goes
    FROM repeats)
SELECT doc_id,
       if(count(line) = 0, NULL,
          coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS text,
       count(line) AS n_lines, count(line) FILTER (goes) AS n_removed
FROM (SELECT doc_id FROM documents) LEFT JOIN judged USING (doc_id)
GROUP BY doc_id"""

SIMILARITY_COMPONENTS = r"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents)),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached)
SELECT doc_id, len(shingles) AS n_shingles, min(reached) AS component_id, count(*) AS component_size
FROM sets JOIN reachable USING (doc_id)
GROUP BY ALL"""
