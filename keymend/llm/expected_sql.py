"""DuckDB reference SQL for the expected corpus query results, where they can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WITH_WORDS = rf"""
WITH RECURSIVE split AS (
    SELECT *, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
           regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY content)
"""

NEAR_DUPLICATES = f"""{_WITH_WORDS}
, sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ')
         FOR i IN range(1, len(words) + 1) IF i = 1 OR i + 4 <= len(words)]
    ) AS shingles
    FROM split
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

# Covers every ``document_scores`` column except the trigram score. DuckDB has no CRC-32, so the
# held-out split is read from a ``folds`` table.
UNIGRAM_SCORES = f"""{_WITH_WORDS}
, tokens AS (
    SELECT doc_id, held_out, unnest(words || [' end']) AS token FROM split JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT CAST(sum(c) AS BIGINT) AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL
"""
