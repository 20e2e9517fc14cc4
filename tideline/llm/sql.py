"""Reference implementations of selected entry points in plain DuckDB SQL over the same tables."""

BENCHMARK_SEARCH = r"""
WITH texts AS (
    SELECT 'document' AS side, row_number() OVER () AS row_no, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'query', row_number() OVER (), item_id, text FROM (SELECT DISTINCT item_id, text FROM benchmark)
),
counts AS MATERIALIZED (
    SELECT side, row_no, id, term, count(*) AS tf
    FROM (
        SELECT side, row_no, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts)
    GROUP BY ALL
),
postings AS (SELECT * FROM counts WHERE side = 'document'),
lengths AS (
    SELECT row_no, 25 + (75 * sum(tf) * count(*) OVER ()) // sum(sum(tf)) OVER () AS norm
    FROM postings GROUP BY row_no
),
weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings GROUP BY term
),
scores AS (
    SELECT asked.row_no AS query_no, asked.id AS item_id, held.row_no, held.id AS doc_id,
        sum(asked.tf * weight * ((1000000000 * held.tf) // (1000 * held.tf + 8 * norm)))::BIGINT AS score
    FROM counts asked
    JOIN postings held USING (term)
    JOIN weights USING (term)
    JOIN lengths ON lengths.row_no = held.row_no
    WHERE asked.side = 'query'
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY query_no ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""

REPEATED_PASSAGES = r"""
WITH words AS MATERIALIZED (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n_words
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
),
windows AS (
    SELECT *, CASE WHEN place + 12 <= n_words THEN
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    END AS passage
    FROM words
),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM windows
),
marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
