-- Scores every pair of an item and a document that share a term.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT DISTINCT 'item', item_id, text FROM benchmark
),
counted AS MATERIALIZED (
    SELECT kind, id, term, count(*) AS tf
    FROM (
        SELECT kind, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
),
postings AS (
    SELECT id, term, tf, sum(tf) OVER (PARTITION BY id) AS n, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT id) OVER () AS all_documents, sum(tf) OVER () AS all_terms
    FROM counted
    WHERE kind = 'document'
),
scored AS (
    SELECT item.id AS item_id, p.id AS doc_id,
           CAST(sum(item.tf * CAST(floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1))) AS BIGINT)
                    * (1000000000 * p.tf // (1000 * p.tf + 12 * (75 + 25 * n * all_documents // all_terms))))
                AS BIGINT) AS score
    FROM counted AS item
    JOIN postings AS p USING (term)
    WHERE item.kind = 'item'
    GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 20
