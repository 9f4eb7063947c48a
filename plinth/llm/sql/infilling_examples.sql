WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n, sha256('1:' || doc_id) AS digest,
           CAST('0x' || digest[1:8] AS BIGINT) % (n + 1) AS one,
           CAST('0x' || digest[9:16] AS BIGINT) % (n + 1) AS other,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>')
                     OR CAST('0x' || digest[17:24] AS BIGINT) % 100 >= 90 THEN 'plain'
                WHEN CAST('0x' || digest[25:32] AS BIGINT) % 100 < 20 THEN 'spm'
                ELSE 'psm' END AS form
    FROM documents
),
cut AS (
    SELECT *, substring(body, 1, least(one, other)) AS head,
           substring(body, least(one, other) + 1, abs(one - other)) AS middle,
           substring(body, greatest(one, other) + 1) AS tail
    FROM drawn
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
