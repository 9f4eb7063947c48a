SELECT agreement_status, count(*) AS total_count FROM agreements GROUP BY ALL
