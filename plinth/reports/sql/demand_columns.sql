-- Demand, receipts, balance and progress, from a price and what was paid against it.
$1 AS total_demand, $2 AS total_received, CAST($1 - $2 AS DECIMAL(22, 2)) AS total_balance,
CASE WHEN $1 > 0 THEN ${percent($2, $1)} ELSE 0 END AS received_percent
