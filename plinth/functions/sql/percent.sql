-- 100 * part / whole, rounded half away from zero to two places, in integer arithmetic.
CAST(CAST(sign($1) * sign($2) * ((CAST(abs($1) * 100 AS HUGEINT) * 20000 + CAST(abs($2) * 100 AS HUGEINT))
    // nullif(2 * CAST(abs($2) * 100 AS HUGEINT), 0)) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(22, 2))
