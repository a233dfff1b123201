WITH sent AS (
    SELECT client_id, kind, eur,
           r."value" IS NOT NULL AND row_number() OVER (PARTITION BY topic, r."key", r."value" ORDER BY "partition", "offset") > 1 AS surplus
    FROM tx JOIN (SELECT DISTINCT topic, "partition", "offset", "key", "value" FROM tx_records) r USING (topic, "partition", "offset")
    WHERE client_id IS NOT NULL
)
SELECT client_id, count(*) FILTER (surplus) AS surplus_records,
       coalesce(sum(eur) FILTER (surplus AND kind = 'credit'), 0.0) AS surplus_credits,
       coalesce(sum(eur) FILTER (surplus AND kind = 'payment'), 0.0) AS surplus_payments,
       sum(eur) FILTER (NOT surplus AND kind = 'credit') AS credits,
       sum(eur) FILTER (NOT surplus AND kind = 'payment') AS payments,
       sum(eur) FILTER (NOT surplus AND kind = 'payment') - sum(eur) FILTER (NOT surplus AND kind = 'credit') AS balance
FROM sent GROUP BY client_id HAVING count(*) FILTER (surplus) > 0
