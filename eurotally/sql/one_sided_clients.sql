SELECT client_id,
       CASE WHEN count(*) FILTER (WHERE kind = 'payment') = 0 THEN 'credit_only' ELSE 'payment_only' END AS side,
       sum(eur) AS amount, count(*) AS n
FROM tx WHERE client_id IS NOT NULL GROUP BY client_id
HAVING count(DISTINCT kind) = 1
