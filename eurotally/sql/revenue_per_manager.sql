SELECT manager_id, sum(CASE WHEN client_id IS NULL THEN 0.0 ELSE eur END) AS revenue
FROM tx WHERE kind = 'payment' GROUP BY manager_id
