SELECT manager_id, greatest(max(CASE WHEN client_id IS NULL THEN 0.0 ELSE eur END), 0.0) AS max_payment
FROM tx WHERE kind = 'payment' GROUP BY manager_id
