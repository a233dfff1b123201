SELECT topic, "partition", "offset", manager_id,
       CASE WHEN client_id IS NULL THEN 0.0 ELSE eur END AS amount
FROM tx WHERE kind = 'payment'
