SELECT client_id,
       coalesce(sum(CASE WHEN kind = 'payment' THEN eur END), 0.0)
     - coalesce(sum(CASE WHEN kind = 'credit' THEN eur END), 0.0) AS balance
FROM tx WHERE client_id IS NOT NULL GROUP BY client_id
