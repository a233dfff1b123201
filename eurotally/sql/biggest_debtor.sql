SELECT client_id, payments - credits AS balance
FROM (SELECT client_id, sum(CASE WHEN kind = 'credit' THEN eur END) AS credits,
             sum(CASE WHEN kind = 'payment' THEN eur END) AS payments
      FROM tx WHERE client_id IS NOT NULL GROUP BY client_id)
WHERE credits IS NOT NULL AND payments IS NOT NULL
ORDER BY balance, client_id LIMIT 1
