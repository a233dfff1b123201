SELECT a.id, a.name, coalesce(b.balance, 0.0) AS balance
FROM client_accounts a
LEFT JOIN (SELECT client_id, sum(CASE WHEN kind = 'payment' THEN eur END)
                           - sum(CASE WHEN kind = 'credit' THEN eur END) AS balance
           FROM tx WHERE client_id IS NOT NULL GROUP BY client_id) b
  ON a.id = b.client_id
