SELECT p.client_id, p.payments - c.credits AS balance
FROM (SELECT client_id, sum(eur) AS payments FROM tx
      WHERE kind = 'payment' AND client_id IS NOT NULL GROUP BY client_id) p
JOIN (SELECT client_id, sum(eur) AS credits FROM tx
      WHERE kind = 'credit' AND client_id IS NOT NULL GROUP BY client_id) c
  ON p.client_id = c.client_id
