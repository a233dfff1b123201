SELECT a.id, a.name, coalesce(p.payments, 0.0) AS payments
FROM client_accounts a
LEFT JOIN (SELECT client_id, sum(eur) AS payments FROM tx WHERE kind = 'payment' GROUP BY client_id) p
  ON a.id = p.client_id
