SELECT a.id, a.name, coalesce(c.credits, 0.0) AS credits
FROM client_accounts a
LEFT JOIN (SELECT client_id, sum(eur) AS credits FROM tx WHERE kind = 'credit' GROUP BY client_id) c
  ON a.id = c.client_id
