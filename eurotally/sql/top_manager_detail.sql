SELECT t.manager_id AS id, m.name, t.revenue
FROM (SELECT manager_id, sum(CASE WHEN client_id IS NULL THEN 0.0 ELSE eur END) AS revenue
      FROM tx WHERE kind = 'payment' GROUP BY manager_id
      ORDER BY revenue DESC, manager_id LIMIT 1) t
LEFT JOIN account_managers m ON m.id = t.manager_id
