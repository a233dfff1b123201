SELECT t.client_id, t.manager_id AS stamped_manager_id, a.mymanager_id AS registry_manager_id,
       count(*) AS n, sum(t.eur) AS amount
FROM tx t JOIN client_accounts a ON a.id = t.client_id
WHERE t.kind = 'payment' AND a.mymanager_id IS NOT NULL AND t.manager_id <> a.mymanager_id
GROUP BY ALL
