SELECT id, name FROM client_accounts
WHERE id NOT IN (SELECT client_id FROM tx WHERE kind = 'payment' AND client_id IS NOT NULL)
