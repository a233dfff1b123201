SELECT id, name FROM client_accounts
WHERE id NOT IN (SELECT client_id FROM tx
                 WHERE kind = 'payment' AND client_id IS NOT NULL
                   AND ts >= TIMESTAMPTZ '2024-03-30 00:00:00+00'
                   AND ts < TIMESTAMPTZ '2024-04-01 00:00:00+00')
