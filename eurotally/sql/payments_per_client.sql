SELECT client_id, sum(eur) AS payments FROM tx
WHERE kind = 'payment' AND client_id IS NOT NULL GROUP BY client_id
