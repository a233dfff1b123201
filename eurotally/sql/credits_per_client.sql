SELECT client_id, sum(eur) AS credits FROM tx
WHERE kind = 'credit' AND client_id IS NOT NULL GROUP BY client_id
