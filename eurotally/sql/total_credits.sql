SELECT sum(eur) AS total_credits FROM tx WHERE kind = 'credit'
