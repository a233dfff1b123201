SELECT (SELECT sum(eur) FROM tx WHERE kind = 'payment')
     - (SELECT sum(eur) FROM tx WHERE kind = 'credit') AS total_balance
