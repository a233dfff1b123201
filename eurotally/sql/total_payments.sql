SELECT sum(eur) AS total_payments FROM tx WHERE kind = 'payment'
