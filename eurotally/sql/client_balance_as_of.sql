SELECT client_id,
       sum(CASE WHEN kind = 'credit' THEN eur END) AS credits,
       sum(CASE WHEN kind = 'payment' THEN eur END) AS payments,
       sum(CASE WHEN kind = 'payment' THEN eur END) - sum(CASE WHEN kind = 'credit' THEN eur END) AS balance
FROM tx WHERE client_id IS NOT NULL AND ts < TIMESTAMPTZ '2024-03-16 00:00:00+00'
GROUP BY client_id
