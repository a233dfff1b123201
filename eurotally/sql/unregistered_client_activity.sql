SELECT client_id,
       count(*) FILTER (WHERE kind = 'credit') AS n_credits,
       count(*) FILTER (WHERE kind = 'payment') AS n_payments,
       sum(CASE WHEN kind = 'credit' THEN eur END) AS credits,
       sum(CASE WHEN kind = 'payment' THEN eur END) AS payments,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM tx WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT id FROM client_accounts)
GROUP BY client_id
