SELECT topic, "partition", "offset", client_id, ts, kind, eur,
       sum(CASE WHEN kind = 'credit' THEN eur END) OVER w AS credits,
       sum(CASE WHEN kind = 'payment' THEN eur END) OVER w AS payments,
       sum(CASE WHEN kind = 'payment' THEN eur END) OVER w
     - sum(CASE WHEN kind = 'credit' THEN eur END) OVER w AS balance
FROM tx WHERE client_id IS NOT NULL
WINDOW w AS (PARTITION BY client_id ORDER BY ts, topic, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
