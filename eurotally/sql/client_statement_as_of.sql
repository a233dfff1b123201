SELECT client_id, month, credits, payments,
       sum(payments) OVER w - sum(credits) OVER w AS closing_balance
FROM (SELECT client_id, CAST(date_trunc('month', ts AT TIME ZONE 'UTC') AS DATE) AS month,
             coalesce(sum(CASE WHEN kind = 'credit' THEN eur END), 0.0) AS credits,
             coalesce(sum(CASE WHEN kind = 'payment' THEN eur END), 0.0) AS payments
      FROM tx
      WHERE client_id IS NOT NULL
        AND (topic, "partition", "offset") IN (
            SELECT (topic, "partition", "offset") FROM tx_landings
            WHERE landed_at < TIMESTAMPTZ '2024-04-01 00:00:00+00')
      GROUP BY ALL)
WINDOW w AS (PARTITION BY client_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
