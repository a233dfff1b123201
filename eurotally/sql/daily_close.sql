WITH posted AS (
    SELECT client_id, kind, eur, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS posting_date,
           CAST(ts AT TIME ZONE 'UTC' AS DATE) < CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS late
    FROM tx JOIN (SELECT DISTINCT topic, "partition", "offset", landed_at FROM tx_landings WHERE landed_at IS NOT NULL)
         USING (topic, "partition", "offset")
    WHERE client_id IS NOT NULL
), days AS (
    SELECT client_id, posting_date,
           coalesce(sum(eur) FILTER (kind = 'credit'), 0.0) AS credits,
           coalesce(sum(eur) FILTER (kind = 'payment'), 0.0) AS payments,
           coalesce(sum(eur) FILTER (kind = 'credit' AND late), 0.0) AS late_credits,
           coalesce(sum(eur) FILTER (kind = 'payment' AND late), 0.0) AS late_payments
    FROM posted GROUP BY client_id, posting_date
)
SELECT *, (SELECT sum(b.payments) - sum(b.credits) FROM days b
           WHERE b.client_id = days.client_id AND b.posting_date <= days.posting_date) AS closing_balance
FROM days
