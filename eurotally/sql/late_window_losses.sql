WITH received AS (
    SELECT topic, "partition", "offset", min(landed_at) AS landed_at
    FROM tx_landings WHERE landed_at IS NOT NULL GROUP BY topic, "partition", "offset"
), timed AS (
    SELECT tx.*, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY landed_at, "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time
    FROM tx JOIN received USING (topic, "partition", "offset") WHERE client_id IS NOT NULL
), judged AS (
    SELECT topic, "partition", "offset", client_id, ts, eur, stream_time,
           epoch(stream_time) >= floor(epoch(ts) / 30) * 30 + 86400 AS lost_bill,
           kind = 'payment' AND epoch(stream_time) >= floor(epoch(ts) / 3600) * 3600 + 86400 AS lost_count
    FROM timed
)
SELECT * FROM judged WHERE lost_bill OR lost_count
