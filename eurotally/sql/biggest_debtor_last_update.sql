SELECT client_id FROM (
    SELECT client_id, ts, topic, "partition", "offset",
           sum(CASE WHEN kind = 'payment' THEN eur END) OVER w
         - sum(CASE WHEN kind = 'credit' THEN eur END) OVER w AS balance
    FROM tx WHERE client_id IS NOT NULL
    WINDOW w AS (PARTITION BY client_id ORDER BY ts, topic, "partition", "offset"
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE balance IS NOT NULL
ORDER BY ts DESC, topic DESC, "partition" DESC, "offset" DESC LIMIT 1
