SELECT topic, "partition", "offset", ts, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, kind,
       client_id, manager_id, counter, "value", currency, rate, eur
FROM tx
