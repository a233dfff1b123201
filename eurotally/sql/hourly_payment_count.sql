SELECT client_id, time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC') + INTERVAL 1 HOUR AS window_end, count(*) AS payments
FROM tx WHERE kind = 'payment' AND client_id IS NOT NULL GROUP BY ALL
