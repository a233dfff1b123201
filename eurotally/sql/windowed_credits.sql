SELECT client_id, time_bucket(INTERVAL 30 SECOND, ts AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 30 SECOND, ts AT TIME ZONE 'UTC') + INTERVAL 30 SECOND AS window_end, sum(eur) AS credits
FROM tx WHERE kind = 'credit' AND client_id IS NOT NULL GROUP BY ALL
