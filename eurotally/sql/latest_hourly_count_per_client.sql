SELECT client_id, max(window_start) AS window_start,
       arg_max(n, window_start) AS payments_made_in_past_hour
FROM (SELECT client_id, time_bucket(INTERVAL 1 HOUR, ts AT TIME ZONE 'UTC') AS window_start, count(*) AS n
      FROM tx WHERE kind = 'payment' AND client_id IS NOT NULL GROUP BY ALL)
GROUP BY client_id
