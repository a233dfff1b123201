SELECT client_id, time_bucket(INTERVAL 1 DAY, ts AT TIME ZONE 'UTC') AS window_start,
       time_bucket(INTERVAL 1 DAY, ts AT TIME ZONE 'UTC') + INTERVAL 1 DAY AS window_end,
       abs(sum(CASE WHEN kind = 'payment' THEN eur END) - sum(CASE WHEN kind = 'credit' THEN eur END)) AS bill
FROM tx WHERE client_id IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT kind) = 2
