SELECT client_id, max(window_start) AS window_start, arg_max(bill, window_start) AS last_month_bill
FROM (SELECT client_id, time_bucket(INTERVAL 30 SECOND, ts AT TIME ZONE 'UTC') AS window_start,
             abs(sum(CASE WHEN kind = 'payment' THEN eur END) - sum(CASE WHEN kind = 'credit' THEN eur END)) AS bill
      FROM tx WHERE client_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT kind) = 2)
GROUP BY client_id
