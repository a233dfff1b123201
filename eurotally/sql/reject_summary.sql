SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, topic, reason, count(*) AS n
FROM decoded WHERE reason IS NOT NULL GROUP BY ALL
