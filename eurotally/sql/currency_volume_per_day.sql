SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, currency, kind, count(*) AS n,
       sum("value") AS amount, sum(eur) AS eur
FROM tx GROUP BY ALL
