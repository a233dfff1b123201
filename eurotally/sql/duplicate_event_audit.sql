SELECT topic, "key", "value", count(*) AS copies, min("offset") AS first_offset,
       max("offset") AS last_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT DISTINCT * FROM tx_records WHERE "value" IS NOT NULL)
GROUP BY topic, "key", "value" HAVING count(*) > 1
