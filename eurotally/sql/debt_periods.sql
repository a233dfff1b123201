WITH moments AS (
    SELECT client_id, ts, sum(CASE WHEN kind = 'payment' THEN 1 ELSE -1 END * CAST(round_even(eur, 4) AS DECIMAL(28, 4))) AS change
    FROM tx WHERE client_id IS NOT NULL GROUP BY client_id, ts
), balances AS (
    SELECT client_id, ts, sum(change) OVER (PARTITION BY client_id ORDER BY ts) AS balance FROM moments
), free AS (
    SELECT *, min(CASE WHEN balance >= 0 THEN ts END) OVER (
        PARTITION BY client_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ended_at
    FROM balances
)
SELECT client_id, min(ts) AS began_at, ended_at, CAST(min(balance) AS DOUBLE) AS lowest_balance
FROM free WHERE balance < 0 GROUP BY client_id, ended_at
