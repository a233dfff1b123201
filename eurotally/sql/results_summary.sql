SELECT 'AllClients' AS id,
       (SELECT sum(eur) FROM tx WHERE kind = 'credit') AS total_credits,
       (SELECT sum(eur) FROM tx WHERE kind = 'payment') AS total_payments,
       (SELECT sum(eur) FROM tx WHERE kind = 'payment') - (SELECT sum(eur) FROM tx WHERE kind = 'credit') AS total_balance,
       (SELECT client_id FROM (SELECT client_id, sum(CASE WHEN kind = 'payment' THEN eur END)
                                            - sum(CASE WHEN kind = 'credit' THEN eur END) AS balance
                               FROM tx WHERE client_id IS NOT NULL GROUP BY client_id)
        WHERE balance IS NOT NULL ORDER BY balance, client_id LIMIT 1) AS client_w_biggest_debt,
       (SELECT manager_id FROM (SELECT manager_id, sum(CASE WHEN client_id IS NULL THEN 0.0 ELSE eur END) AS revenue
                                FROM tx WHERE kind = 'payment' GROUP BY manager_id)
        ORDER BY revenue DESC, manager_id LIMIT 1) AS manager_w_biggest_revenue
