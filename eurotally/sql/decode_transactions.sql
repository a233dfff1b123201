SELECT topic, "partition", "offset", ts, kind, client_id, manager_id, counter, "value",
       currency, rate, eur
FROM tx
