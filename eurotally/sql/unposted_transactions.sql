SELECT topic, "partition", "offset", client_id, ts, kind, eur FROM tx
WHERE NOT EXISTS (SELECT 1 FROM tx_landings l WHERE l.topic = tx.topic AND l."partition" = tx."partition"
                  AND l."offset" = tx."offset" AND l.landed_at IS NOT NULL)
