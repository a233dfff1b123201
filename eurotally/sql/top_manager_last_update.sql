SELECT manager_id FROM tx WHERE kind = 'payment'
ORDER BY ts DESC, topic DESC, "partition" DESC, "offset" DESC LIMIT 1
