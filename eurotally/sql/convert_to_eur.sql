SELECT topic, "partition", "offset", currency, eur FROM tx
