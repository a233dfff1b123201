SELECT topic, "partition", "offset", reason FROM decoded WHERE reason IS NOT NULL
