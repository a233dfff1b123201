"""Named ledger jobs: each takes a Spark session and the folder holding the
stored tables, reads what it needs with declared schemas and returns the
result DataFrame without collecting it."""
