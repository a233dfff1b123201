"""Declared schemas of every input and stored table.

Nothing is inferred: broker records, registries and requests are read with the
schemas below, so a malformed file fails loudly instead of changing types.
"""

from pyspark.sql import types as T

#: A broker record as landed in files: topic, partition and offset name it.
RECORD = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

#: When the broker received each transaction record.
TX_LANDINGS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

CLIENT_ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("mymanager_id", T.LongType()),
])

ACCOUNT_MANAGERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

CURRENCY_RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
])

ADMIN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.StringType()),
])

#: The typed transaction table every ledger metric is computed from.
TRANSACTION = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("counter", T.LongType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("eur", T.DoubleType()),
])

TABLES = {
    "tx_records": RECORD,
    "tx_landings": TX_LANDINGS,
    "feed_records": RECORD,
    "metric_updates": RECORD,
    "client_accounts": CLIENT_ACCOUNTS,
    "account_managers": ACCOUNT_MANAGERS,
    "currency_rates": CURRENCY_RATES,
    "admin_requests": ADMIN_REQUESTS,
}
