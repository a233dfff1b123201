"""eurotally: a multi-currency credit and payment ledger on Apache Spark.

Credits and payments arrive as keyed broker records whose JSON bodies carry an
amount, a currency, the rate the sender saw and the account manager. The
library decodes them into one typed transaction table, converts every amount to
euros and keeps per-client, per-manager and overall metrics; it also maintains
the client, manager and currency registries, publishes and applies metric
changelogs, and runs the same logic as Structured Streaming jobs.

Sub-packages:

* ``functions`` – column expressions (JSON members, numbers, money, time).
* ``sources``   – readers and writers for broker-shaped records and tables.
* ``operators`` – DataFrame-in, DataFrame-out ledger operators.
* ``plans``     – named jobs that read the stored tables and run operators.
* ``streaming`` – incremental, restartable versions of the ledger jobs.
"""

__version__ = "0.1.0"
