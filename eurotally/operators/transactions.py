"""Decode broker records into typed euro transactions.

Credits arrive on ``Credits_Topic`` and payments on ``Payments_topic``; the key
is the client id and the body is JSON with ``Counter``, ``Value``,
``Currency``, ``Rate`` and, on payments, ``Manager``. Decoding happens once,
into one narrow table of both kinds with a ``kind`` column, and every metric is
an aggregate over that table. Conditional sums over one grouped table replace
the join of two per-kind aggregates, which also makes the metrics legal in
streaming update mode.

Validity rules, checked in this order, give each rejected record its reason:

``bad_topic``     topic is neither the credit nor the payment topic
``bad_key``       a non-NULL key that is not an optional minus and digits
``null_body``     a payment without a body (a credit without one counts 0.0 euro)
``bad_json``      the body is not a JSON object
``missing_field`` Counter, Value, Currency or Rate absent or JSON null, or
                  Manager so on a payment
``bad_number``    a required or present numeric member is not a number, or
                  Counter or Manager is not whole
``zero_rate``     the currency is not exactly ``Euro`` and the rate is 0

A record is identified by (topic, partition, offset); repeated copies of one
record count once, while an event re-sent under a new offset counts again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eurotally.functions import json_fields as J
from eurotally.functions.money import EURO, to_eur

#: Topic names of the two transaction kinds (exact case).
CREDIT_TOPIC = "Credits_Topic"
PAYMENT_TOPIC = "Payments_topic"

#: Record identity within a topic-partitioned log.
RECORD_ID = ["topic", "partition", "offset"]

#: Most records that one task of a micro-batch decodes, and fewest for which another task is worth its start.
TASK_RECORDS, LEAST_RECORDS = 250_000, 5_000

#: Members of a transaction body.
BODY_MEMBERS = ["Counter", "Value", "Currency", "Rate", "Manager"]

#: Rejection reasons in the order they are tested.
REASONS = ["bad_topic", "bad_key", "null_body", "bad_json", "missing_field",
           "bad_number", "zero_rate"]

TRANSACTION_COLUMNS = ["topic", "partition", "offset", "ts", "kind", "client_id",
                       "manager_id", "counter", "value", "currency", "rate", "eur"]


def _kind(topic: Column) -> Column:
    return (F.when(topic == F.lit(CREDIT_TOPIC), F.lit("credit"))
            .when(topic == F.lit(PAYMENT_TOPIC), F.lit("payment")))


def evaluate_once(df: DataFrame, columns: list[Column], drop: tuple[str, ...] = ()) -> DataFrame:
    """Append ``columns`` computed exactly once per row.

    The columns are produced by a one-row generator (``inline`` of a one-element
    array of structs). Predicates on generated columns cannot be pushed below a
    generator, so later filters reuse the values instead of re-evaluating
    expensive expressions (JSON parsing, regular expressions) in every
    predicate that mentions them.
    """
    kept = [name for name in df.columns if name not in drop]
    return df.select(*kept, F.inline(F.array(F.struct(*columns))))


def spread(records: DataFrame) -> DataFrame:
    """Deal a batch out to all cores when its scan has fewer tasks than there are.

    Large inputs have many more splits than cores and are decoded where they are
    read. A small one is partitioned by record id, which the removal of copies
    needs anyway.
    """
    if records.isStreaming:
        return records
    cores = records.sparkSession.sparkContext.defaultParallelism
    return records if records.rdd.getNumPartitions() >= cores else records.repartition(cores, *RECORD_ID)


def tasks_for(n_records: int, cores: int) -> int:
    """Number of tasks that decode ``n_records``: enough to bound the work of each, and to occupy ``cores`` if there is work for them."""
    return max(1, math.ceil(n_records / TASK_RECORDS), min(cores, n_records // LEAST_RECORDS))


def decode_records(records: DataFrame, distinct: bool = True, keep: tuple[str, ...] = (), dealt_out: bool = False) -> DataFrame:
    """Decode every record into transaction columns plus ``reason``.

    ``reason`` is NULL for a valid record. With ``distinct`` (the default) the
    result has one row per (topic, partition, offset). Deduplication runs on
    the narrow decoded rows, after the JSON bodies are gone, so the shuffle it
    needs carries about a hundred bytes per record whatever the body size.
    Works on streaming DataFrames with ``distinct=False``. Columns named in
    ``keep`` are carried along; copies of a record must agree on them.
    ``dealt_out`` says that records are partitioned already, by columns on which
    copies agree and that are part of the result; they are decoded as they lie.

    Each body is parsed a single time per record, by one ``from_json`` into
    string members inside :func:`evaluate_once`; the validation rules then
    test the members as often as they need without parsing again.
    """
    dealt = records if dealt_out else spread(records)
    parsed = evaluate_once(
        dealt.select(
            "topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "value",
            F.col("value").isNull().alias("null_body"), *keep),
        [J.read_objects(F.col("value"), BODY_MEMBERS).alias("found")],
    )
    parsed = evaluate_once(parsed, [J.sole_object(F.col("value"), F.col("found")).alias("body")], drop=("value", "found"))
    members = parsed.select(
        "topic", "partition", "offset", "ts", "key", "null_body",
        F.col("body").isNotNull().alias("is_object"),
        F.col("body.Counter").alias("counter_t"),
        F.col("body.Value").alias("value_t"),
        F.col("body.Currency").alias("currency_t"),
        F.col("body.Rate").alias("rate_t"),
        F.col("body.Manager").alias("manager_t"), *keep)
    typed = evaluate_once(members, [
        _kind(F.col("topic")).alias("kind"),
        F.col("key").isNotNull().alias("has_key"),
        F.when(F.col("key").rlike(J.KEY_PATTERN), F.col("key").try_cast("bigint")).alias("client_id"),
        J.integral_value(F.col("counter_t")).alias("counter"),
        J.number_value(F.col("value_t")).alias("value"),
        J.number_value(F.col("rate_t")).alias("rate"),
        J.integral_value(F.col("manager_t")).alias("manager_id"),
    ]).drop("key")

    c = F.col
    is_payment = c("kind") == F.lit("payment")
    missing = (c("counter_t").isNull() | c("value_t").isNull() | c("currency_t").isNull()
               | c("rate_t").isNull() | (is_payment & c("manager_t").isNull()))
    bad_number = (c("counter").isNull() | c("value").isNull() | c("rate").isNull()
                  | (c("manager_t").isNotNull() & c("manager_id").isNull()))
    zero_rate = (c("currency_t") != F.lit(EURO)) & (c("rate") == F.lit(0.0))
    reason = (F.when(c("kind").isNull(), F.lit("bad_topic"))
              .when(c("has_key") & c("client_id").isNull(), F.lit("bad_key"))
              .when(c("null_body") & is_payment, F.lit("null_body"))
              .when(c("null_body"), F.lit(None).cast("string"))
              .when(~c("is_object"), F.lit("bad_json"))
              .when(missing, F.lit("missing_field"))
              .when(bad_number, F.lit("bad_number"))
              .when(zero_rate, F.lit("zero_rate")))
    checked = typed.select("*", reason.alias("reason"))

    def valid(col: Column) -> Column:
        return F.when(c("reason").isNull(), col)

    # A credit without a body is a 0.0 euro credit; its other fields stay NULL.
    value_out = F.when(c("null_body"), F.lit(0.0)).otherwise(c("value"))
    currency_out = F.when(c("null_body"), F.lit(EURO)).otherwise(c("currency_t"))
    decoded = checked.select(
        "topic", "partition", "offset", "ts",
        valid(c("kind")).alias("kind"),
        valid(c("client_id")).alias("client_id"),
        valid(c("manager_id")).alias("manager_id"),
        valid(c("counter")).alias("counter"),
        valid(value_out).alias("value"),
        valid(currency_out).alias("currency"),
        valid(c("rate")).alias("rate"),
        valid(to_eur(value_out, currency_out, c("rate"))).alias("eur"),
        "reason", *keep)
    if distinct:
        # Copies of a record are identical rows, so a distinct over the decoded
        # columns keeps one per (topic, partition, offset). It plans as a hash
        # aggregate, unlike dropDuplicates on a subset, which needs first()
        # buffers and a sort-based aggregate. Rows are partitioned by record id
        # before it: copies are rare, so aggregating where the records are read
        # would only hold every row of a split in memory.
        decoded = (decoded.repartition(*RECORD_ID) if dealt is records and not dealt_out else decoded).distinct()
    return decoded


def decode_transactions(records: DataFrame, distinct: bool = True, kind: str | None = None,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records as typed transactions with their euro amount.

    With ``kind`` (``credit`` or ``payment``) the other topic is filtered out in
    the scan, so its bodies are never parsed.
    """
    if kind:
        records = records.where(F.col("topic") == (CREDIT_TOPIC if kind == "credit" else PAYMENT_TOPIC))
    return (decode_records(records, distinct, keep)
            .where(F.col("reason").isNull())
            .select(*TRANSACTION_COLUMNS, *keep))


def transaction_rejects(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Every invalid record once, with the first reason it fails."""
    return (decode_records(records, distinct)
            .where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason"))


def convert_to_eur(tx: DataFrame) -> DataFrame:
    """Each transaction's euro amount, using the rate carried in the event."""
    return tx.select("topic", "partition", "offset", "currency", "eur")


def stamped_amount() -> Column:
    """What a payment adds to its manager's revenue: 0.0 euro without a client key."""
    return F.when(F.col("client_id").isNull(), F.lit(0.0)).otherwise(F.col("eur"))


def payments_by_manager(tx: DataFrame) -> DataFrame:
    """Each payment attributed to the manager stamped on it, also without a client key."""
    return (tx.where(F.col("kind") == "payment")
            .select("topic", "partition", "offset", "manager_id", stamped_amount().alias("amount")))
