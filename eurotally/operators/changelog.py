"""Metric changelogs: publish current metrics as update records, apply updates.

Every metric travels as its own record on the ``client``, ``manager`` or
``results`` topic, with a self-describing envelope
``{"schema": {...}, "payload": {"id": ..., "<metric>": ...}}``. Applying a
changelog to a stored table is an upsert in which, per (id, metric), the
update with the greatest (timestamp, partition, offset) wins; values are
absolute, so applying the same updates twice leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eurotally.functions import envelopes as E
from eurotally.functions.json_fields import parse_json
from eurotally.functions.money import money_text
from eurotally.operators import metrics, windows
from eurotally.operators.leaders import biggest_debtor, top_manager
from eurotally.operators.transactions import evaluate_once

#: Client metrics in table order; the last one is a count.
CLIENT_METRICS = ["credits", "payments", "balance", "last_month_bill",
                  "payments_made_in_past_hour"]
MANAGER_METRICS = ["revenue"]
#: Overall results: three money totals, then two leader ids.
RESULT_METRICS = ["total_credits", "total_payments", "total_balance",
                  "client_w_biggest_debt", "manager_w_biggest_revenue"]
LEADER_METRICS = ["client_w_biggest_debt", "manager_w_biggest_revenue"]
COUNT_METRICS = ["payments_made_in_past_hour"]
#: Id of the one results row.
RESULTS_ID = -1


def metric_changelog(tx: DataFrame) -> DataFrame:
    """All eleven current metrics as rows of (topic, id, metric, value)."""

    def rows(df: DataFrame, topic: str, id_col: Column, metric: str, value: Column) -> DataFrame:
        return df.select(F.lit(topic).alias("topic"), id_col.cast("long").alias("id"),
                         F.lit(metric).alias("metric"), value.cast("double").alias("value"))

    def present(df: DataFrame, topic: str, id_col: Column, values: dict[str, Column]) -> DataFrame:
        """The metrics of each row that are not NULL, from one pass over ``df``."""
        each = [F.struct(F.lit(name).alias("metric"), value.cast("double").alias("value")) for name, value in values.items()]
        return df.select(F.lit(topic).alias("topic"), id_col.cast("long").alias("id"), F.inline(F.array(*each))).where("value is not null")

    parts = [
        present(metrics.client_sums(tx), "client", F.col("client_id"), {
            "credits": F.col("credits"), "payments": F.col("payments"), "balance": F.col("payments") - F.col("credits")}),
        rows(windows.latest_bill_per_client(tx), "client", F.col("client_id"), "last_month_bill",
             F.col("last_month_bill")),
        rows(windows.latest_hourly_count_per_client(tx), "client", F.col("client_id"),
             "payments_made_in_past_hour", F.col("payments_made_in_past_hour")),
        rows(metrics.revenue_per_manager(tx), "manager", F.col("manager_id"), "revenue",
             F.col("revenue")),
        present(metrics.totals(tx), "results", F.lit(RESULTS_ID), {
            name: F.col(name) for name in ["total_credits", "total_payments", "total_balance"]}),
    ]
    parts.append(rows(biggest_debtor(tx), "results", F.lit(RESULTS_ID), "client_w_biggest_debt",
                      F.col("client_id")))
    parts.append(rows(top_manager(tx), "results", F.lit(RESULTS_ID), "manager_w_biggest_revenue",
                      F.col("manager_id")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _schema_text(metric: Column, leader: Column) -> Column:
    value_type = F.when(leader, F.lit("int64")).otherwise(F.lit("double"))
    return F.concat(
        F.lit('{"type":"struct","fields":[{"type":"int64","optional":false,"field":"id"},'
              '{"type":"'), value_type, F.lit('","optional":false,"field":"'), metric,
        F.lit('"}],"optional":false}'))


def encode_metric_updates(changelog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode changelog rows as (topic, key, value) update records.

    Money is written with exactly four decimals, rounded half-even; counts and
    leader ids as plain integers. The record key is the entity id, except for
    the two leader metrics, whose key is the leader while the payload id
    stays -1. NULL metrics are skipped. Columns named in ``keep`` come first.
    """
    metric = F.col("metric")
    leader = metric.isin(*LEADER_METRICS)
    whole = leader | metric.isin(*COUNT_METRICS)
    value_text = F.when(whole, F.col("value").cast("long").cast("string")).otherwise(
        money_text(F.col("value")))
    key = F.when(leader, F.col("value").cast("long")).otherwise(F.col("id")).cast("string")
    payload = F.concat(F.lit('{"id":'), F.col("id").cast("string"), F.lit(',"'), metric,
                       F.lit('":'), value_text, F.lit("}"))
    body = F.concat(F.lit('{"schema":'), _schema_text(metric, leader), F.lit(',"payload":'),
                    payload, F.lit("}"))
    return (changelog.where(F.col("value").isNotNull())
            .select(*keep, "topic", key.alias("key"), body.alias("value")))


def decode_metric_updates(updates: DataFrame, topic: str, names: list[str],
                          whole: list[str] = ()) -> DataFrame:
    """Usable updates of one topic as (id, metric, value, ts, partition, offset).

    A usable record is a JSON object whose payload holds an integer ``id`` and
    exactly one of ``names`` with a JSON number (whole for ``whole``).
    """
    parsed = evaluate_once(
        updates.where(F.col("topic") == topic)
        .select("partition", "offset", F.col("timestamp").alias("ts"), "value"),
        [parse_json(F.col("value")).alias("v")], drop=("value",))
    p = F.col("v")
    members = [(F.when(F.lit(n in whole), E.integer_member(p, f"$.payload.{n}").cast("double"))
                .otherwise(E.number_member(p, f"$.payload.{n}"))).alias(n) for n in names]
    present = [F.col("v").isNotNull() & E.json_type(p, f"$.payload.{n}").isNotNull()
               for n in names]
    typed = evaluate_once(parsed, [
        (E.is_object(p) & E.is_object(p, "$.payload")).alias("usable"),
        E.integer_member(p, "$.payload.id").alias("id"),
        sum(F.coalesce(x.cast("int"), F.lit(0)) for x in present).alias("n_present"),
        *members,
    ], drop=("v",))
    chosen = F.coalesce(*[F.when(F.col(n).isNotNull(), F.lit(n)) for n in names])
    return (typed.where(F.col("usable") & F.col("id").isNotNull() & (F.col("n_present") == 1))
            .select("id", chosen.alias("metric"), F.coalesce(*[F.col(n) for n in names]).alias("value"),
                    "ts", "partition", "offset")
            .where(F.col("metric").isNotNull()))


def latest_per_metric(decoded: DataFrame, names: list[str]) -> DataFrame:
    """Last write per (id, metric), pivoted to one column per metric."""
    order = F.struct("ts", "partition", "offset")
    last = decoded.groupBy("id", "metric").agg(F.max_by("value", order).alias("value"))
    return last.groupBy("id").agg(
        *[F.max(F.when(F.col("metric") == n, F.col("value"))).alias(n) for n in names],
        *[F.max((F.col("metric") == n).cast("int")).alias(f"_has_{n}") for n in names])


def metric_reconciliation(computed: DataFrame, updates: DataFrame, tolerance: float = 0.0001) -> DataFrame:
    """Metrics whose last published value disagrees with the computed one.

    ``computed`` has the columns of :func:`metric_changelog`. Money may differ by
    ``tolerance``, as it is published with four decimals; counts and ids may not.
    """
    key = ["topic", "id", "metric"]
    results = decode_metric_updates(updates, "results", RESULT_METRICS, LEADER_METRICS)
    published = {
        "client": decode_metric_updates(updates, "client", CLIENT_METRICS, COUNT_METRICS),
        "manager": decode_metric_updates(updates, "manager", MANAGER_METRICS),
        "results": results.where(F.col("id") == RESULTS_ID),
    }
    stored = None
    for topic, rows in published.items():
        last = (rows.groupBy("id", "metric")
                .agg(F.max_by("value", F.struct("ts", "partition", "offset")).alias("stored"))
                .withColumn("topic", F.lit(topic)))
        stored = last if stored is None else stored.unionByName(last)
    allowed = F.when(F.col("metric").isin(*COUNT_METRICS, *LEADER_METRICS), F.lit(0.0)).otherwise(F.lit(tolerance))
    problem = (F.when(F.col("stored").isNull(), F.lit("not_stored"))
               .when(F.col("computed").isNull(), F.lit("not_computed"))
               .when(F.abs(F.col("stored") - F.col("computed")) > allowed, F.lit("differs")))
    return (stored.join(computed.withColumnRenamed("value", "computed"), key, "full_outer")
            .select(*key, problem.alias("problem"), "stored", "computed")
            .where(F.col("problem").isNotNull()))


def upsert(stored: DataFrame, latest: DataFrame, names: list[str],
           casts: dict[str, str] | None = None) -> DataFrame:
    """Merge pivoted updates into a stored table by ``id``.

    An updated column takes the update; other columns keep the stored value
    (NULL for an id that only the updates know). Missing ids are inserted.
    """
    casts = casts or {}
    merged = stored.join(latest, "id", "full_outer")
    cols = [F.col("id")]
    for column in stored.columns:
        if column == "id":
            continue
        if column in names:
            cols.append(F.when(F.col(f"_has_{column}") == 1, latest[column])
                        .otherwise(stored[column]).cast(casts.get(column, "double")).alias(column))
        else:
            cols.append(stored[column].alias(column))
    return merged.select(*cols)


def seeded_clients(accounts: DataFrame) -> DataFrame:
    """The client registry with every metric at its seed (0.0, count 0)."""
    return accounts.select("id", "name", "mymanager_id",
                           *[F.lit(0.0).alias(m) for m in CLIENT_METRICS[:-1]],
                           F.lit(0).cast("long").alias("payments_made_in_past_hour"))


def apply_client_changelog(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert client metric updates into a stored client table."""
    decoded = decode_metric_updates(updates, "client", CLIENT_METRICS, COUNT_METRICS)
    latest = latest_per_metric(decoded, CLIENT_METRICS)
    return upsert(stored, latest, CLIENT_METRICS, {"payments_made_in_past_hour": "long"})


def apply_manager_changelog(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert manager revenue updates into a stored manager table."""
    decoded = decode_metric_updates(updates, "manager", MANAGER_METRICS)
    return upsert(stored, latest_per_metric(decoded, MANAGER_METRICS), MANAGER_METRICS)


def empty_results(spark) -> DataFrame:
    return spark.createDataFrame(
        [(RESULTS_ID, None, None, None, None, None)],
        "id bigint, total_credits double, total_payments double, total_balance double, "
        "client_w_biggest_debt bigint, manager_w_biggest_revenue bigint")


def apply_results_changelog(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert overall result updates into the one-row results table."""
    decoded = (decode_metric_updates(updates, "results", RESULT_METRICS, LEADER_METRICS)
               .where(F.col("id") == RESULTS_ID))
    latest = latest_per_metric(decoded, RESULT_METRICS)
    casts = {m: "long" for m in LEADER_METRICS}
    return upsert(stored, latest, RESULT_METRICS, casts).where(F.col("id") == RESULTS_ID)
