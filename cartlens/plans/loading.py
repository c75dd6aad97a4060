"""Loading the raw feeds into the stored tables, all-or-nothing appends, full
reloads, and the figures kept up to date with them.

Every load is safe to rerun.  A batch is named after its content and judged against the
tables without it, so a rerun decides as the first run did, and adds only what is missing
(see ``plans.store``).  No row is ever added twice, and no file is removed.

``replace_dataset`` validates everything before writing anything, and writes to a new
dataset root, so a failure leaves the stored tables as they were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.lookup import look_up
from cartlens.plans import integrity as ig
from cartlens.plans.storage import materialize
from cartlens.plans.store import OrderSummary, TableStore, batch_id
from cartlens.sources.schemas import KEYS, REFERENCES, SCHEMAS, SHOPPERS, TEXT_LIMITS
from cartlens.sources.tables import table_path

SHOPPER_COLUMNS = [f.name for f in SHOPPERS.fields]


@dataclass
class LoadResult:
    """Outcome of one feed load."""

    batch: str
    accepted: DataFrame
    quarantine: DataFrame


def _keys_present(stored: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """Keys of ``candidates`` that already occur in ``stored`` (one row each).

    A semi join keeps only the stored keys the feed asks about, so the big
    stored table is filtered, not joined back row by row.
    """
    asked = candidates.where(F.col(key).isNotNull()).select(key).distinct()
    return stored.select(key).join(asked, key, "left_semi").distinct().withColumn("_stored", F.lit(True))


def decide(typed: DataFrame, key: str, values: list[str], checks: list[tuple[str, Column]], counted: DataFrame) -> DataFrame:
    """Attach a decision to each typed feed record.

    ``decision`` is 'accepted' for the first copy (earliest received_at, then
    smallest ingest_id) of a clean record, 'repeat' for later identical
    copies, or the quarantine reason: the typing reason, else the first of
    ``checks`` that holds, else 'key_conflict' when records with the same key
    disagree on ``values``.  Records with a typing reason affect no other.

    ``counted`` is the written feed (see ``look_up``).
    """
    row = F.struct(*[F.col(c) for c in values])
    arrival = F.struct(F.col("received_at"), F.col("ingest_id"))
    per_key = (
        counted.where(F.col("reject_reason").isNull())
        .groupBy(key)
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"), F.min(arrival).alias("_first"))
    )
    joined = look_up(typed, per_key, key, counted)
    reason = F.col("reject_reason")
    for name, cond in checks:
        reason = F.coalesce(reason, F.when(cond, F.lit(name)))
    reason = F.coalesce(reason, F.when(~F.col("_lo").eqNullSafe(F.col("_hi")), F.lit("key_conflict")))
    decision = F.when(reason.isNotNull(), reason).when(arrival == F.col("_first"), "accepted").otherwise("repeat")
    return joined.withColumn("decision", decision).drop("_lo", "_hi", "_first")


def _load(store: TableStore, table: str, batch: str, decided: DataFrame) -> LoadResult:
    """Store a decided feed: first what is set aside, then the accepted rows."""
    decided = materialize(decided)
    quarantine = (
        decided.where(~F.col("decision").isin("accepted", "repeat"))
        .withColumnRenamed("decision", "reason")
        .drop("reject_reason")
    )
    store.add(f"{table}_quarantine", batch, quarantine, "ingest_id")
    accepted = decided.where("decision = 'accepted'").select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])
    return LoadResult(batch, store.add(table, batch, accepted, KEYS[table]), quarantine)


def load_shoppers(spark: SparkSession, shopper_feed: DataFrame, store: TableStore, batch: str | None = None) -> LoadResult:
    """Validate signup records and append the new shoppers; quarantine the rest.

    A record is accepted when it types cleanly, its id is not stored yet and
    every other clean record with that id carries the same values; of identical copies
    the earliest is kept and the others dropped as repeats.  Quarantine
    reasons: the typing reason, 'key_exists', 'key_conflict'.
    """
    batch = batch or batch_id(shopper_feed)
    return _load(store, "shoppers", batch, decide_shoppers(shopper_feed, store.read("shoppers", without=batch)))


def decide_shoppers(shopper_feed: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Typed signup records with the load's decision (see ``decide``), storing none of them."""
    typed = materialize(ig.conform_shopper_feed(shopper_feed))
    stored = _keys_present(shoppers, typed, "customer_id")
    return decide(
        look_up(typed, stored, "customer_id", typed),
        "customer_id",
        ["customer_name", "signup_date", "city"],
        [("key_exists", F.col("_stored").isNotNull())],
        typed,
    ).drop("_stored")


def load_order_feed(spark: SparkSession, order_feed: DataFrame, store: TableStore, batch: str | None = None) -> LoadResult:
    """Validate raw orders and append the new ones to purchases; quarantine the rest.

    Run after ``load_shoppers``: known customers are the stored shoppers,
    including those that load accepted.  A record is accepted when it types
    cleanly, its order id is not stored, its customer is NULL or known, and
    every other clean record with that order id agrees.  Late records are accepted like
    any other.  Quarantine reasons: the typing reason, 'key_exists',
    'unknown_customer', 'key_conflict'.

    Loading a batch again after its missing customers have signed up adds their orders.
    """
    batch = batch or batch_id(order_feed)
    decided = decide_orders(order_feed, store.read("purchases", without=batch), store.read("shoppers"))
    return _load(store, "purchases", batch, decided)


def decide_orders(order_feed: DataFrame, purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Typed order records with the load's decision (see ``decide``), storing none of them.

    ``shoppers`` are the known customers: the stored shoppers after the
    signup load.
    """
    typed = materialize(ig.conform_order_feed(order_feed))
    stored = _keys_present(purchases, typed, "order_id")
    known = _keys_present(shoppers, typed, "customer_id").withColumnRenamed("_stored", "_known")
    marked = look_up(look_up(typed, stored, "order_id", typed), known, "customer_id", typed)
    return decide(
        marked,
        "order_id",
        ["customer_id", "order_date", "order_amount", "payment_method"],
        [
            ("key_exists", F.col("_stored").isNotNull()),
            ("unknown_customer", F.col("customer_id").isNotNull() & F.col("_known").isNull()),
        ],
        typed,
    ).drop("_stored", "_known")


def load_and_restate_months(
    spark: SparkSession, shopper_feed: DataFrame, order_feed: DataFrame, store: TableStore, batch: str | None = None
) -> DataFrame:
    """Load both feeds, bring the stored monthly figures up to date and report the months that changed.

    One row per month that gained orders, however long ago it was (orders without a date form
    a NULL month): ``orders_before`` and ``revenue_before`` the load, and the same after.  The
    figures are kept in the summary ``month_rollup``, to which only changed months are
    added.  Running the job again, after a stop or after success, reports the same.
    """
    months = OrderSummary(store, "month_rollup")
    load_shoppers(spark, shopper_feed, store)
    loaded = load_order_feed(spark, order_feed, store, batch)
    months.refresh(loaded.batch)
    changed = loaded.accepted.select(F.trunc("order_date", "month").alias("_changed")).distinct()
    before = months.read(without=loaded.batch).select("month", F.col("n_orders").alias("orders_before"), F.col("revenue").alias("revenue_before"))
    after = months.read().select("month", F.col("n_orders").alias("orders_after"), F.col("revenue").alias("revenue_after"))
    return (
        after.join(changed, F.col("month").eqNullSafe(F.col("_changed")), "left_semi")
        .join(before.withColumnRenamed("month", "_month"), F.col("month").eqNullSafe(F.col("_month")), "left")
        .select("month", F.coalesce("orders_before", F.lit(0)).alias("orders_before"), "revenue_before", "orders_after", "revenue_after")
        .orderBy(F.col("month").asc_nulls_last())
    )


def feed_load_summary(shopper_feed: DataFrame, order_feed: DataFrame, shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """What loading both feeds would do, without writing: records per table and decision.

    The signup load runs first in this preview as in the real loads, so the
    customers it would accept count as known for the orders.  Decisions are
    'accepted', 'repeat' (a later identical copy, dropped) or a quarantine
    reason.
    """
    # Feed-sized and used twice (counted, and as newly known customers), so
    # written once instead of looking up the stored shoppers twice.
    signups = materialize(decide_shoppers(shopper_feed, shoppers))
    accepted = signups.where(F.col("decision") == "accepted").select("customer_id")
    orders = decide_orders(order_feed, purchases, shoppers.select("customer_id").unionByName(accepted))
    counts = [
        d.groupBy("decision").agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("table_name"), "decision", "records")
        for name, d in (("shoppers", signups), ("purchases", orders))
    ]
    return counts[0].unionByName(counts[1]).orderBy("table_name", F.col("records").desc(), "decision")


def batch_violations(typed_batch: DataFrame, store: TableStore, table: str = "purchases", without: str | None = None) -> DataFrame:
    """Every rule a typed batch for ``table`` breaks, one row per record and rule.

    Rules: a typing reason, a key repeated in the batch, a key already
    stored (not counting the batch ``without``), a non-NULL reference missing from its
    parent table.  The batch carries an ``ingest_id`` to name its records and a ``reject_reason``.
    """
    key = KEYS[table]
    typed = materialize(typed_batch)
    counts = typed.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    stored = _keys_present(store.read(table, without), typed, key)
    marked = look_up(look_up(typed, counts, key, typed), stored, key, typed)
    missing = []
    for child, col, parent in REFERENCES:
        if child == table:
            flag = f"_known_{col}"
            known = _keys_present(store.read(parent), typed, col).withColumnRenamed("_stored", flag)
            marked = look_up(marked, known, col, typed)
            label = "unknown_customer" if parent == "shoppers" else f"unknown_{col.removesuffix('_id')}"
            missing.append(F.when(F.col(col).isNotNull() & F.col(flag).isNull(), F.lit(label)))
    rules = F.array_compact(
        F.array(
            F.col("reject_reason"),
            F.when(F.col("_n") > 1, F.lit("duplicate_in_batch")),
            F.when(F.col("_stored"), F.lit("key_exists")),
            *missing,
        )
    )
    return marked.select("ingest_id", key, F.explode(rules).alias("violation"))


@dataclass
class AppendResult:
    """Outcome of an all-or-nothing append."""

    accepted: bool
    table: DataFrame
    violations: DataFrame


def append_rows(
    spark: SparkSession, typed_batch: DataFrame, store: TableStore, table: str, batch: str | None = None
) -> AppendResult:
    """Append a typed batch to ``table`` only if no record breaks a rule.

    The whole batch is validated first, against itself and the stored
    tables.  When any record breaks a rule, nothing is added to the table and the
    violations are stored beside it; otherwise every record is appended
    once.  Either way the table is read back.  Appending the same batch twice is refused, as
    its keys are stored; after a stop half-way, the rest of it is appended.
    """
    batch = batch or batch_id(typed_batch)
    rows = typed_batch.select(*[f.name for f in SCHEMAS[table].fields])
    n_stored = store.rows(table).where(F.col("batch") == batch).count()
    unfinished = batch if n_stored < rows.count() else None
    violations = materialize(batch_violations(typed_batch, store, table, without=unfinished))
    refused = not violations.isEmpty()
    if refused:
        store.add(f"{table}_violations", batch, violations, ["ingest_id", "violation"])
    else:
        store.add(table, batch, rows, KEYS[table])
    return AppendResult(not refused, store.read(table), violations)


def append_purchases_batch(spark: SparkSession, typed_batch: DataFrame, store: TableStore, batch: str | None = None) -> AppendResult:
    """All-or-nothing append of a typed order batch (see ``append_rows``)."""
    return append_rows(spark, typed_batch, store, "purchases", batch)


def table_violations(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows breaking a declared rule, per table: NULL or repeated key, missing
    parent, over-long text, or a value that does not fit its declared type."""
    out = {}
    for name, df in tables.items():
        key = KEYS[name]
        checks = []
        dup = ig.key_violations(df, key).select(F.lit("key").alias("rule"))
        checks.append(dup)
        for child, col, parent in REFERENCES:
            if child == name:
                checks.append(ig.orphans(df, tables[parent], col).select(F.lit("reference").alias("rule")))
        too_long = None
        for col, limit in TEXT_LIMITS[name].items():
            cond = F.char_length(col) > limit
            too_long = cond if too_long is None else (too_long | cond)
        misfit = None
        for field in SCHEMAS[name].fields:
            stored = F.col(field.name).try_cast(field.dataType)
            back = stored.try_cast(df.schema[field.name].dataType)
            cond = F.col(field.name).isNotNull() & ~back.eqNullSafe(F.col(field.name))
            misfit = cond if misfit is None else (misfit | cond)
        checks.append(df.where(too_long).select(F.lit("too_long").alias("rule")))
        checks.append(df.where(misfit).select(F.lit("type").alias("rule")))
        merged = checks[0]
        for c in checks[1:]:
            merged = merged.unionByName(c)
        out[name] = merged
    return out


def replace_dataset(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Reload shoppers, purchases and purchase_lines together, or not at all.

    All three are validated first; only if none breaks a rule are they written, parents
    first, to the new dataset root ``target``, which must not hold them yet.  From then on jobs
    read that root.  The tables they replace stay where they are, to go back to or to remove.
    Columns offered in another type are cast to the declared one, and a value that the cast
    would change refuses the reload.  Returns one row per table: the offered row count and
    whether it was replaced.
    """
    order = ["shoppers", "purchases", "purchase_lines"]
    violations = table_violations(tables)
    counts = {name: tables[name].count() for name in order}
    ok = all(violations[name].isEmpty() for name in order)
    if ok:
        for name in order:
            rows = tables[name].select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields])
            rows.write.parquet(table_path(target, name))
    return spark.createDataFrame(
        [(name, counts[name], ok) for name in order],
        "table_name string, row_count long, replaced boolean",
    )


def refresh_customer_rollup(store: TableStore, batch: str) -> DataFrame:
    """Merge the orders of a loaded batch into the stored per-customer summary.

    Customers the batch does not touch keep their rows, and applying it again changes nothing.
    """
    return OrderSummary(store, "customer_rollup").refresh(batch)


# DuckDB SQL for the load decisions, over views named after the tables:
# common table expressions for the records each load accepts, and the
# statement of ``feed_load_summary``.
ACCEPTED_SHOPPERS_CTE = f"""
t AS ({ig.CONFORM_SHOPPER_FEED_SQL}),
k AS (SELECT customer_id, count(DISTINCT hash(customer_name, signup_date, city)) AS variants
      FROM t WHERE reject_reason IS NULL GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY reject_reason IS NOT NULL, received_at, ingest_id) AS rn FROM t),
accepted_shoppers AS (
  SELECT r.customer_id, r.customer_name, r.signup_date, r.city
  FROM r JOIN k ON r.customer_id = k.customer_id
  WHERE r.reject_reason IS NULL AND k.variants = 1 AND r.rn = 1
    AND r.customer_id NOT IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL)
)"""

ACCEPTED_ORDERS_CTE = f"""{ACCEPTED_SHOPPERS_CTE},
known AS (SELECT customer_id FROM shoppers UNION SELECT customer_id FROM accepted_shoppers),
o AS ({ig.CONFORM_ORDER_FEED_SQL}),
ok AS (SELECT order_id, count(DISTINCT hash(customer_id, order_date, order_amount, payment_method)) AS variants
       FROM o WHERE reject_reason IS NULL GROUP BY order_id),
orr AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY reject_reason IS NOT NULL, received_at, ingest_id) AS rn FROM o),
accepted_orders AS (
  SELECT orr.order_id, orr.customer_id, orr.order_date, orr.order_amount, orr.payment_method
  FROM orr JOIN ok ON orr.order_id = ok.order_id
  WHERE orr.reject_reason IS NULL AND ok.variants = 1 AND orr.rn = 1
    AND orr.order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)
    AND (orr.customer_id IS NULL OR orr.customer_id IN (SELECT customer_id FROM known WHERE customer_id IS NOT NULL))
)"""

LOAD_DECISIONS_CTE = f"""{ACCEPTED_ORDERS_CTE},
sd AS (
  SELECT r.ingest_id, CASE WHEN r.reject_reason IS NOT NULL THEN r.reject_reason
              WHEN r.customer_id IN (SELECT customer_id FROM shoppers WHERE customer_id IS NOT NULL) THEN 'key_exists'
              WHEN k.variants > 1 THEN 'key_conflict'
              WHEN r.rn = 1 THEN 'accepted' ELSE 'repeat' END AS decision
  FROM r LEFT JOIN k ON r.customer_id = k.customer_id
),
od AS (
  SELECT orr.ingest_id, CASE WHEN orr.reject_reason IS NOT NULL THEN orr.reject_reason
              WHEN orr.order_id IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL) THEN 'key_exists'
              WHEN orr.customer_id IS NOT NULL
                   AND orr.customer_id NOT IN (SELECT customer_id FROM known WHERE customer_id IS NOT NULL)
                THEN 'unknown_customer'
              WHEN ok.variants > 1 THEN 'key_conflict'
              WHEN orr.rn = 1 THEN 'accepted' ELSE 'repeat' END AS decision
  FROM orr LEFT JOIN ok ON orr.order_id = ok.order_id
)"""

FEED_LOAD_SUMMARY_SQL = f"""WITH {LOAD_DECISIONS_CTE}
SELECT 'shoppers' AS table_name, decision, CAST(count(*) AS BIGINT) AS records FROM sd GROUP BY decision
UNION ALL
SELECT 'purchases', decision, CAST(count(*) AS BIGINT) FROM od GROUP BY decision
"""
