"""Typing and integrity checks for the shop tables and their raw feeds.

The stored tables declare primary keys, foreign keys and text limits that
Parquet does not enforce, so they are checked here: each check returns the
offending rows as a DataFrame, and the loaders refuse or quarantine what fails.
Raw feeds arrive as text; ``conform_*`` types each record to the stored schema
and names the first reason it cannot be stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cartlens.functions.parsing import (
    amount_to_cents,
    clean_text,
    is_amount,
    parse_day,
    parse_long,
)
from cartlens.sources.schemas import AMOUNT_LIMIT, PURCHASES, TEXT_LIMITS

PURCHASE_COLUMNS = [f.name for f in PURCHASES.fields]


def _first_reason(checks: list[tuple[str, object]]):
    """``CASE`` returning the first reason whose condition holds, else NULL."""
    expr = None
    for reason, cond in checks:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def conform_order_feed(order_feed: DataFrame) -> DataFrame:
    """Type raw order records to the purchases schema and flag the first problem.

    Keys, dates and amounts are trimmed, and empty text in them is NULL; the payment
    method stays exactly as sent.  Reasons, in order: bad_order_id,
    bad_customer_id, bad_date, bad_amount, amount_overflow (|amount| of
    100000000.00 or more after rounding to cents), too_long (payment method
    over 20 characters).  Every record is kept, repeats included.
    """
    oid, cid = clean_text(F.col("order_id")), clean_text(F.col("customer_id"))
    day, amt = clean_text(F.col("order_date")), clean_text(F.col("order_amount"))
    typed = order_feed.select(
        "ingest_id",
        parse_long(oid).alias("order_id"),
        parse_long(cid).alias("customer_id"),
        parse_day(day).alias("order_date"),
        amount_to_cents(amt).alias("_cents"),
        "payment_method",
        "received_at",
        oid.isNotNull().alias("_has_oid"),
        cid.isNotNull().alias("_has_cid"),
        day.isNotNull().alias("_has_day"),
        amt.isNotNull().alias("_has_amt"),
        F.coalesce(is_amount(amt), F.lit(False)).alias("_is_num"),
    )
    overflow = F.col("_is_num") & (
        F.col("_cents").isNull() | (F.abs(F.col("_cents")) >= F.lit(AMOUNT_LIMIT))
    )
    reason = _first_reason(
        [
            ("bad_order_id", F.col("order_id").isNull()),
            ("bad_customer_id", F.col("_has_cid") & F.col("customer_id").isNull()),
            ("bad_date", F.col("_has_day") & F.col("order_date").isNull()),
            ("bad_amount", F.col("_has_amt") & ~F.col("_is_num")),
            ("amount_overflow", overflow),
            ("too_long", F.char_length("payment_method") > TEXT_LIMITS["purchases"]["payment_method"]),
        ]
    )
    return typed.select(
        "ingest_id",
        "order_id",
        "customer_id",
        "order_date",
        F.when(~overflow, F.col("_cents")).cast(DecimalType(10, 2)).alias("order_amount"),
        "payment_method",
        "received_at",
        reason.alias("reject_reason"),
    )


_CLEAN = "nullif(trim({c}), '')"

CONFORM_ORDER_FEED_SQL = f"""
WITH c AS (
  SELECT ingest_id, {_CLEAN.format(c='order_id')} AS oid, {_CLEAN.format(c='customer_id')} AS cid,
         {_CLEAN.format(c='order_date')} AS day, {_CLEAN.format(c='order_amount')} AS amt,
         payment_method AS pay, received_at
  FROM order_feed
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(oid, '-?[0-9]+') THEN try_cast(oid AS BIGINT) END AS o,
    CASE WHEN regexp_full_match(cid, '-?[0-9]+') THEN try_cast(cid AS BIGINT) END AS cu,
    CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr(day, 1, 4) <> '0000'
         THEN CAST(try_strptime(day, '%Y-%m-%d') AS DATE) END AS d,
    coalesce(regexp_full_match(amt, '-?[0-9]+(\\.[0-9]+)?'), false) AS isnum,
    round(try_cast(regexp_extract(amt, '^(-?[0-9]+)', 1) || '.' ||
          rpad(substr(regexp_extract(amt, '\\.([0-9]+)$', 1), 1, 3), 3, '0') AS DECIMAL(38,3)), 2) AS cents
  FROM c
), f AS (
  SELECT *, isnum AND (cents IS NULL OR abs(cents) >= 100000000) AS overflow FROM t
)
SELECT ingest_id, o AS order_id, cu AS customer_id, d AS order_date,
       CAST(CASE WHEN isnum AND NOT overflow THEN cents END AS DECIMAL(10,2)) AS order_amount,
       pay AS payment_method, received_at,
       CASE WHEN o IS NULL THEN 'bad_order_id'
            WHEN cid IS NOT NULL AND cu IS NULL THEN 'bad_customer_id'
            WHEN day IS NOT NULL AND d IS NULL THEN 'bad_date'
            WHEN amt IS NOT NULL AND NOT isnum THEN 'bad_amount'
            WHEN overflow THEN 'amount_overflow'
            WHEN length(pay) > 20 THEN 'too_long' END AS reject_reason
FROM f
"""


def conform_shopper_feed(shopper_feed: DataFrame) -> DataFrame:
    """Type raw signup records to the shoppers schema and flag the first problem.

    Only the id and the signup date are trimmed; names and cities stay exactly
    as sent.  Reasons, in order: bad_customer_id, bad_date, too_long (name over
    50 or city over 30 characters).
    """
    cid, day = clean_text(F.col("customer_id")), clean_text(F.col("signup_date"))
    limits = TEXT_LIMITS["shoppers"]
    typed = shopper_feed.select(
        "ingest_id",
        parse_long(cid).alias("customer_id"),
        "customer_name",
        parse_day(day).alias("signup_date"),
        "city",
        "received_at",
        day.isNotNull().alias("_has_day"),
    )
    reason = _first_reason(
        [
            ("bad_customer_id", F.col("customer_id").isNull()),
            ("bad_date", F.col("_has_day") & F.col("signup_date").isNull()),
            (
                "too_long",
                (F.char_length("customer_name") > limits["customer_name"])
                | (F.char_length("city") > limits["city"]),
            ),
        ]
    )
    return typed.select(
        "ingest_id",
        "customer_id",
        "customer_name",
        "signup_date",
        "city",
        "received_at",
        reason.alias("reject_reason"),
    )


CONFORM_SHOPPER_FEED_SQL = f"""
WITH c AS (
  SELECT ingest_id, {_CLEAN.format(c='customer_id')} AS cid, customer_name,
         {_CLEAN.format(c='signup_date')} AS day, city, received_at
  FROM shopper_feed
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(cid, '-?[0-9]+') THEN try_cast(cid AS BIGINT) END AS cu,
    CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND substr(day, 1, 4) <> '0000'
         THEN CAST(try_strptime(day, '%Y-%m-%d') AS DATE) END AS d
  FROM c
)
SELECT ingest_id, cu AS customer_id, customer_name, d AS signup_date, city, received_at,
       CASE WHEN cu IS NULL THEN 'bad_customer_id'
            WHEN day IS NOT NULL AND d IS NULL THEN 'bad_date'
            WHEN length(customer_name) > 50 OR length(city) > 30 THEN 'too_long' END AS reject_reason
FROM t
"""


def conform_purchase_lines(purchase_lines: DataFrame) -> DataFrame:
    """Stored order lines with reject_reason 'too_long' for categories over 30 characters."""
    limit = TEXT_LIMITS["purchase_lines"]["product_category"]
    return purchase_lines.select(
        "*",
        F.when(F.char_length("product_category") > limit, F.lit("too_long"))
        .otherwise(F.lit(None).cast("string"))
        .alias("reject_reason"),
    )


CONFORM_PURCHASE_LINES_SQL = """
SELECT *, CASE WHEN length(product_category) > 30 THEN 'too_long' END AS reject_reason
FROM purchase_lines
"""


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, plus the NULL key if any row lacks one."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | F.col(key).isNull())
    )


def purchase_key_violations(purchases: DataFrame) -> DataFrame:
    """Order ids repeated in purchases, and the NULL id, with their row counts."""
    return key_violations(purchases, "order_id")


PURCHASE_KEY_VIOLATIONS_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS row_count FROM purchases
GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
"""


def order_feed_key_violations(order_feed: DataFrame, purchases: DataFrame) -> DataFrame:
    """Typed feed keys that are missing, repeated in the feed, or already stored.

    Feed keys are counted first (one row per key).  The stored order ids are
    first cut down to the feed's keys with a semi join, so the big table is
    filtered rather than de-duplicated in full.
    """
    keys = order_feed.select(parse_long(clean_text(F.col("order_id"))).alias("order_id"))
    counts = keys.groupBy("order_id").agg(F.count(F.lit(1)).alias("feed_count"))
    asked = counts.where(F.col("order_id").isNotNull()).select("order_id")
    stored = purchases.select("order_id").join(asked, "order_id", "left_semi").distinct()
    flagged = counts.join(stored.withColumn("in_store", F.lit(True)), "order_id", "left").select(
        "order_id", "feed_count", F.coalesce(F.col("in_store"), F.lit(False)).alias("in_store")
    )
    return flagged.where(F.col("order_id").isNull() | (F.col("feed_count") > 1) | F.col("in_store"))


ORDER_FEED_KEY_VIOLATIONS_SQL = f"""
WITH k AS (
  SELECT CASE WHEN regexp_full_match({_CLEAN.format(c='order_id')}, '-?[0-9]+')
              THEN try_cast({_CLEAN.format(c='order_id')} AS BIGINT) END AS order_id
  FROM order_feed
), c AS (SELECT order_id, count(*) AS n FROM k GROUP BY order_id)
SELECT c.order_id, CAST(c.n AS BIGINT) AS feed_count,
       c.order_id IS NOT NULL AND c.order_id IN (SELECT order_id FROM purchases) AS in_store
FROM c
WHERE c.order_id IS NULL OR c.n > 1 OR c.order_id IN (SELECT order_id FROM purchases)
"""


def orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``key`` matches no parent row (a NULL key is valid).

    The missing keys are found first from the distinct child keys (one row
    per key, so a key held by many child rows is no heavier than any other),
    then the child rows with those keys are picked by a semi join.
    """
    parents = parent.where(F.col(key).isNotNull()).select(key)
    keys = child.where(F.col(key).isNotNull()).select(key).distinct()
    missing = keys.join(parents, key, "left_anti")
    return child.join(missing, key, "left_semi").select(*child.columns)


def orphan_purchases(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Purchases whose customer does not exist in shoppers, repeats included."""
    return orphans(purchases, shoppers, "customer_id")


ORPHAN_PURCHASES_SQL = """
SELECT * FROM purchases p
WHERE p.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = p.customer_id)
"""


def orphan_purchase_lines(purchase_lines: DataFrame, purchases: DataFrame) -> DataFrame:
    """Order lines whose order does not exist in purchases, each at most once."""
    return orphans(purchase_lines, purchases, "order_id")


ORPHAN_PURCHASE_LINES_SQL = """
SELECT * FROM purchase_lines l
WHERE l.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchases p WHERE p.order_id = l.order_id)
"""


def split_consistent(df: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows by key into one copy per consistent key and the conflicting rows.

    A key is consistent when all its rows are identical in ``columns`` (NULL
    equal to NULL), so that one distinct row is left of them.  Repeats collapse
    before the shuffle, so a key with many rows costs no more than one with few.
    """
    rows = df.select(*columns).distinct()
    bad_keys = rows.groupBy(F.col(key).alias("_bad_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    bad = F.col(key).eqNullSafe(F.col("_bad_key"))
    return rows.join(bad_keys, bad, "left_anti"), df.join(bad_keys, bad, "left_semi")


def clean_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Restore the order key: one copy of exact repeats; disagreeing ids set aside.

    Returns (clean rows, conflicting rows).  No value is changed.
    """
    return split_consistent(purchases, "order_id", PURCHASE_COLUMNS)


CLEAN_PURCHASES_SQL = """
SELECT DISTINCT p.* FROM purchases p
WHERE p.order_id IN (
  SELECT order_id FROM (SELECT DISTINCT * FROM purchases) GROUP BY order_id HAVING count(*) = 1
)
"""


def _typed_column(name: str, dtype, source_type) -> tuple:
    """(typed value, unreadable flag, overflow flag) for one declared column."""
    from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType

    c = F.col(name)
    if isinstance(source_type, StringType) and not isinstance(dtype, StringType):
        text = clean_text(c)
        given = text.isNotNull()
        if isinstance(dtype, (LongType, IntegerType)):
            value = parse_long(text).try_cast(dtype)
            return value, given & value.isNull(), F.lit(False)
        if isinstance(dtype, DateType):
            value = parse_day(text)
            return value, given & value.isNull(), F.lit(False)
        if isinstance(dtype, DecimalType):
            cents = amount_to_cents(text)
            numeric = F.coalesce(is_amount(text), F.lit(False))
            over = numeric & (cents.isNull() | (F.abs(cents) >= F.lit(AMOUNT_LIMIT)))
            return F.when(~over, cents).cast(dtype), given & ~numeric, over
    if isinstance(dtype, DecimalType):
        exact = c.try_cast(DecimalType(38, dtype.scale + 1))
        cents = F.round(exact, dtype.scale)
        over = c.isNotNull() & (cents.isNull() | (F.abs(cents) >= F.lit(AMOUNT_LIMIT)))
        return F.when(~over, cents).cast(dtype), F.lit(False), over
    value = c.try_cast(dtype)
    return value, c.isNotNull() & value.isNull(), F.lit(False)


def conform_table(df: DataFrame, table: str) -> DataFrame:
    """Type ``df`` to the declared schema of a stored table and flag the first problem.

    Text columns are read strictly (trimmed, empty is NULL); typed columns are
    cast.  Money is rounded to cents, half away from zero.  Reasons, in this
    order: 'bad_<key>' for a missing or unreadable key, 'bad_<column>' for an
    unreadable value, 'amount_overflow' for money of 100000000.00 or more,
    'too_long' for text over its limit.  Columns the schema does not declare
    are dropped.
    """
    from cartlens.sources.schemas import KEYS, SCHEMAS

    schema, key = SCHEMAS[table], KEYS[table]
    source = {f.name: f.dataType for f in df.schema.fields}
    typed, bad, over = {}, {}, []
    for f in schema.fields:
        value, unreadable, overflow = _typed_column(f.name, f.dataType, source[f.name])
        typed[f.name], bad[f.name] = value, unreadable
        over.append(overflow)
    checks = [(f"bad_{key}", typed[key].isNull())]
    checks += [(f"bad_{f.name}", bad[f.name]) for f in schema.fields if f.name != key]
    any_over = over[0]
    for o in over[1:]:
        any_over = any_over | o
    checks.append(("amount_overflow", any_over))
    too_long = None
    for col, limit in TEXT_LIMITS.get(table, {}).items():
        cond = F.char_length(typed[col]) > limit
        too_long = cond if too_long is None else (too_long | cond)
    if too_long is not None:
        checks.append(("too_long", too_long))
    return df.select(*[typed[f.name].alias(f.name) for f in schema.fields], _first_reason(checks).alias("reject_reason"))
