"""Statistical views of customer value: first-spend correlation and regression,
RFM segments, and two learned scores (repeat purchase and churn risk).

Features are built per customer with grouped aggregations; the summary
statistics are single-pass aggregates and the learned models use Spark ML's
distributed logistic regression, so nothing is gathered on the driver except
the fitted coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.dates import month_of
from cartlens.functions.exact import attach
from cartlens.operators.retention import first_spend_profile
from cartlens.operators.rollups import customer_month_detail, customer_profile, customer_rollup, is_month_detail
from cartlens.plans.storage import ensure_checkpoint_dir, materialize


def _xy(purchases: DataFrame) -> DataFrame:
    """First-month spend x and lifetime revenue y per customer, both known."""
    return (
        first_spend_profile(purchases)
        .where(F.col("first_month_spend").isNotNull() & F.col("revenue").isNotNull())
        .select(
            F.col("first_month_spend").cast("double").alias("x"),
            F.col("revenue").cast("double").alias("y"),
        )
    )


def first_spend_ltv_correlation(purchases: DataFrame) -> DataFrame:
    """Pearson correlation of first-month spend and lifetime revenue across customers.

    NULL with fewer than two customers or when either has zero variance.
    """
    s = _moments(purchases)
    return s.select("customers", _correlation().alias("correlation"))


def _moments(purchases: DataFrame) -> DataFrame:
    """Count, sample covariance, variances and means of (x, y) in one pass."""
    return _xy(purchases).agg(
        F.count(F.lit(1)).alias("customers"),
        F.covar_samp("x", "y").alias("_cxy"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )


def _correlation() -> Column:
    """Pearson coefficient from the moments, NULL without variance.

    Computed here rather than with ``corr``, which raises on a zero variance
    under ANSI arithmetic; the guarded branch divides only when it is safe.
    """
    ok = (F.col("customers") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def ltv_first_month_regression(purchases: DataFrame) -> DataFrame:
    """Least-squares line ``lifetime = intercept + slope x first-month spend``.

    Closed form from one pass of moments: slope = cov(x, y) / var(x),
    intercept = mean(y) - slope x mean(x), r_squared = corr(x, y)^2 (NULL when
    y has no variance).  All NULL with fewer than two customers or no variance
    in x.
    """
    s = _moments(purchases)
    ok = (F.col("customers") >= 2) & (F.col("_vx") > 0)
    slope = F.col("_cxy") / F.col("_vx")
    r = _correlation()
    return s.select(
        "customers",
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(ok, r * r).alias("r_squared"),
    )


def latest_past_date(purchases: DataFrame) -> Column:
    """Scalar: the latest order date that is not in the future.

    Used as the default reference date, so typing errors far in the future do
    not move it.
    """
    return (
        purchases.where(F.col("order_date") <= F.current_date())
        .agg(F.max("order_date").alias("d"))
        .select("d")
        .scalar()
    )


def _as_of(purchases: DataFrame, as_of) -> Column:
    return latest_past_date(purchases) if as_of is None else F.lit(as_of).cast("date")


def _known_until(purchases: DataFrame, day: Column) -> DataFrame:
    """Rows of known customers up to ``day``; undated ones stay."""
    date = F.col("last_date" if is_month_detail(purchases) else "order_date")
    return purchases.where(F.col("customer_id").isNotNull() & (date.isNull() | (date <= day)))


def _fixed_as_of(purchases: DataFrame, as_of) -> Column:
    """The reference date as a literal, resolved once (for jobs that run eagerly).

    Model fitting runs Spark jobs at once anyway; resolving the single date
    first keeps every later expression free of repeated subqueries.
    """
    if as_of is None:
        as_of = purchases.where(F.col("order_date") <= F.current_date()).agg(F.max("order_date")).first()[0]
    return F.lit(as_of).cast("date")


def _score(value: Column, cuts: Column, higher_is_better: bool) -> Column:
    """1..5 from quintile cut points (an array of four values)."""
    above = sum(F.when(value > F.element_at(cuts, i), 1).otherwise(0) for i in range(1, 5))
    score = F.lit(1) + above
    return score if higher_is_better else F.lit(6) - score


SEGMENT_RULES = [
    ("champions", lambda r, f, m: (r >= 4) & (f >= 4) & (m >= 4)),
    ("loyal", lambda r, f, m: (r >= 3) & (f >= 4)),
    ("big_spenders", lambda r, f, m: (r >= 3) & (m >= 4)),
    ("new_or_promising", lambda r, f, m: (r >= 4) & (f <= 2)),
    ("cannot_lose", lambda r, f, m: (r <= 2) & (f >= 4)),
    ("at_risk", lambda r, f, m: (r <= 2) & (f >= 2)),
    ("hibernating", lambda r, f, m: r <= 2),
]


def rfm_segments(purchases: DataFrame, as_of=None) -> DataFrame:
    """Score known customers 1..5 on recency, frequency and spend; name a segment.

    Quintile cut points come from one approximate-percentile pass over the
    customers (bounded memory), then each customer is scored against them.
    Recency counts days from the latest dated order to ``as_of`` (default:
    the latest order date not in the future); customers without a dated
    order score 1 on recency.  A NULL revenue scores 1 on spend.
    """
    day = _as_of(purchases, as_of)
    # The per-customer base feeds both the cut points and the scores, so it
    # is written once rather than aggregated from the orders twice.
    base = materialize(
        customer_rollup(_known_until(purchases, day)).select(
            "customer_id",
            F.datediff(day, F.col("last_date")).alias("recency_days"),
            F.col("n_orders").alias("frequency"),
            F.col("revenue").alias("monetary"),
        )
    )
    probs = F.array(*[F.lit(p) for p in (0.2, 0.4, 0.6, 0.8)])
    cuts = base.agg(
        F.percentile_approx("recency_days", probs, 1000).alias("r"),
        F.percentile_approx("frequency", probs, 1000).alias("f"),
        F.percentile_approx(F.col("monetary").cast("double"), probs, 1000).alias("m"),
    )
    r_cut, f_cut, m_cut = F.col("_g.r"), F.col("_g.f"), F.col("_g.m")
    r = F.coalesce(_score(F.col("recency_days"), r_cut, higher_is_better=False), F.lit(1))
    f = _score(F.col("frequency"), f_cut, higher_is_better=True)
    m = F.coalesce(_score(F.col("monetary").cast("double"), m_cut, higher_is_better=True), F.lit(1))
    scored = attach(base, cuts).select(*base.columns, r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    rc, fc, mc = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = None
    for name, rule in SEGMENT_RULES:
        cond = rule(rc, fc, mc)
        segment = F.when(cond, F.lit(name)) if segment is None else segment.when(cond, F.lit(name))
    return scored.select(
        "*",
        F.concat(rc.cast("string"), fc.cast("string"), mc.cast("string")).alias("rfm_cell"),
        segment.otherwise(F.lit("needs_attention")).alias("segment"),
    )


def _logistic(features: list[str], label: str) -> Pipeline:
    assemble = VectorAssembler(inputCols=features, outputCol="_raw")
    scale = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True)
    model = LogisticRegression(
        featuresCol="_features", labelCol=label, probabilityCol="_prob", regParam=0.01, maxIter=100
    )
    return Pipeline(stages=[assemble, scale, model])


def _materialize(features: DataFrame) -> DataFrame:
    """Write a feature table once to the shared checkpoint folder.

    Scaling, fitting and scoring each pass over the features; reading them
    back from a reliable checkpoint avoids recomputing them from the orders
    every time and cuts the lineage the fitted model would otherwise replay.
    """
    ensure_checkpoint_dir(features.sparkSession)
    return features.checkpoint(eager=True)


def _probability() -> Column:
    """Probability of the positive class from the model's probability vector."""
    return vector_to_array(F.col("_prob")).getItem(1)


def _scored(features: list[str], train: DataFrame, rows: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` scored by a model fitted on ``train``; NULL scores when there is nothing to learn from."""
    if train.isEmpty():
        return rows, F.lit(None).cast("double")
    return _logistic(features, "label").fit(train).transform(rows), _probability()


REPEAT_FEATURES = [
    "first_month_spend_log",
    "first_month_orders",
    "first_month_active_days",
    "first_order_day_of_month",
    "first_order_weekday",
]


def repeat_purchase_features(purchases: DataFrame, as_of=None, observe_months: int = 3) -> DataFrame:
    """First-month behaviour and the repeat label per known customer.

    Features: log spend, orders and span of active days in the first calendar
    month, the day of month and weekday of the first order.  The label is 1
    when the customer ordered in one of the ``observe_months`` months after; it
    is NULL (not yet known) until those months are over at ``as_of``.  Later
    orders are not looked at.
    """
    day = _as_of(purchases, as_of)
    detail = customer_month_detail(_known_until(purchases, day))
    profile = customer_profile(detail).where(F.col("first_date").isNotNull())
    first = detail.join(
        profile.select("customer_id", F.col("first_month").alias("month")), ["customer_id", "month"]
    ).select(
        "customer_id",
        F.col("n_orders").alias("first_month_orders"),
        (F.datediff("last_date", "first_date") + 1).alias("first_month_active_days"),
    )
    # The label looks as far ahead for old customers as for recent ones.
    observed = F.col("first_month") < F.add_months(month_of(day), -observe_months)
    again = (
        detail.join(profile.select("customer_id", "first_month"), "customer_id")
        .where((F.col("month") > F.col("first_month")) & (F.col("month") <= F.add_months("first_month", observe_months)))
        .select("customer_id", F.lit(True).alias("_again"))
        .distinct()
    )
    later = F.coalesce(F.col("_again"), F.lit(False))
    return profile.join(first, "customer_id").join(again, "customer_id", "left").select(
        "customer_id",
        "first_month",
        "first_month_spend",
        F.log1p(F.greatest(F.coalesce(F.col("first_month_spend").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "first_month_spend_log"
        ),
        F.col("first_month_orders").cast("double").alias("first_month_orders"),
        F.col("first_month_active_days").cast("double").alias("first_month_active_days"),
        F.dayofmonth("first_date").cast("double").alias("first_order_day_of_month"),
        F.dayofweek("first_date").cast("double").alias("first_order_weekday"),
        F.when(observed, later.cast("double")).alias("label"),
    )


def repeat_purchase_model(purchases: DataFrame, as_of=None, observe_months: int = 3) -> DataFrame:
    """Probability that a customer orders again after the first month, for every customer.

    A logistic regression is fitted on customers whose label is known and
    applied to all known customers with a dated order.
    """
    day = _fixed_as_of(purchases, as_of)
    data = _materialize(repeat_purchase_features(purchases, day, observe_months))
    train = data.where(F.col("label").isNotNull())
    scored, chance = _scored(REPEAT_FEATURES, train, data)
    return scored.select(
        "customer_id",
        "first_month",
        "first_month_spend",
        F.col("first_month_orders").cast("long").alias("first_month_orders"),
        F.col("label").cast("int").alias("ordered_again"),
        chance.alias("repeat_probability"),
    )


CHURN_FEATURES = ["recency_days", "frequency_log", "monetary_log", "tenure_days", "avg_gap_days"]


def churn_features(purchases: DataFrame, as_of: Column) -> DataFrame:
    """Order-history features per known customer, from orders up to ``as_of``."""
    rows = purchases.where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & (F.col("order_date") <= as_of)
    )
    cr = customer_rollup(rows)
    span = F.datediff("last_date", "first_date")
    return cr.select(
        "customer_id",
        F.datediff(as_of, F.col("last_date")).cast("double").alias("recency_days"),
        F.log1p(F.col("n_orders").cast("double")).alias("frequency_log"),
        F.log1p(F.greatest(F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("monetary_log"),
        F.datediff(as_of, F.col("first_date")).cast("double").alias("tenure_days"),
        F.when(F.col("n_dates") > 1, span / (F.col("n_dates") - 1)).otherwise(F.lit(None)).cast("double").alias(
            "avg_gap_days"
        ),
        "n_orders",
        "revenue",
    ).fillna({"avg_gap_days": -1.0})


def churn_risk_model(purchases: DataFrame, as_of=None, horizon_days: int = 90) -> DataFrame:
    """Probability that each customer places no order in the next ``horizon_days``.

    Training looks back one horizon: features from orders up to
    ``as_of - horizon_days``, label 1 when the customer then ordered nothing
    up to ``as_of``.  The fitted model scores every customer with features as
    of ``as_of`` (default: the latest order date not in the future).
    """
    day = _fixed_as_of(purchases, as_of)
    cutoff = F.date_sub(day, horizon_days)
    past = churn_features(purchases, cutoff)
    came_back = (
        purchases.where(
            F.col("customer_id").isNotNull() & (F.col("order_date") > cutoff) & (F.col("order_date") <= day)
        )
        .select("customer_id")
        .distinct()
        .withColumn("_back", F.lit(True))
    )
    train = _materialize(
        past.join(came_back, "customer_id", "left").withColumn("label", F.when(F.col("_back"), 0.0).otherwise(1.0))
    )
    now = _materialize(churn_features(purchases, day))
    scored, chance = _scored(CHURN_FEATURES, train, now)
    return scored.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("n_orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
        F.col("tenure_days").cast("int").alias("tenure_days"),
        chance.alias("churn_probability"),
    )
