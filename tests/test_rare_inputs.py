"""Small made-up inputs for rules that real data rarely touches."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartlens.functions import parsing
from cartlens.operators import approx, models, revenue
from cartlens.plans import loading
from cartlens.sources.schemas import SCHEMAS
from cartlens.sources.tables import read_table

PURCHASE = "order_id long, customer_id long, order_date date, order_amount decimal(10,2), payment_method string"


def orders(spark, rows):
    return spark.createDataFrame(
        [(i, c, dt.date.fromisoformat(d), Decimal(a), "UPI") for i, (c, d, a) in enumerate(rows)], PURCHASE
    )


def test_text_with_a_final_newline_or_tab_is_no_number_or_date(spark):
    for end in ("\n", "\t"):
        df = spark.createDataFrame([("123" + end, "2024-06-01" + end, "12.34" + end)], "n string, d string, a string")
        row = df.select(parsing.parse_long(F.col("n")), parsing.parse_day(F.col("d")), parsing.amount_to_cents(F.col("a"))).first()
        assert tuple(row) == (None, None, None)


def test_group_exactly_at_the_threshold_is_reported(spark):
    df = orders(spark, [(1 if i < 7 else 100 + i, "2024-01-01", "1") for i in range(100)])
    assert [tuple(r) for r in approx.heavy_hitter_customers(df, 0.07).collect()] == [(1, 7)]


def test_payment_method_in_other_letters_is_other(spark):
    df = spark.createDataFrame([("карта",), ("  ",), (None,)], "m string")
    assert [r[0] for r in df.select(revenue.payment_method_of(F.col("m"))).collect()] == ["other", "unknown", "unknown"]


def test_clean_record_behind_a_rejected_lookalike_is_accepted(spark):
    feed = spark.createDataFrame(
        [
            (1, "7", "Ann", "2024-02-30", "Oslo", dt.datetime(2024, 6, 1)),
            (2, "7", "Ann", None, "Oslo", dt.datetime(2024, 6, 2)),
            (3, "7", "Ann", None, "Oslo", dt.datetime(2024, 6, 3)),
        ],
        "ingest_id long, customer_id string, customer_name string, signup_date string, city string, received_at timestamp",
    )
    decided = loading.decide_shoppers(feed, spark.createDataFrame([], SCHEMAS["shoppers"]))
    got = {r.ingest_id: r.decision for r in decided.collect()}
    assert got[2] == "accepted" and got[3] == "repeat" and got[1] not in ("accepted", "repeat")


def test_reload_casts_exactly_or_refuses(spark, tmp_path):
    shoppers = spark.createDataFrame([(1, "Ann", dt.date(2024, 1, 1), "Oslo")], SCHEMAS["shoppers"])
    lines = spark.createDataFrame([], SCHEMAS["purchase_lines"])
    good = orders(spark, [(1, "2024-01-01", "12.30")])
    as_text = good.withColumn("order_id", F.col("order_id").cast("string"))
    target = str(tmp_path / "reload")
    offered = {"shoppers": shoppers, "purchases": as_text, "purchase_lines": lines}
    assert all(r.replaced for r in loading.replace_dataset(spark, offered, target).collect())
    assert read_table(spark, target, "purchases").collect() == good.collect()
    finer = good.withColumn("order_amount", F.lit(Decimal("12.3456")).cast("decimal(14,4)"))
    assert not any(r.replaced for r in loading.replace_dataset(spark, offered | {"purchases": finer}, f"{target}-2").collect())
    assert not (tmp_path / "reload-2").exists()


def test_scores_do_not_see_orders_after_their_date(spark):
    df = orders(spark, [(c, "2024-01-05", str(c)) for c in range(1, 9)] + [(1, "2204-01-01", "5"), (2, "2024-05-01", "5")])
    assert {r.recency_days for r in models.rfm_segments(df, "2024-01-10").collect()} == {5}
    rows = models.repeat_purchase_model(df, "2024-01-10").collect()
    assert len(rows) == 8 and all(r.ordered_again is None and r.repeat_probability is None for r in rows)
