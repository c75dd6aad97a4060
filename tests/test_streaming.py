"""The streamed order feed gives the same results as a batch statement,
however the feed is split into arrival files and across restarts."""

from __future__ import annotations

import os
import tempfile

import pytest

from cartlens.streaming import order_feed as of
from tests.compare import assert_same, duck
from tests.conftest import data_dir


def _split_feed(folder: str, parts: int, by: str) -> str:
    """Write the feed as ``parts`` files, ordered by ``by``, into a new folder."""
    out = tempfile.mkdtemp(prefix="feed-split-")
    con = duck(folder)
    for i in range(parts):
        con.execute(
            f"COPY (SELECT * FROM (SELECT *, ntile({parts}) OVER (ORDER BY {by}) AS part FROM order_feed) "
            f"WHERE part = {i + 1}) TO '{out}/feed-{i:03d}.parquet' (FORMAT PARQUET)"
        )
    return out


def _only(folder: str, keep: list[str]) -> str:
    """A folder holding just the named files of ``folder`` (hard links)."""
    out = tempfile.mkdtemp(prefix="feed-part-")
    for name in keep:
        os.link(os.path.join(folder, name), os.path.join(out, name))
    return out


def _results(state):
    return {
        "stream_order_feed_dedup": state.first_records(),
        "stream_monthly_revenue": state.monthly_revenue(),
        "stream_customer_activity": state.customer_activity(),
    }


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_single_run_matches_sql(spark, name):
    folder = data_dir(name)
    state = of.run_order_feed_stream(spark, folder, tempfile.mkdtemp(prefix="stream-state-"))
    con = duck(folder)
    for key, df in _results(state).items():
        assert_same(df, con, of.STREAM_SQL[key])


@pytest.mark.parametrize("order", ["received_at, ingest_id", "ingest_id DESC", "hash(ingest_id)"])
def test_many_batches_any_order(spark, order):
    folder = data_dir("odd")
    split = _split_feed(folder, 5, order)
    state = of.OrderFeedState(spark, tempfile.mkdtemp(prefix="stream-state-"))
    state.run(of.feed_stream(spark, split, max_files_per_trigger=1))
    con = duck(folder)
    for key, df in _results(state).items():
        assert_same(df, con, of.STREAM_SQL[key])


def test_order_ids_share_states(spark, monkeypatch):
    monkeypatch.setattr(of, "KEY_GROUPS", 3)
    folder = data_dir("odd")
    state = of.OrderFeedState(spark, tempfile.mkdtemp(prefix="stream-state-"))
    state.run(of.feed_stream(spark, _split_feed(folder, 3, "hash(ingest_id)"), max_files_per_trigger=1))
    con = duck(folder)
    for key, df in _results(state).items():
        assert_same(df, con, of.STREAM_SQL[key])
    # Python is called once per stored state and batch.
    assert spark.read.format("statestore").load(state.part("_checkpoint/changes")).count() == 3


def test_state_is_kept_as_text(spark):
    state = of.OrderFeedState(spark, tempfile.mkdtemp(prefix="stream-state-"))
    # A made-up order record.
    record = spark.createDataFrame([(1, 7, 1, "{}")], "order_id long, arrived long, ingest_id long, record string")
    folder = tempfile.mkdtemp(prefix="records-")
    record.write.mode("append").parquet(folder)
    state.write({"changes": of.first_changes(spark.readStream.schema(record.schema).parquet(folder), "order_id")})
    stored = spark.read.format("statestore").load(state.part("_checkpoint/changes"))
    assert stored.count() == 1
    assert "array" not in stored.schema["value"].dataType.simpleString()


def test_records_are_typed_once_in_many_tasks(spark, monkeypatch, capsys):
    written = {}
    monkeypatch.setattr(of.OrderFeedState, "write", lambda self, results: written.update(results))
    of.OrderFeedState(spark, tempfile.mkdtemp(prefix="stream-state-")).keep_first(of.feed_stream(spark, tempfile.mkdtemp(prefix="feed-")))
    assert sorted(written) == ["changes", "rejected"]
    for rows in written.values():
        rows.explain()
        plan = capsys.readouterr().out
        filters = [line for line in plan.splitlines() if "Filter" in line]
        assert filters and not any("RLIKE" in line for line in filters)
        assert "hashpartitioning(ingest_id" in plan


def test_restart_continues_without_repeats(spark):
    folder = data_dir("odd")
    split = _split_feed(folder, 4, "received_at, ingest_id")
    names = sorted(os.listdir(split))
    landing = _only(split, names[:2])
    state_root = tempfile.mkdtemp(prefix="stream-state-")
    of.OrderFeedState(spark, state_root).run(of.feed_stream(spark, landing, max_files_per_trigger=1))
    for name in names[2:]:
        os.link(os.path.join(split, name), os.path.join(landing, name))
    state = of.OrderFeedState(spark, state_root)
    state.run(of.feed_stream(spark, landing, max_files_per_trigger=1))
    state.run(of.feed_stream(spark, landing, max_files_per_trigger=1))
    con = duck(folder)
    for key, df in _results(state).items():
        assert_same(df, con, of.STREAM_SQL[key])


@pytest.mark.parametrize("stream", ["changes", "months", "customers"])
def test_replayed_batch_gives_same_results(spark, stream):
    folder = data_dir("odd")
    split = _split_feed(folder, 3, "hash(ingest_id)")
    state_root = tempfile.mkdtemp(prefix="stream-state-")
    state = of.OrderFeedState(spark, state_root)
    state.run(of.feed_stream(spark, split, max_files_per_trigger=1))
    before = {k: sorted(map(repr, df.collect())) for k, df in _results(state).items()}
    # Simulate a stop after the last batch wrote its results but before it
    # was committed: the restart must replay that batch without changing them.
    commits = os.path.join(state_root, "_checkpoint", stream, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    state.run(of.feed_stream(spark, split, max_files_per_trigger=1))
    after = {k: sorted(map(repr, df.collect())) for k, df in _results(state).items()}
    assert after == before


def test_results_are_empty_before_the_first_batch(spark):
    state = of.OrderFeedState(spark, tempfile.mkdtemp(prefix="stream-state-"))
    assert [df.count() for df in (*_results(state).values(), state.rejected())] == [0, 0, 0, 0]
