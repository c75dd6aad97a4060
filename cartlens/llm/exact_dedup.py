"""Exact duplicate documents, found by counting quotient filters.

Every partition counts the 64-bit fingerprints of its texts in a counting
quotient filter: the high bits (quotient) name a slot, the slot keeps the
sorted low bits (remainders) and how often each came.  Filters merge without
loss, slot by slot, by merging the sorted remainders and adding counts.
Fingerprints counted once belong to unique texts.  Only texts whose fingerprint
was counted more often are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.joins import attach
from cartlens.plans.storage import materialize

#: Fingerprints in one slot of the merged filter, on average.
SLOT_SIZE = 1 << 18
_FLUSH = 1 << 20


class CountingQuotientFilter:
    """Fingerprints as sorted quotients and remainders with exact counts."""

    def __init__(self, quotient_bits: int):
        self.shift = np.uint64(64 - quotient_bits)
        self.values = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)

    def add(self, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> None:
        counts = np.ones(len(fingerprints), np.int64) if counts is None else counts
        values = np.concatenate([self.values, fingerprints])
        self.values, at = np.unique(values, return_inverse=True)
        self.counts = np.bincount(at, np.concatenate([self.counts, counts]), len(self.values)).astype(np.int64)

    def slots(self) -> pa.RecordBatch:
        """One row per used quotient, with its remainders (sorted) and counts."""
        quotient = self.values >> self.shift
        there, starts = np.unique(quotient, return_index=True)
        remainder = self.values & ((np.uint64(1) << self.shift) - np.uint64(1))
        cut = lambda x: [part.tobytes() for part in np.split(x, starts[1:])][: len(there)]
        return pa.RecordBatch.from_pydict(
            {
                "quotient": there.astype(np.int64),
                "remainders": pa.array(cut(remainder), pa.binary()),
                "counts": pa.array(cut(self.counts), pa.binary()),
            }
        )


def fingerprint_counts(fingerprints: DataFrame) -> DataFrame:
    """Rows (fingerprint, copies) of the numbers in the only column that come more than once."""
    rows = fingerprints.count()
    bits = min(max(4, (rows // SLOT_SIZE).bit_length()), 31)

    def filters(batches):
        found = CountingQuotientFilter(bits)
        for batch in batches:
            found.add(batch.column(0).to_numpy().view(np.uint64))
            if len(found.values) > _FLUSH:
                yield found.slots()
                found = CountingQuotientFilter(bits)
        yield found.slots()

    def merge(table: pa.Table) -> pa.Table:
        slot = CountingQuotientFilter(bits)
        slot.add(
            np.frombuffer(b"".join(table.column("remainders").to_pylist()), np.uint64),
            np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int64),
        )
        often = slot.counts > 1
        quotient = np.uint64(table.column("quotient")[0].as_py()) << slot.shift
        return pa.table(
            {"fingerprint": (slot.values[often] | quotient).view(np.int64), "copies": slot.counts[often]}
        )

    return (
        fingerprints.mapInArrow(filters, "quotient long, remainders binary, counts binary")
        .groupBy("quotient")
        .applyInArrow(merge, "fingerprint long, copies long")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents with identical texts, and which one stays.

    Texts are compared whole and as they are; null counts as empty.  Of equal texts
    the row with the largest id stays (a null id is smaller than any other).

    Returns one row per row of ``docs``: the id, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` (lower-case hex of the UTF-8
    text).  If rows repeat both id and text, each is marked as kept.  Other columns
    of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), text.alias("text"))
    printed = rows.withColumn("fingerprint", F.xxhash64("text"))
    repeated = materialize(fingerprint_counts(printed.select("fingerprint")))

    # Byte by byte: grouping by the text itself. Copies shrink to one row per task first.
    groups = materialize(
        attach(printed, repeated, "fingerprint", "copies", id_col)
        .where("copies > 1")
        .groupBy("fingerprint", "text")
        .agg(F.max(id_col).alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    hashed = rows.select(id_col, F.sha2("text", 256).alias("text_sha256"))
    return attach(hashed, groups, "text_sha256", "group_size", id_col).select(
        id_col,
        F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col(id_col).eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )
