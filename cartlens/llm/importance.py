"""A sample of documents that resembles a target collection.

Runs of words are hashed into buckets.  How much more frequent a bucket is in the
target texts than in the documents is its gain; a document's weight is the mean gain of
its runs, looked up in one array.  Adding Gumbel noise, fixed by the document's id, and
taking the highest scores draws documents without replacement in proportion to their
weights.

The draw does not sort all documents: a quantile sketch brackets the lowest score that
is drawn, exact counts outside the bracket confirm or widen it, and only the bracket is
put in order to find the cut-off.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.operators.running import running_totals
from cartlens.plans.storage import materialize

#: Everything that is neither an ASCII letter or digit nor outside ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Half the width of the first bracket, as a share of all documents.
BRACKET = 0.005


def text_features(text: Column, longest: int, buckets: int) -> Column:
    """``n_words`` and ``features``: the bucket of every run of 1 to ``longest`` words, A-Z lower-cased, repeats included."""
    words = F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), SEPARATORS), lambda w: w != "")
    bucket = lambda run: (F.crc32(run) % buckets).cast("int")

    def runs(words: Column) -> Column:
        parts = [F.transform(words, bucket)]
        for n in range(2, longest + 1):
            starts = F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
            # Spark calls the lambda at once, so that it sees this ``n``.
            parts.append(F.transform(starts, lambda i: bucket(F.array_join(F.slice(words, i, n), " "))))
        return F.struct(F.size(words).alias("n_words"), F.concat(*parts).alias("features"))

    # The lambda computes the words once, however often they are referred to.
    return F.transform(F.array(words), runs)[0]


def bucket_counts(rows: DataFrame, buckets: int) -> list[int]:
    """How many features of all ``rows`` fall in each bucket."""
    counts = [0] * buckets
    for bucket, n in rows.select(F.explode("features").alias("b")).groupBy("b").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log of how much more frequent each bucket is in the target, one added to every count."""
    n, n_target, size = sum(documents), sum(target), len(documents)
    return [
        math.floor(1000 * math.log(float((t + 1) * (n + size)) / float((s + 1) * (n_target + size))))
        for s, t in zip(documents, target, strict=True)
    ]


def mean_gain(gains: list[int]) -> Column:
    """Floored mean gain of a row's features; 0 without any."""
    # Text folds into one array constant, where an array of columns would be thousands of expressions.
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<bigint>")
    total = F.aggregate("features", F.lit(0).cast("bigint"), lambda total, b: total + table[b])
    n = F.size("features")
    # Whole numbers throughout: a quotient in doubles could be rounded up.
    return F.transform(F.array(total), lambda t: F.when(n == 0, 0).otherwise(((t - F.pmod(t, n)) / n).cast("bigint")))[0]


def last_drawn(scored: DataFrame, drawn: int, total: int) -> int:
    """The score of number ``drawn`` of ``total`` rows, highest first."""
    place, width = 1 - drawn / total, BRACKET
    while True:
        shares = [max(0.0, place - width), min(1.0, place + width)]
        low, high = scored.select(F.percentile_approx("score", shares, 10_000)).first()[0]
        if width >= 1:
            low, high = scored.agg(F.min("score"), F.max("score")).first()
        above, inside = scored.agg(
            F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))
        ).first()
        if above < drawn <= above + inside:
            break
        width *= 4
    per_score = scored.where(F.col("score").between(low, high)).groupBy("score").count()
    order = [F.desc("score")]
    ranked = running_totals(per_score, order, {"upto": F.col("count")})
    return ranked.where(F.col("upto") >= drawn - above).agg(F.max("score")).first()[0]


def importance_sample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Draw ``percent`` of the documents so that their words resemble those of ``target``.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``:
    from 1, highest score first and ties to the smaller id, null when not drawn.  Only
    documents of at least ``least_words`` words are drawn or counted for the percentage.

    Null texts are empty; documents without features weigh 0.  A document without an id has
    no score and is not drawn.  Rows that repeat an id count and are drawn each on their own,
    in any order where they tie.
    """
    features = text_features(F.col("text"), longest, buckets).alias("_f")
    rows = materialize(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), features).select("doc_id", "_f.*"))
    wanted = target.select(features).select("_f.*")
    gains = bucket_gains(bucket_counts(rows, buckets), bucket_counts(wanted, buckets))

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("bigint")
    gumbel = F.floor(-1000 * F.log(-F.log((noise + 0.5) / F.lit(4294967296.0))))
    scored = materialize(
        rows.select("doc_id", "n_words", F.size("features").cast("bigint").alias("n_features"), mean_gain(gains).alias("weight")).withColumn(
            "score", F.col("weight") + gumbel
        )
    )
    eligible = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    pool = scored.where(eligible)
    total = pool.count()
    drawn = total * percent // 100
    unranked = F.lit(None).cast("bigint").alias("rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*columns, unranked)
    reached = F.coalesce(eligible & (F.col("score") >= last_drawn(pool, drawn, total)), F.lit(False))
    place = running_totals(scored.where(reached), [F.desc("score"), F.asc("doc_id")], {"place": F.lit(1)})
    ranked = place.select(*columns, F.when(F.col("place") <= drawn, F.col("place")).cast("bigint").alias("rank"))
    return ranked.unionByName(scored.where(~reached).select(*columns, unranked))
