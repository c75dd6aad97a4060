"""Quality rules with cut-offs that limit how many good texts are lost.

Fixed rules drop texts that are very short or mostly repeat themselves.  All other
texts get one score: the most extreme of several measures (symbols, punctuation,
capitals, repeated words and lines), each compared with what good texts reach.  Half
of the labelled texts set that comparison.  The other half, which the score has not
seen, sets one cut-off per stratum: the exact binomial distribution says how many good
texts may lie beyond it so that, with the wanted confidence, at most the allowed share
of all good texts does.  The allowed error is split over the strata.

Everything is built-in Spark functions; a text is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.exact import attach
from cartlens.plans.storage import materialize

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Words in a row that count as a repetition when they occur twice in a text.
WINDOW = 8
#: Cut-off tables up to this many rows are broadcast.
BROADCAST_ROWS = 10_000
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Thousandths of a text's characters, words or lines that count as equal before two texts are compared.
_SLACK = 10


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in a run of ``size`` words that occurs at least twice in the text."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))

    def repeats(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        twice = _let(
            placed,
            lambda p: F.filter(p, lambda x, i: (x.h == F.get(p, i - 1).h) | (x.h == F.get(p, i + 1).h)),
        )
        # Runs that overlap share words: each adds those before the next run.
        return _let(
            F.sort_array(F.transform(twice, lambda x: x["at"])),
            lambda at: F.aggregate(
                F.transform(at, lambda x, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - x, F.lit(size)))),
                F.lit(0),
                lambda total, x: total + x,
            ),
        )

    return _let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(repeats(h))).cast("long")


def text_measures(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` without their texts, with ``COUNTS`` and the number of lines, capitals and other marks."""
    text = F.coalesce(text_col, F.lit(""))
    kept = lambda pattern: F.char_length(F.regexp_replace(text, pattern, "")).cast("long")
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    by_words = _let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
    by_lines = _let(
        lines,
        lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")),
    )
    return documents.select(
        *[c for c in documents.columns if c != text_col],
        by_words.alias("_w"),
        by_lines.alias("_l"),
        kept(r"[^#*$%&|<>]+").alias("n_symbols"),
        kept(r"\P{Lu}+").alias("n_capitals"),
        kept(r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+").alias("n_marks"),
    ).select("*", "_w.*", "_l.*").drop("_w", "_l")


def allowed_losses(n: Column, rate: float, error: Column) -> Column:
    """How many of ``n`` good texts may be lost so that the true share is above ``rate`` only with chance ``error``.

    The largest k with P(at most k of n at that rate) <= ``error``, from the exact
    binomial distribution; -1 if even k = 0 is more likely than that.
    """
    step = lambda s, i: F.struct(
        (s.term + F.log((n - i) / (i + 1) * F.lit(rate / (1 - rate)))).alias("term"),
        (s.total + F.exp(s.term)).alias("total"),
        F.when(s.total + F.exp(s.term) <= error, i).otherwise(s.k).alias("k"),
    )
    start = F.struct((n * F.log(F.lit(1 - rate))).alias("term"), F.lit(0.0).alias("total"), F.lit(-1).cast("long").alias("k"))
    # Beyond the expected number the chance is over one half.
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.floor(n * rate)), start, step, lambda s: s.k)


def cut_offs(scores: DataFrame, rate: float, error: float, price: int) -> DataFrame:
    """One row per stratum with a cut-off: texts scoring above it are to be rejected.

    ``scores`` has ``stratum``, an integer ``score`` and ``good`` (true or false) of labelled
    texts.  Of the cut-offs that keep the limit on lost good texts, the one that
    catches most bad texts is taken, a lost good text weighing as ``price`` caught ones, and
    from equally good ones the middle.  A stratum where nothing is gained has none.
    """
    counts = scores.groupBy("stratum", "score").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    )
    # One row per score, of which there are few: see ``score_of``.
    above = Window.partitionBy("stratum").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("stratum")
    beyond = lambda c: F.coalesce(F.sum(c).over(above), F.lit(0))
    sizes = counts.groupBy("stratum").agg(F.sum("good").alias("n"))
    n_strata = sizes.agg(F.greatest(F.count("*"), F.lit(1)).alias("n"))
    limits = attach(sizes, n_strata).select("stratum", allowed_losses(F.col("n"), rate, F.lit(error) / F.col("_g.n")).alias("limit"))
    ranked = (
        counts.select("stratum", "score", beyond("good").alias("lost"), (beyond("bad") - price * beyond("good")).alias("gain"))
        .join(limits.withColumnRenamed("stratum", "_s"), F.col("stratum").eqNullSafe(F.col("_s")))
        .where("lost <= limit AND gain > 0")
        .withColumn("best", F.max("gain").over(whole))
    )
    return ranked.where("gain = best").groupBy("stratum").agg(F.floor((F.min("score") + F.max("score")) / 2).alias("cut_off"))


def quality_verdicts(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    label_col: str = "quality",
    rate: float = 0.02,
    error: float = 0.05,
    price: int = 10,
    least_words: int = 20,
    most_repeated: int = 30,
) -> DataFrame:
    """Which texts to keep, with the counts behind it.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more than
    ``most_repeated`` percent of their words in repeated runs.  ``kept`` is false for those and
    for texts beyond their stratum's cut-off.  With chance 1 - ``error`` no stratum loses more
    than the share ``rate`` of its good texts to the cut-offs.

    Null texts count as empty.  A null stratum is one of its own.  Strata with too few
    labelled texts to promise anything have no cut-off, nor has any when there are no
    labels.  Ids with contradicting or null labels teach nothing; repeated rows of a text are
    each judged and teach once.
    """
    rows = documents.select("doc_id", F.col(stratum_col).cast("string").alias("stratum"), "text")
    measured = materialize(text_measures(rows))
    share = lambda part, whole: F.floor(1000 * F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    shares = {
        "symbols": share("n_symbols", "word_chars"),
        "marks": share("n_marks", "word_chars"),
        "capitals": share("n_capitals", "word_chars"),
        "repeats": share("n_repeat_words", "n_words"),
        "lines": share("n_dup_lines", "n_lines"),
    }
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("_low"), F.max(label_col).alias("_high"))
        .where("_low = _high")
        .select("doc_id", (F.col("_low") == 1).alias("good"))
    )
    judged = measured.where(~failed).select("doc_id", "stratum", *[c.alias(name) for name, c in shares.items()])
    labelled = materialize(judged.distinct().join(known, "doc_id"))
    for_fit = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    # What one good text in a hundred exceeds, per measure.
    usual = labelled.where(for_fit & F.col("good")).agg(
        *[F.coalesce(F.percentile_approx(name, 0.99), F.lit(1000)).alias(name) for name in shares]
    )

    def score_of(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
        """Whole percent of what good texts reach, by the most extreme measure: at most some 10,000 values."""
        extreme = [F.floor(100 * (c + _SLACK) / (F.col(f"_g.{name}") + _SLACK)) for name, c in measures.items()]
        return attach(rows, usual).withColumn("score", F.greatest(*extreme)).drop("_g")

    held_out = score_of(labelled.where(~for_fit), {name: F.col(name) for name in shares})
    limits = materialize(cut_offs(held_out, rate, error, price).withColumnRenamed("stratum", "_s"))
    if limits.count() <= BROADCAST_ROWS:
        limits = F.broadcast(limits)
    return (
        score_of(measured, shares)
        .join(limits, F.col("stratum").eqNullSafe(F.col("_s")), "left")
        .select(
            "doc_id",
            *COUNTS,
            failed.alias("base_failed"),
            (~failed & (F.col("cut_off").isNull() | (F.col("score") <= F.col("cut_off")))).alias("kept"),
            "score",
        )
    )
