"""Which web addresses to keep: by rules, and by a learned look at the address itself.

Rules name a host and the start of a path.  They speak of those sites alone, so
other sites of the same domain are not judged by them.  Elsewhere, words in the host such
as ``casino`` mark unwanted sites, and gradient-boosted trees find others built like them.
The trees see only length, depth, digits, entropy, parameters and endings, never the
words.  Sites are dealt into folds, and each is judged by trees that were fitted on the
others: an unmarked site that served as a wanted example could not be found otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.joins import attach
from cartlens.plans.storage import materialize

#: Words in a host that mark gambling, pills, pornography, advertising and pirated goods.
UNWANTED = (
    "casino|gambling|viagra|"
    "(?<![a-z])(?:poker|jackpots?|bets|betting|pills|cialis|porno?|xxx|ads|adservers?|warez)(?![a-z])"
)
#: Addresses with and without such words that the trees are fitted on, at most of each: those with the smallest hashes.
FIT_ROWS = 10_000
#: Groups of sites; each is judged by trees fitted on the others.
FOLDS = 4
#: Weight of a marked address: unmarked ones can be unwanted too, so they count for less.
MARKED_WEIGHT = 4
#: An ending's share of unwanted addresses is drawn towards that of all, as if by so many more addresses.
PRIOR_ROWS = 100
FEATURES = (
    "length", "host_length", "path_length", "host_parts", "depth", "digits", "entropy", "parameters",
    "hyphens", "encoded", "longest_part", "suffix_share",
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, parts, 1), capitals, capitals.lower()), F.regexp_extract(text, parts, 2)


def longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule (``host/path``) for a host or its subdomains and the start of a path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: (len(x), x)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def _lexical(rows: DataFrame) -> DataFrame:
    """Add the features of ``url``, ``host`` and ``path`` that need no statistics."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    chars = F.filter(F.split(url, ""), lambda c: c != "")
    share = lambda c: (size - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    parts = F.split("host", r"\.")
    return rows.select(
        "*",
        F.length(url).cast("double").alias("length"),
        F.length("host").cast("double").alias("host_length"),
        F.length("path").cast("double").alias("path_length"),
        F.size(parts).cast("double").alias("host_parts"),
        count(F.col("path"), "/").alias("depth"),
        (count(url, "[0-9]") / size).alias("digits"),
        entropy.alias("entropy"),
        count(url, "[?&][^&#=]+=").alias("parameters"),
        count(url, "-").alias("hyphens"),
        count(url, "%[0-9A-Fa-f]{2}").alias("encoded"),
        F.array_max(F.transform(parts, F.length)).cast("double").alias("longest_part"),
    )


def judge_urls(pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id", url_col: str = "url", seed: int = 3) -> DataFrame:
    """Host, path, deciding rule and verdict of every address.

    ``rules`` maps ``host/path`` to ``block`` or ``allow``.  Returns one row per row of
    ``pages``: the id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.
    Without a rule, an address is blocked if its host holds an unwanted word or the trees block it.
    Trees that lack marked or unmarked sites to learn from block nothing.  A null address, or one without ``://``, has an
    empty host and path and is judged like any other without a rule.  Repeated rows are each
    judged, with the same verdict.  Other columns are not read.
    """
    host, path = split_url(F.col(url_col))
    rows = pages.select(F.col(id_col).alias(id_col), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    unwanted = F.col("host").rlike(UNWANTED)
    suffix, fold = F.substring_index("host", ".", -1), F.pmod(F.xxhash64(F.substring_index("host", ".", -3)), F.lit(FOLDS)).cast("int")
    rows = rows.select("*", decided.alias("_decided"), unwanted.cast("double").alias("label"), suffix.alias("suffix"), fold.alias("fold"))

    # Statistics of an ending leave out the fold they are used for.
    counts = rows.groupBy("suffix", "fold").agg(F.sum("label").alias("marked"), F.count("*").alias("rows"))
    others = lambda c: F.sum(c).over(Window.partitionBy("suffix")) - F.col(c)
    counts = materialize(counts.select("*", others("marked").alias("other_marked"), others("rows").alias("other_rows")))
    marked, total = counts.agg(F.sum("marked"), F.sum("rows")).first()
    by_word = F.when(unwanted, "block").otherwise("allow")
    if not marked or marked == total:
        return rows.select(id_col, "host", "path", "rule", F.coalesce("_decided", by_word).alias("verdict"))
    share = (F.col("other_marked") + PRIOR_ROWS * marked / total) / (F.col("other_rows") + PRIOR_ROWS)
    ending = F.concat_ws(":", "fold", "suffix").alias("ending")
    shares = materialize(counts.select(ending, "rows", share.alias("suffix_share")))
    rows = rows.select("*", ending)

    def sample(label: int, size: float) -> DataFrame:
        chosen = rows.where(F.col("label") == label).orderBy(F.xxhash64("url"), "url").limit(FIT_ROWS)
        return chosen.withColumn("weight", F.lit(max(1.0, size / FIT_ROWS) * (MARKED_WEIGHT if label else 1)))

    examples = sample(0, total - marked).union(sample(1, marked)).join(shares, "ending")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    chosen = materialize(assembler.transform(_lexical(examples)).select("features", "label", "weight", "fold", "url").orderBy("url").coalesce(2))
    judged = assembler.transform(_lexical(attach(rows, shares, "ending", "rows", "url")))
    verdict = by_word
    for held in range(FOLDS):
        known = chosen.where(F.col("fold") != held)
        if known.agg(F.count_distinct("label")).first()[0] == 2:
            trees = GBTClassifier(
                maxIter=5, maxDepth=2, stepSize=0.3, minInstancesPerNode=5, seed=seed, weightCol="weight", predictionCol=f"_by_{held}"
            )
            judged = trees.fit(known).transform(judged).drop("rawPrediction", "probability")
            verdict = F.when((F.col("fold") == held) & (F.col(f"_by_{held}") == 1), "block").otherwise(verdict)
    return judged.select(id_col, "host", "path", "rule", F.coalesce("_decided", verdict).alias("verdict"))
