"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns; the last returns the packed sequences.  ``run``
writes the result of each stage as Parquet in the shared checkpoint folder and
reads it again for the next, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.corpus import table, tokenizer_file
from cartlens.llm.exact_dedup import exact_duplicates
from cartlens.llm.mixing import mix_sources
from cartlens.llm.ngram_join import near_duplicates
from cartlens.llm.packing import packed_documents
from cartlens.llm.toxicity import toxicity_score
from cartlens.plans.storage import materialize, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity score clears."""
    return docs.where(toxicity_score(docs, table(spark, root, "labels")) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of identical texts; of rows that repeat id and text, any one."""
    groups = (
        exact_duplicates(docs)
        .where("group_size > 1")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
        .agg(F.max("kept").alias("_kept"), F.count("*").alias("_rows"))
    )
    copies = materialize(groups.where("not _kept or _rows > 1"))
    hashed = docs.withColumn("_text_sha", F.sha2(F.coalesce("text", F.lit("")), 256))
    same = F.expr("doc_id <=> _id and _text_sha = _sha")
    rest = hashed.join(copies, same, "left_anti")
    repeated = copies.where("_kept")
    if not repeated.isEmpty():
        rest = rest.union(hashed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_text_sha"]))
    return rest.select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``: the id, or a new number for each text whose id is null or also has other rows."""
    repeated = materialize(docs.groupBy("doc_id").count().where("doc_id is null or count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs.withColumn("_row", F.col("doc_id").cast("long"))
    hashed = docs.withColumn("_text_sha", F.sha2(F.coalesce("text", F.lit("")), 256))
    pairs = hashed.select("doc_id", "_text_sha")
    pairs = pairs.where("doc_id is null").union(pairs.join(repeated, "doc_id", "left_semi")).distinct()
    free = max(docs.agg(F.max("doc_id")).first()[0] or 0, 0) + 1
    new = (F.monotonically_increasing_id() + F.lit(free)).alias("_new")
    numbers = materialize(pairs.select(F.col("doc_id").alias("_id"), F.col("_text_sha").alias("_sha"), new))
    same = F.expr("doc_id <=> _id and _text_sha = _sha")
    return hashed.join(numbers, same, "left").select(*docs.columns, F.coalesce("_new", "doc_id").alias("_row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every connected group of similar texts."""
    rows = numbered(docs)
    copies = near_duplicates(rows, "_row").where("component_id <> _row").select("_row")
    return rows.join(materialize(copies), "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The sources in their target weights: a document comes as often as the mix takes it."""
    rows = numbered(docs)
    copies = mix_sources(rows, id_col="_row").groupBy("_row").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    return (
        rows.join(materialize(copies), "_row")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
        .select(docs.columns)
    )


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every piece of every document in a sequence of at most 2048 tokens."""
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; returns the packed sequences."""
    docs = table(spark, root, "documents")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        out = f"{folder}/{number}-{name}"
        stage(spark, docs, root).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
