"""Jobs over the text tables of a dataset root, one per operation.

Each takes a session and the folder that holds ``documents``, ``labels``,
``pages`` and ``embeddings`` as ``<table>.parquet``, reads the whole table and
returns one result.  Rules and limits are those used in production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.exact_dedup import exact_duplicates
from cartlens.llm.importance import importance_sample
from cartlens.llm.main_text import extract_main_text
from cartlens.llm.mixing import mix_sources
from cartlens.llm.neighbours import nearest_neighbours
from cartlens.llm.ngram_join import near_duplicates
from cartlens.llm.packing import packed_documents
from cartlens.llm.quality_rules import quality_verdicts
from cartlens.llm.secrets import secret_summary
from cartlens.llm.token_counts import token_counts
from cartlens.llm.toxicity import toxicity_scores
from cartlens.llm.url_filter import judge_urls

#: Hosts and starts of paths that are decided by hand.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of documents that share at least 75% of their five-word sequences."""
    return near_duplicates(table(spark, root, "documents"), words=5, similarity=75)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical documents; the one with the largest id stays."""
    return exact_duplicates(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of one and a half times the corpus, sources weighing 5, 2, 1."""
    return mix_sources(table(spark, root, "documents"), weights=(5.0, 2.0, 1.0), share=1.5, copies=2)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens in training sequences of at most 2048."""
    return packed_documents(table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=2048)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    return nearest_neighbours(table(spark, root, "embeddings"), k=20, every=20)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page, and its length."""
    pages = extract_main_text(table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary of 32,000 pieces."""
    return token_counts(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep, by their addresses."""
    return judge_urls(table(spark, root, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return secret_summary(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep, by rules whose cut-offs lose few good ones in any language."""
    return quality_verdicts(table(spark, root, "documents"), table(spark, root, "labels")).drop("score")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words resemble those of the benchmark."""
    return importance_sample(table(spark, root, "documents"), table(spark, root, "benchmark"), percent=10, longest=1)
