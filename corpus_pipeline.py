"""From raw documents to a training corpus in shards, stage by stage.

    run(spark, tables_dir)

applies STAGES in order to the ``documents`` table of a jobs folder.  Each stage takes the
documents that the one before has kept, written as Parquet, and keeps all their columns; the
last one adds each document's place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import decontamination, language_id, ngram_join, sharding, source_mix
from changelake.llm.tables import stored, use_small_batches
from changelake.tables import read_table

SHARDS = 16


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str,
                  languages: tuple[str, ...] | None = None) -> DataFrame:
    """Documents in some language, or in one of ``languages``, with the language told from their text as ``lang``.

    Texts that are null or have no letter go.  Without any label no language can be told; then the others
    keep their ``lang``, and all of them stay unless ``languages`` are given.
    """
    use_small_batches(spark)
    found = language_id.identified(docs.select(F.struct("*").alias("doc"), "text", "lang"))
    told = F.when(F.col("language.lang") != language_id.UNKNOWN, F.col("language.lang"))
    kept = found.where(told.isNotNull() | F.col("text").rlike(r"\p{L}")).withColumn("told", F.coalesce(told, "lang"))
    if languages is not None:
        kept = kept.where(F.col("told").isin(*languages))
    return kept.select(*(F.col("told").alias("lang") if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return ngram_join.with_links(docs).where("first_of_class").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in which no benchmark item occurs."""
    return decontamination.without_leaks(docs, read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Whole documents, as often as the mix of their sources takes them: not at all up to three times."""
    sized = docs.select(F.struct("*").alias("doc"), "source", source_mix.word_count(F.col("text")).alias("size"),
                        F.xxhash64("doc_id", "text").alias("place"))
    mixed = source_mix.mixed(sized, source_mix.plan_mix(sized), F.col("place"))
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its region, rack and shard, and its slot in the shard."""
    return sharding.numbered(sharding.placed(docs, sharding.even_tree(SHARDS)))


STAGES = [
    ("language identification", with_language),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus made of the ``documents`` in ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
