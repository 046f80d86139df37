"""Corpus jobs over the tables of a jobs folder, each returning one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm import (centroid_clusters, collocations, decontamination, language_id, ngram_join, personal_data,
                            quality_rules, secret_scan, sharding, source_mix, suffix_dedup, token_counts, warc)
from changelake.llm.spans import count_of, joined, of_kinds
from changelake.llm.tables import stored, use_small_batches
from changelake.session import fresh_dir
from changelake.tables import read_table


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Columns of the document table, for operators that look at whole texts."""
    use_small_batches(spark)
    return read_table(spark, tables_dir, "documents", list(columns))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their spans, and all spans."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    found = F.col("secrets")
    return secret_scan.with_secrets(docs).select(
        "doc_id",
        *(count_of(found, kind).alias(f"n_{kind}") for kind in secret_scan.KNOWN_FORMS),
        F.sha2(joined(of_kinds(found, secret_scan.KNOWN_FORMS)), 256).alias("base_sha256"),
        joined(found).alias("spans"))


def scan_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the known forms, a digest of their spans, and all spans."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    found = F.col("spans")
    return personal_data.personal_data(docs).select(
        "doc_id",
        *(count_of(found, kind).alias(f"n_{kind}") for kind in personal_data.KNOWN_FORMS),
        F.sha2(joined(of_kinds(found, personal_data.KNOWN_FORMS)), 256).alias("base_sha256"),
        joined(found).alias("spans"))


def rate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept.

    Texts under twenty words, or with over 30% of their words in repeated windows, fail at once;
    the rest is kept if it compresses like prose.
    """
    docs = documents(spark, tables_dir, "doc_id", "text")
    quality = F.col("quality")
    failed = (quality["n_words"] < 20) | (100 * quality["n_repeat_words"] > 30 * quality["n_words"])
    return quality_rules.with_quality(docs).select(
        "doc_id", *(quality[name].alias(name) for name in quality_rules.COUNTS[:5]),
        failed.alias("base_failed"), (~failed & quality_rules.well_compressed(quality)).alias("kept"),
        quality["ratio"].alias("ratio"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out from learning."""
    docs = documents(spark, tables_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return language_id.identified(docs, held_out | F.col("doc_id").isNull()).select(
        "doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard, its slot there, and its shard if there were one more."""
    docs = documents(spark, tables_dir, "doc_id", "text").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"), F.lit("key").alias("law"))
    grown = sharding.placed(docs, sharding.even_tree(shards + 1), region="grown_region", rack="grown_rack",
                            shard="grown_shard")
    return sharding.numbered(sharding.placed(grown, sharding.even_tree(shards)), text="text_crc32").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources at weights 1, 2, 3 in turn."""
    docs = documents(spark, tables_dir, "doc_id", "source", "text")
    sized = stored(docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"),
                               F.xxhash64("doc_id", "text").alias("place")), "mix-sizes")
    return source_mix.mixed(sized, source_mix.plan_mix(sized), F.col("place")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard_words")


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of similar documents and its number of links in it."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    return ngram_join.with_links(docs).select("doc_id", "class_id", "n_links")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and list the records as read back from them."""
    page = "urn:page:"
    pages = read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]).select(
        "page_id", F.col("url").alias("uri"), F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    records = warc.with_revisits(pages, "page_id")
    folder = fresh_dir(spark, "warc")
    archives = warc.write_archives(records.select(
        F.concat(F.lit(page), F.col("page_id").cast("string")).alias("record_id"), "uri", "record_type",
        F.concat(F.lit(page), F.col("refers_to").cast("string")).alias("refers_to"), "payload"), folder)

    def page_id(record: str):
        return F.when(F.col(record).startswith(page), F.substring(record, len(page) + 1, 20).cast("long"))

    return warc.read_archives(archives, folder, with_data=False).where("is_last").select(
        page_id("record_id").alias("page_id"), F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"), "record_type", page_id("refers_to").alias("refers_to"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a benchmark item in a document, exact or slightly edited."""
    return decontamination.leaked_items(documents(spark, tables_dir, "doc_id", "text"),
                                        read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))


def count_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Tokens of every document, in all and by line.

    ``ranks_path`` is a vocabulary in tiktoken's rank format; by default ``byte_bpe_50k.tiktoken`` in the
    folder that TOKENIZER_DIR names.
    """
    ranks = token_counts.read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = documents(spark, tables_dir, "doc_id", "text")
    return token_counts.with_token_counts(docs, ranks).select(
        "doc_id", F.col("tokens.total").alias("n_tokens"), F.col("tokens.crossing").alias("n_crossing"),
        F.col("tokens.by_section").alias("line_tokens"))


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, what is removed because an earlier one has it, and a digest of the rest."""
    return suffix_dedup.without_repeats(documents(spark, tables_dir, "doc_id", "text")).select(
        "doc_id", "n_bytes", F.expr("aggregate(removed, 0L, (n, r) -> n + r.end - r.start)").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def cluster_embeddings(spark: SparkSession, tables_dir: str, clusters: int = 40, rounds: int = 5,
                       dimensions: int = 64, seed: int = 2) -> DataFrame:
    """Every usable embedding's cluster and squared distance, with sums over its cluster and over all."""
    vectors = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"])
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    found, centroids = centroid_clusters.clustered(vectors, order, clusters, rounds, dimensions)
    found = stored(found.select("vec_id", "cluster", "distance"), "vector-clusters")
    texts = F.array(*(F.lit(",".join(map(str, c))) for c in centroids)).cast("array<string>")
    # At most one row a cluster.
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.crossJoin(F.broadcast(sums.agg(F.sum("cluster_inertia").alias("inertia"))))
    return found.join(F.broadcast(sums), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.get(texts, F.col("cluster")), 256).alias("centroid_sha256"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return collocations.collocations(documents(spark, tables_dir, "lang", "text"))
