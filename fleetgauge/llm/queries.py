"""Queries that run the text operators with production settings on a directory of ``<name>.parquet`` tables."""

import os
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.decontamination import find_contamination
from fleetgauge.llm.jaccard_join import jaccard_classes
from fleetgauge.llm.language import fit_language_model, identify_languages
from fleetgauge.llm.line_dedup import dedup_lines
from fleetgauge.llm.mixing import MixPlan, mix_sources
from fleetgauge.llm.personal_data import PII_KINDS, find_personal_data
from fleetgauge.llm.token_counts import count_tokens
from fleetgauge.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
_SMALL_TABLE_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions to run expensive text processing on all cores.

    Spark cannot split a Parquet row group, so a small table with few files would be processed by a single task. Such
    a table is repartitioned first; a large one already has enough splits and is not shuffled.
    """
    docs = read_table(spark, data_dir, "documents")
    paths = docs.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(paths) >= parallelism:
        return docs
    size_bytes = (
        spark.read.format("binaryFile")
        .load(f"{data_dir}/documents.parquet")
        .agg(F.sum("length"))
        .first()[0]
    )
    return docs.repartition(parallelism) if size_bytes <= _SMALL_TABLE_BYTES else docs


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def get_reference_sql(name: str) -> str:
    """Return the brute-force DuckDB reference SQL for the query ``name``."""
    return (
        files("fleetgauge.llm")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights 5, 2, 1 and at most two epochs."""
    return mix_sources(docs, weights=(5, 2, 1), share=1.5, max_epochs=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents ``held_out`` from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the rule-matched spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_seeds(kind: str) -> Column:
        return (
            F.size(F.filter(seeds, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    seeds = F.filter("spans", lambda span: span["is_seed"])
    return find_personal_data(read_repartitioned_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_seeds, PII_KINDS),
        F.sha2(format_spans(seeds), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(seeds)).cast("long").alias("n_discovered"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a SentencePiece vocabulary of 32,000 pieces."""
    docs = read_repartitioned_documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(
        docs, get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).summary()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams and a digest of the matching item ids."""
    contamination = find_contamination(
        read_repartitioned_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are within one edit of an earlier line in the corpus."""
    deduplicated = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "text",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's similarity class and match count at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_classes(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "n_links"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to models trained from the rules."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
