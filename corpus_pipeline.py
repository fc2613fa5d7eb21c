"""Five-stage pipeline that builds a training mix from raw documents using ``fleetgauge.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage returns
only the ``documents`` columns; the last also adds its ordering columns. Stages accept nulls in any column, texts of
any length and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.decontamination import drop_contaminated
from fleetgauge.llm.jaccard_join import drop_near_duplicates
from fleetgauge.llm.language import UNDETERMINED, fit_language_model, identify_languages
from fleetgauge.llm.line_dedup import dedup_lines
from fleetgauge.llm.queries import read_table, plan_training_mix
from fleetgauge.runtime import work_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.25


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter to the languages learned from the labelled rows, and fill missing labels with the prediction.

    Texts that are null or contain no letters are dropped. If no row is labelled, the result is empty. Duplicate rows
    are preserved.
    """
    predictions_df = identify_languages(docs.select(*COLUMNS), fit_language_model(docs))
    accepted_df = predictions_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return accepted_df.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, recompute ``n_chars``, and drop rows that become blank.

    Texts that were already null or blank are unchanged. Duplicate rows are preserved and retain the same lines.
    """
    deduped_df = dedup_lines(docs.select(*COLUMNS))
    retained_df = deduped_df.filter(
        (F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return retained_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates. Null text is treated as empty."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing a passage from the ``benchmark`` table. Null texts and clean duplicates are preserved."""
    return drop_contaminated(
        docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Build the training mix: one row per sampled document and ``epoch``, to be read in ``position`` order.

    Texts without words are never sampled, null is treated as a separate source, and duplicate rows count individually.
    """
    return plan_training_mix(docs.select(*COLUMNS)).documents()


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result goes as Parquet into ``spark.checkpoint.dir`` and is reread."""
    work_dir = work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
