"""Spark session setup, the shared working directory, and caching and checkpointing helpers."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single streaming micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_MAX_BROADCAST_ROWS = 500_000
# Let AQE coalesce cached shuffle output. Otherwise every read schedules a task per partition, however small.
_COALESCED_CACHE = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# Number of active ``session_defaults`` blocks using each temporary default, keyed by (session ID, config key).
_default_ref_counts: Counter[tuple[str, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fleetgauge").config(
        map=_SESSION_SETTINGS | dict(settings or {})
    )
    return tune_local_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def tune_local_session(spark: SparkSession) -> SparkSession:
    """Tune parallelism for a local session without overriding explicit settings. This only affects performance.

    Rows are small, but windowing and per-device writes are expensive, so even small shuffles should use all cores.
    Spark's defaults of 200 state stores per stream and a task per listed directory only add overhead on one machine.
    Cluster sessions are returned unchanged.
    """
    if _is_local(spark):
        parallelism_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        )
        settings = dict.fromkeys(
            parallelism_keys, str(spark.sparkContext.defaultParallelism)
        )
        for key, value in (
            settings | {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}
        ).items():
            spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are not already set, unsetting them when the last block using them exits."""
    session_id = spark._jsparkSession.sessionUUID()
    with _defaults_lock:
        managed_keys = [
            key
            for key in settings
            if _default_ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _default_ref_counts[session_id, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _default_ref_counts[session_id, key] -= 1
                if not _default_ref_counts[session_id, key]:
                    del _default_ref_counts[session_id, key]
                    spark.conf.unset(key)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, from ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="fleetgauge-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result stays stable even if executors are lost."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    with session_defaults(rows.sparkSession, _COALESCED_CACHE):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fits_broadcast(count: int) -> bool:
    """Return whether a narrow DataFrame with ``count`` rows is small enough to broadcast."""
    return count <= _MAX_BROADCAST_ROWS


def broadcast_if_small(narrow_df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row count allows; otherwise leave it to a shuffle join."""
    return narrow_df.hint("broadcast") if fits_broadcast(count) else narrow_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def ensure_min_parallelism(rows: DataFrame, unique_column: str) -> DataFrame:
    """Repartition the input only if it has fewer partitions than cores, so expensive parsing uses every core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if rows.rdd.getNumPartitions() >= num_cores
        else rows.repartition(num_cores, unique_column)
    )


def empty_dataframe(spark: SparkSession, types: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the given column types."""
    return (
        spark.range(1)
        .filter("false")
        .selectExpr(
            *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items())
        )
    )
