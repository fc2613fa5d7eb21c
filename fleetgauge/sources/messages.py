"""Read device messages from files or Kafka."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.runtime import ensure_min_parallelism
from fleetgauge.schemas import MESSAGES, TableSpec

# Kafka offsets are only unique per partition, so message IDs encode both, with room for this many partitions.
_MAX_KAFKA_PARTITIONS = 2**16


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read captured messages from Parquet."""
    return ensure_min_parallelism(
        spark.read.schema(MESSAGES.ddl).parquet(path), "msg_id"
    )


def stream_files(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they appear under ``path``, oldest file first."""
    reader = spark.readStream.schema(spec.ddl)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    rows_per_batch: int = 2_000_000,
) -> DataFrame:
    """Stream messages forwarded to Kafka by a broker bridge. Requires Spark's Kafka connector on the classpath.

    The first run starts from the earliest offsets; later runs resume from the checkpoint.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": rows_per_batch,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using the key as the device topic and the timestamp as the arrival time."""
    return records.selectExpr(
        f"offset * {_MAX_KAFKA_PARTITIONS} + partition AS msg_id",
        "coalesce(make_valid_utf8(string(key)), '') AS topic",
        "coalesce(value, X'') AS payload",
        "unix_millis(timestamp) AS recv_ms",
        "double(NULL) AS proc_ms",
        "double(NULL) AS write_ms",
    )
