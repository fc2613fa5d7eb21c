"""Inputs and working folders for running jobs over a folder of recorded tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.cleaning import clean_readings
from fleetgauge.operators.readings import get_max_timestamp
from fleetgauge.periods import Period
from fleetgauge.runtime import tune_local_session, work_folder
from fleetgauge.schemas import ARRIVAL_ORDER, MESSAGES, READINGS, TableSpec
from fleetgauge.sinks.store import Store
from fleetgauge.sources.messages import read_messages
from fleetgauge.sources.replay import Replay
from fleetgauge.sources.tables import ParquetFolder


class Recording(ParquetFolder):
    """A fleet's recorded Parquet tables. The latest timestamp is treated as the current time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(tune_local_session(spark), path)

    def messages(self) -> DataFrame:
        return read_messages(self.spark, f"{self.path}/{MESSAGES.name}.parquet")

    def cleaned(self) -> DataFrame:
        return clean_readings(self.read(READINGS))

    def last(
        self, lookback: str, spec: TableSpec = READINGS, device: str | None = None
    ) -> Period:
        """Return the lookback period ending at the table's latest timestamp, optionally for a single device."""
        return Period.parse(
            lookback, None, get_max_timestamp(self.read(spec, device=device), spec.time)
        )

    def message_replay(self) -> Replay:
        return Replay(self.read(MESSAGES), MESSAGES, ARRIVAL_ORDER)

    def reading_replay(self) -> Replay:
        return Replay(self.read(READINGS), READINGS, ["write_id"])


def new_store(spark: SparkSession) -> Store:
    return Store(spark, work_folder(spark, "store"))


def new_checkpoint_path(spark: SparkSession) -> str:
    return work_folder(spark, "progress")


def new_export_path(spark: SparkSession) -> str:
    return work_folder(spark, "exports")
