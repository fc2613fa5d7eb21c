"""Common interface for the data sources that jobs read tables from."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.capacity import compute_table_usage
from fleetgauge.operators.readings import deduplicate_writes
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.schemas import READINGS, TableSpec


class Source(ABC):
    """Base class for data sources: a store, a directory of Parquet tables, a point log or a set of CSV files."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def read(
        self, spec: TableSpec, period: Period = ALL_TIME, device: str | None = None
    ) -> DataFrame:
        """Read a table's rows within ``period``, optionally filtered to one device."""
        df = self._rows(spec, period)
        return df if device is None else df.filter(F.col("device_id") == device)

    def stored_readings(
        self, period: Period = ALL_TIME, device: str | None = None
    ) -> DataFrame:
        """Return the latest write of each reading. Tables with unique keys skip deduplication to avoid a shuffle."""
        df = self.read(READINGS, period, device)
        return df if self.has_unique_keys(READINGS) else deduplicate_writes(df)

    def has_unique_keys(self, spec: TableSpec) -> bool:
        return False

    def usage(self, spec: TableSpec) -> DataFrame:
        """Return one row with a table's point count, field value count and bytes on disk."""
        return compute_table_usage(self.read(spec), spec)

    @abstractmethod
    def _rows(self, spec: TableSpec, period: Period) -> DataFrame: ...


class ParquetFolder(Source):
    """Source that reads each table from ``<path>/<name>.parquet``, which may be a file or a directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark)
        self.path = path

    def _rows(self, spec: TableSpec, period: Period) -> DataFrame:
        df = self.spark.read.schema(spec.ddl).parquet(
            f"{self.path}/{spec.name}.parquet"
        )
        return df if period == ALL_TIME else df.filter(period.covers(spec.time))
