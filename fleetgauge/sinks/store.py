"""The store: a directory of partitioned Parquet tables with idempotent appends, upserts, deletes and compaction.

New rows are appended to their partitions as new files. Existing rows are modified only through dynamic partition
overwrite, which stages the new partitions and commits them once all tasks succeed. Every operation is safe to retry
after a failure. Concurrent writers to the same table are not supported.

Only partition metadata is collected to the driver; ``fleetgauge.sinks.layout`` fixes the number of partitions per day.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import folders
from fleetgauge.functions import exprs
from fleetgauge.periods import ALL_TIME, Period
from fleetgauge.runtime import broadcast_if_small, cached, checkpoint, empty_dataframe
from fleetgauge.schemas import TableSpec, to_ddl
from fleetgauge.sinks import partition_writes
from fleetgauge.sinks.layout import (
    DAY,
    PART,
    Layout,
    time_range_predicate,
    get_day_folder,
    parse_slot_and_bucket,
)
from fleetgauge.sources.tables import Source

_LOAD_ID_COLUMN = "load_id"
# Metadata stored alongside the data: the table layout, each writer's latest load ID, and the empty partition marker.
_LAYOUT = "_layout.json"
_LOADS = "_loads"
_EMPTIED = "_EMPTIED"
# All files from a single Spark write share the same UUID in their names.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")


class Table:
    """A partitioned Parquet table in the store."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec) -> None:
        self.spark = spark
        self.path = path
        self.spec = spec
        self._partitioning = (
            {DAY: "date", PART: "string"} if spec.time else {PART: "string"}
        )
        path_segments = ", ".join(
            f"concat('{name}=', {name})" for name in self._partitioning
        )
        self._folder = f"concat_ws('/', {path_segments})"
        self._saved_layout: Layout | None = None

    def read(self, period: Period = ALL_TIME) -> DataFrame:
        """Read the rows within ``period`` without listing other days' files. An unwritten table reads as empty.

        Raises ``IncompleteTableError`` if an unfinished overwrite has left a partition missing.
        """
        partition_writes.check_complete(self.spark, self.path)
        if period == ALL_TIME:
            df = self._open([""] if folders.exists(self.spark, self.path) else [])
        else:
            first_slot, last_slot = self._layout.edge_slots(period)
            partition_filter = (
                f"{self._folder} >= '{first_slot}' AND {self._folder} < '{last_slot}~'"
            )
            df = (
                self._open(self._days(first_slot, last_slot))
                .filter(partition_filter)
                .filter(period.covers(self.spec.time))
            )
        return df.drop(_LOAD_ID_COLUMN, *self._partitioning)

    def read_spans(self, spans_df: DataFrame) -> DataFrame:
        """Read a superset of the rows in each time range of ``spans_df``, scanning only overlapping partitions.

        ``spans_df`` has the table's bucket columns and inclusive bounds ``first`` and ``last`` (null if open-ended).
        """
        partition_writes.check_complete(self.spark, self.path)
        layout = self._layout
        ranges_by_bucket = defaultdict(list)
        slot_bounds = (
            layout.slot("first"),
            f"if(last IS NULL, '~', {layout.slot('last')})",
        )
        slot_ranges = (
            spans_df.groupBy(*exprs(layout.bucket(self.spec), *slot_bounds))
            .agg(*exprs("unix_micros(min(first))"))
            .collect()
        )
        for bucket, first_slot, last_slot, _ in slot_ranges:
            ranges_by_bucket[bucket].append((first_slot, last_slot))
        _, first_slots, last_slots, start_times_us = (
            zip(*slot_ranges, strict=True) if slot_ranges else ((), ("~",), ("",), (0,))
        )

        def overlaps_any_span(partition: str) -> bool:
            slot, bucket = parse_slot_and_bucket(partition)
            return any(
                first_slot <= slot <= last_slot
                for first_slot, last_slot in ranges_by_bucket[bucket]
            )

        df = self._open(
            list(
                filter(
                    overlaps_any_span,
                    self._partitions(min(first_slots), max(last_slots)),
                )
            )
        )
        return df.filter(
            f"{self.spec.time} >= timestamp_micros({min(start_times_us)})"
        ).drop(_LOAD_ID_COLUMN, *self._partitioning)

    def has_unique_keys(self) -> bool:
        """Return whether rows have only ever been upserted, which guarantees unique keys."""
        return not folders.exists(self.spark, f"{self.path}/{_LOADS}")

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append rows without deduplicating by key. Retrying with the same ``load`` ID is idempotent.

        A writer with multiple loads uses ascending IDs of the form ``<writer>.<number>``, which share one marker file.
        """
        self._prepare_to_write()
        marker_path = f"{self.path}/{_LOADS}/{(load or 'unnamed').partition('.')[0]}"
        latest_load = folders.read_text_file(self.spark, marker_path)
        incoming_df = self._placed(df, self.spec.columns).withColumn(
            _LOAD_ID_COLUMN, F.lit(load).cast("string")
        )
        if load is None or latest_load is None or "" < latest_load < load:
            folders.write_text_file(self.spark, marker_path, load or "")
            self._add(incoming_df)
        else:
            with cached(incoming_df.selectExpr("*", "true AS _written")) as changes_df:
                self._replace(changes_df, changes_df.select(_LOAD_ID_COLUMN).distinct())

    def upsert(self, df: DataFrame, remove: DataFrame | None = None) -> None:
        """Upsert ``df``, fully replacing existing rows with the same key. Keys in ``df`` must be unique.

        Keys in ``remove`` are deleted unless they also appear in ``df``. The lookup scans only the key columns of the
        target partitions, within the time range of the changes. Only partitions containing an affected key are
        rewritten.
        """
        is_new = not folders.exists(self.spark, self.path)
        self._prepare_to_write()
        incoming_df = self._placed(df, self.spec.columns)
        if is_new:
            self._add(incoming_df)
            return
        changes_df = incoming_df.selectExpr("*", "true AS _written")
        if remove is not None:
            deletes_df = self._placed(remove, self.spec.key).selectExpr(
                "*", "false AS _written"
            )
            changes_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
        with cached(changes_df):
            self._replace(changes_df, changes_df.select(*self.spec.key))

    def delete(self, period: Period) -> Counter[date]:
        """Delete the rows within ``period`` and return the number deleted per UTC day.

        Partitions strictly between the period's first and last slots are truncated without scanning their data, with
        row counts taken from Parquet footers. Partitions that were already emptied are skipped.
        """
        partition_writes.recover_swap(self.spark, self.path)
        first_slot, last_slot = self._layout.edge_slots(period)
        files_by_partition = self._file_names(self._days(first_slot, last_slot))
        candidate_partitions = {
            partition
            for partition, files in files_by_partition.items()
            if first_slot <= parse_slot_and_bucket(partition)[0] <= last_slot
            and len(_extract_write_ids(files)) > (_EMPTIED in files)
        }
        interior_partitions = {
            partition
            for partition in candidate_partitions
            if first_slot < parse_slot_and_bucket(partition)[0] < last_slot
        }
        in_period = period.covers(self.spec.time)
        interior_df = self._open(interior_partitions, placeholders=True).selectExpr(
            f"{self._folder} AS folder", "true AS goes"
        )
        boundary_df = self._open(candidate_partitions - interior_partitions).selectExpr(
            f"{self._folder} AS folder", f"{in_period} AS goes"
        )
        counts_df = (
            interior_df.union(boundary_df)
            .groupBy("folder")
            .agg(*exprs("count_if(goes) AS gone", "every(goes) AS emptied"))
        )
        delete_stats = (
            counts_df.filter("gone > 0").collect() if candidate_partitions else []
        )

        rewrite_partitions = {row.folder for row in delete_stats if not row.emptied}
        self._overwrite(
            self._open(rewrite_partitions).filter(f"NOT {in_period}"),
            rewrite_partitions,
            {row.folder for row in delete_stats if row.emptied},
        )
        deleted_by_day: Counter[date] = Counter()
        for partition, deleted_count, _ in delete_stats:
            had_placeholder = (
                partition in interior_partitions
                and _EMPTIED in files_by_partition[partition]
            )
            deleted_by_day[
                date.fromisoformat(get_day_folder(partition).removeprefix(f"{DAY}="))
            ] += (deleted_count - had_placeholder)
        return deleted_by_day

    def compact(self, period: Period = ALL_TIME, min_writes: int = 2) -> int:
        """Compact partitions with files from at least ``min_writes`` writes, on the days overlapping ``period``.

        Rows are unchanged, so it is safe to stop between partitions. Returns the number of partitions compacted.
        """
        partition_writes.recover_swap(self.spark, self.path)
        days = self._days(*self._layout.edge_slots(period)) if self.spec.time else [""]
        fragmented_partitions = [
            partition
            for partition, files in self._file_names(days).items()
            if len(_extract_write_ids(files)) >= min_writes
        ]
        self._overwrite(self._open(fragmented_partitions), fragmented_partitions)
        return len(fragmented_partitions)

    @property
    def _layout(self) -> Layout:
        if self._saved_layout is None and (
            layout_json := folders.read_text_file(self.spark, f"{self.path}/{_LAYOUT}")
        ):
            self._saved_layout = Layout.parse(layout_json)
        return self._saved_layout or Layout.for_new_table(self.spark)

    def _prepare_to_write(self) -> None:
        layout = self._layout
        if self._saved_layout is None:
            folders.write_text_file(self.spark, f"{self.path}/{_LAYOUT}", str(layout))
            self._saved_layout = layout
        partition_writes.recover_swap(self.spark, self.path)

    def _days(self, first_slot: str, last_slot: str) -> list[str]:
        days = folders.glob_paths(self.spark, self.path, f"{DAY}=*")
        return [
            day
            for day in days
            if get_day_folder(first_slot) <= day <= get_day_folder(last_slot)
        ]

    def _partitions(self, first_slot: str, last_slot: str) -> list[str]:
        """List all partitions for the days from ``first_slot`` through ``last_slot``."""
        days = self._days(first_slot, last_slot)
        return [
            partition
            for day in days
            for partition in folders.glob_paths(
                self.spark, self.path, f"{day}/{PART}=*"
            )
        ]

    def _file_names(self, days: Iterable[str]) -> dict[str, list[str]]:
        files_by_partition = defaultdict(list)
        for day in days:
            for file_path in folders.glob_paths(
                self.spark, self.path, f"{day}/{PART}=*/*".lstrip("/")
            ):
                partition, _, file_name = file_path.rpartition("/")
                files_by_partition[partition].append(file_name)
        return files_by_partition

    def _open(
        self, subfolders: Collection[str], placeholders: bool = False
    ) -> DataFrame:
        """Read the given subdirectories of the table, including the load ID and partition columns."""
        types = {**self.spec.types, _LOAD_ID_COLUMN: "string", **self._partitioning}
        if not subfolders:
            return empty_dataframe(self.spark, types)
        reader = self.spark.read.schema(to_ddl(types)).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in sorted(subfolders)))
        return (
            df
            if placeholders
            else df.filter(f"NOT ({_LOAD_ID_COLUMN} <=> '{_EMPTIED}')")
        )

    def _placed(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.selectExpr(*columns, *self._layout.columns(self.spec))

    def _replace(self, changes_df: DataFrame, keys_df: DataFrame) -> None:
        """Delete rows matching ``keys_df`` from the partitions in ``changes_df``, and insert its ``_written`` rows."""
        time_bound_exprs = self._extremes() if self.spec.time in keys_df.columns else ()
        change_stats = self._per_partition(
            changes_df, "bool_or(_written)", *time_bound_exprs
        )
        existing_partitions = {
            partition
            for partition in change_stats
            if folders.exists(self.spark, f"{self.path}/{partition}")
        }
        matched_df = self._find(
            keys_df,
            existing_partitions,
            [
                ts
                for partition in existing_partitions
                for ts in change_stats[partition][1:]
            ],
        )
        match_stats = (
            {}
            if matched_df is None
            else self._per_partition(matched_df, "count(*)", "sum(count)")
        )

        incoming_df = changes_df.filter("_written").drop("_written")
        incoming_partitions = {
            partition
            for partition, (has_writes, *_) in change_stats.items()
            if has_writes
        }
        # Include new partitions in the overwrite, which often avoids a separate append.
        rewrite_partitions = (
            match_stats.keys() | (incoming_partitions - existing_partitions)
            if match_stats
            else set()
        )
        append_partitions = incoming_partitions - rewrite_partitions
        append_df = (
            self._within(incoming_df, append_partitions, incoming_partitions)
            if append_partitions
            else None
        )
        if match_stats:
            # Checkpoint first: the changes may be derived from the partitions about to be overwritten.
            append_df = checkpoint(append_df) if append_partitions else None
            matched_keys_df = broadcast_if_small(
                matched_df.select(keys_df.columns),
                sum(key_count for key_count, _ in match_stats.values()),
            )
            retained_df = _equi_join(
                self._open(match_stats), matched_keys_df, "left_anti"
            )
            merged_df = retained_df.unionByName(
                self._within(incoming_df, rewrite_partitions, incoming_partitions),
                allowMissingColumns=True,
            )
            delete_only_partitions = match_stats.keys() - incoming_partitions
            row_counts = (
                self._per_partition(self._open(delete_only_partitions), "count(*)")
                if delete_only_partitions
                else {}
            )
            emptied_partitions = {
                partition
                for partition, (row_count,) in row_counts.items()
                if row_count == match_stats[partition][1]
            }
            self._overwrite(
                merged_df, match_stats.keys() - emptied_partitions, emptied_partitions
            )
        if append_partitions:
            self._add(append_df)

    def _find(
        self,
        keys_df: DataFrame,
        partitions: set[str],
        time_bounds: Sequence[int | None],
    ) -> DataFrame | None:
        """Return the keys found in ``partitions`` with their partition and ``count``, or None if no match is possible.

        Given the min and max timestamps of the keys in ``time_bounds``, the join covers only the time range that
        overlaps the stored rows. For data arriving roughly in time order, this range does not grow with the table.
        """
        if not partitions:
            return None
        stored_df = self._open(partitions)
        if time_bounds:
            stored_df = stored_df.filter(
                time_range_predicate(self.spec.time, time_bounds)
            )
            ((candidate_count, *stored_time_bounds),) = stored_df.selectExpr(
                "count(*)", *self._extremes()
            ).collect()
            if not candidate_count:
                return None
            keys_df = keys_df.filter(
                time_range_predicate(self.spec.time, stored_time_bounds)
            )
        matched_df = _equi_join(stored_df, keys_df.hint("merge"), "left_semi")
        return checkpoint(
            matched_df.groupBy(*self._partitioning, *keys_df.columns).count()
        )

    def _extremes(self) -> list[str]:
        return [
            f"unix_micros({agg_func}({self.spec.time}))" for agg_func in ("min", "max")
        ]

    def _per_partition(self, df: DataFrame, *aggregates: str) -> dict[str, tuple]:
        """Collect aggregates by partition path. Paths are built after grouping, as per-row date formatting is slow."""
        stats_df = df.groupBy(*self._partitioning).agg(
            *exprs(f"struct({', '.join(aggregates)}) AS figures")
        )
        return {
            partition: tuple(stats)
            for partition, stats in stats_df.selectExpr(
                self._folder, "figures"
            ).collect()
        }

    def _within(
        self, df: DataFrame, target_partitions: set[str], source_partitions: set[str]
    ) -> DataFrame:
        if source_partitions <= target_partitions:
            return df
        return df.join(
            F.broadcast(self._partition_rows(target_partitions)),
            list(self._partitioning),
            "left_semi",
        )

    def _partition_rows(self, partitions: Iterable[str]) -> DataFrame:
        paths_df = self.spark.createDataFrame(
            pa.table({"folder": pa.array(sorted(partitions), pa.string())})
        )
        partition_map = "str_to_map(folder, '/', '=')"
        return paths_df.selectExpr(
            *(
                f"{dtype}({partition_map}.{name}) AS {name}"
                for name, dtype in self._partitioning.items()
            )
        )

    def _add(self, df: DataFrame) -> None:
        partition_writes.add(df, self.path, list(self._partitioning), self.spec.time)

    def _overwrite(
        self,
        df: DataFrame,
        rewrite_partitions: Collection[str],
        emptied_partitions: Collection[str] = (),
    ) -> None:
        """Overwrite partitions. Emptied ones get a placeholder row, since Spark skips those that receive no rows."""
        if not rewrite_partitions and not emptied_partitions:
            return
        if emptied_partitions:
            placeholders_df = self._partition_rows(emptied_partitions).selectExpr(
                "*", f"'{_EMPTIED}' AS {_LOAD_ID_COLUMN}"
            )
            df = df.unionByName(placeholders_df, allowMissingColumns=True)
        partition_writes.swap_partitions(
            df,
            self.path,
            list(self._partitioning),
            self.spec.time,
            [*rewrite_partitions, *emptied_partitions],
        )
        for partition in emptied_partitions:
            folders.write_text_file(self.spark, f"{self.path}/{partition}/{_EMPTIED}")


class Store(Source):
    """A root directory with one subdirectory per table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark)
        self.root = root

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/{spec.name}", spec)

    def has_unique_keys(self, spec: TableSpec) -> bool:
        return self.table(spec).has_unique_keys()

    def _rows(self, spec: TableSpec, period: Period) -> DataFrame:
        return self.table(spec).read(period)


def _equi_join(stored_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_conditions = exprs(
        *(f"stored.{name} <=> matches.{name}" for name in keys_df.columns)
    )
    return stored_df.alias("stored").join(
        keys_df.alias("matches"), join_conditions, how
    )


def _extract_write_ids(file_names: Iterable[str]) -> set[str]:
    return {
        write_id for name in file_names for write_id in _WRITE_ID_PATTERN.findall(name)
    }
