"""A keyed table with upserts, expiry and compaction, stored as plain partitioned Parquet.

Rows are modified only through Spark's partition overwrite, so writes tolerate executor loss. Because
the overwrite deletes old files before the new ones are in place, the new slice contents are first
staged in a hidden directory of the table. If the application crashes during the swap, the next write
completes it from the staged data. Concurrent writers are not supported.
"""

import math
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tapemill import schemas
from tapemill.session import is_small_batch_session, create_empty_df, run_concurrently
from tapemill.sources.files import Location
from tapemill.sources.scratch import coalesce_by_size, read_scratch, write_scratch
from tapemill.sources.tables import TableSpec, assign_slice_starts

ROWS_PER_FILE = 1_000_000

_SMALL_SIZE_BYTES = 1024 * 1024

# A stream's next trigger updates only the latest slices of the previous write.
_MAX_CACHED_SLICES = 2

_TABLE_MARKER_PREFIX = "_slices-"
_SWAP_PREFIX = "_swap-"
_STARTED, _FINISHED = "_started", "_finished"


class Table:
    """A keyed Parquet table. Only metadata such as dates and minutes is collected to the driver, never rows."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.folder = Location(spark, path)
        self._layout = spec.layout
        self._schema = schemas.stored(spec.schema)
        self._newest_slices: dict[int, tuple[list[str], set[int]]] = {}

    def create(self) -> None:
        """Create the table if it does not exist, and recover any swap interrupted by a crash.

        Every write calls this first, which prevents overwriting a directory that is not a store table.
        """
        hidden_names = self.folder.names(hidden=True)
        if not any(name.startswith(_TABLE_MARKER_PREFIX) for name in hidden_names):
            if self.folder.names():
                raise ValueError(
                    f"{self.folder.path} holds files but is not a table of this store"
                )
            (
                self.folder / f"{_TABLE_MARKER_PREFIX}by-{self._layout.column}"
            ).make_folder()
        for swap_dir in (
            self.folder / name for name in hidden_names if name.startswith(_SWAP_PREFIX)
        ):
            if (swap_dir / _STARTED).exists() and not (swap_dir / _FINISHED).exists():
                self._merge(self._saved_rows(swap_dir))
                (swap_dir / _FINISHED).make_folder()

    def read(self) -> DataFrame:
        """Read all rows, treating a missing table as empty. A filter on ``bucket_date`` prunes partitions."""
        return self._scan([""] if self.folder.names() else [])

    def read_days(self, *days: date) -> DataFrame:
        """Read the given date partitions without listing any others."""
        return self._scan(
            [
                name
                for name in map(_date_partition_dir, days)
                if (self.folder / name).exists()
            ]
        )

    def day_sizes(self) -> DataFrame:
        """Return ``bucket_date, files, row_count`` for each non-empty date partition."""
        file_path = F.col("_metadata.file_path") if self.folder.names() else F.lit("")
        counts_df = self.read().groupBy("bucket_date", file_path).count()
        return counts_df.groupBy("bucket_date").agg(
            F.count("*").alias("files"), F.sum("count").alias("row_count")
        )

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have unique keys, fully replacing existing rows with the same key.

        Only the affected slices are rewritten. ``written_at`` defaults to the time of this write if the
        column is missing. The input is evaluated several times, so stage it if it is expensive to compute.
        """
        self.create()
        self._merge(with_write_timestamp(rows, self.spec))

    def load(self, rows: DataFrame) -> None:
        """Bulk load an empty table in one pass, with one slice per date. Each input task writes its own files."""
        self.create()
        if self.folder.names():
            raise ValueError(f"{self.folder.path} is not empty")
        self._overwrite(
            with_write_timestamp(rows, self.spec).withColumn("slice", F.lit(0))
        )

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the date partitions in ``affected_df`` using ``transform``, which may drop any or all rows.

        Each date is written as a single slice, or is dropped if no rows remain.
        """
        self.create()
        if not (days := _collect_partition_dates(affected_df)):
            return
        with self._swap(
            with_write_timestamp(transform(self.read_days(*days)), self.spec)
        ) as staged_df:
            staged_days = _collect_partition_dates(staged_df)
            sliced_days = {
                d
                for d in staged_days
                if set((self.folder / _date_partition_dir(d)).names()) - {"slice=0"}
            }
            if unsliced_days := staged_days - sliced_days:
                unsliced_df = staged_df.filter(
                    F.col("bucket_date").isin(*unsliced_days)
                ).withColumn("slice", F.lit(0))
                self._overwrite(unsliced_df.hint("rebalance", "bucket_date"))
            run_concurrently(
                self.spark,
                *[partial(self._overwrite_day, staged_df, day) for day in sliced_days],
            )
            self._overwrite_with_nothing(days - staged_days)

    def expire(self, cutoff: datetime) -> None:
        """Delete rows last written at or before ``cutoff``. Dates without expired rows are not rewritten."""
        if self.folder.exists():
            self.create()
            is_expired = F.col("written_at") <= F.lit(cutoff)
            self.rewrite(
                self.read().filter(is_expired), lambda rows: rows.filter(~is_expired)
            )

    def compact(self, cutoff_date: date, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact, in key order, each date before ``cutoff_date`` that has more files than its row count requires.

        All values are preserved, including ``written_at``. Staged rows are verified before replacing the originals.
        """
        if not self.folder.exists():
            return
        self.create()
        sizes = (
            self.day_sizes().filter(F.col("bucket_date") < F.lit(cutoff_date)).collect()
        )
        file_counts = {
            day: target
            for day, files, rows in sizes
            if files > (target := math.ceil(rows / rows_per_file))
        }
        if file_counts:
            with self._swap(self.read_days(*file_counts), verify=True) as df:
                run_concurrently(
                    self.spark,
                    *[
                        partial(self._overwrite_day, df, *args)
                        for args in file_counts.items()
                    ],
                )

    def _merge(self, updates_df: DataFrame) -> None:
        """Merge updates by key. A slice is not rewritten if its updates all follow its rows and start a new slice."""
        if not (positions := self._places_of(updates_df)):
            return
        existing_starts = self._slices_around(positions)
        covering_starts = sorted(
            {self._layout.holder(pos, existing_starts) for pos in positions} - {None}
        )
        stored_positions = self._places_held(covering_starts, updates_df.sparkSession)
        starts = assign_slice_starts(
            self._layout,
            positions | stored_positions,
            covering_starts,
            range(min(positions), max(positions) + 1),
        )
        target_starts = {starts[pos] for pos in positions}
        slice_moves = {
            (self._layout.holder(pos, covering_starts), starts[pos])
            for pos in stored_positions
        }
        if replaced_starts := {
            old for old, new in slice_moves if new in target_starts or new != old
        }:
            stored_df = self._read_slices(replaced_starts, updates_df.sparkSession)
            # For small batches, staging all updates with the stored rows is cheaper than reading them again.
            is_small = is_small_batch_session(stored_df.sparkSession)
            is_staged = (
                F.lit(True)
                if is_small
                else self._place.between(min(replaced_starts), max(stored_positions))
            )
            with self._swap(
                _merge_by_key(stored_df, updates_df.filter(is_staged), self.spec.key)
            ) as staged_df:
                merged_df = (
                    staged_df
                    if is_small
                    else staged_df.unionByName(updates_df.filter(~is_staged))
                )
                self._overwrite_slices(merged_df, starts.values())
        else:
            self._overwrite_slices(updates_df, target_starts)
        self._newest_slices = {
            start: (
                self._slice_folder(start).names(),
                {pos for pos in starts if starts[pos] == start},
            )
            for start in sorted(target_starts)[-_MAX_CACHED_SLICES:]
        }

    @contextmanager
    def _swap(self, rows: DataFrame, verify: bool = False) -> Iterator[DataFrame]:
        """Yield a staged copy of ``rows``, deleted on success and retained for recovery if the block fails."""
        swap_dir = (
            Location(rows.sparkSession, self.folder.path)
            / f"{_SWAP_PREFIX}{uuid.uuid4().hex}"
        )
        cleanup = swap_dir.claim()
        try:
            write_scratch(rows, swap_dir / "rows")
            staged_df = self._saved_rows(swap_dir)
            if verify and _compute_checksum(staged_df) != _compute_checksum(rows):
                raise OSError(
                    f"a copy of {self.folder.path} differs from the stored rows, which are left as they are"
                )
        except Exception:
            cleanup()
            raise
        (swap_dir / _STARTED).make_folder()
        yield staged_df
        (swap_dir / _FINISHED).make_folder()
        cleanup()

    def _saved_rows(self, swap_dir: Location) -> DataFrame:
        return read_scratch(swap_dir / "rows", self._schema)

    @cached_property
    def _place(self) -> Column:
        return self._layout.place()

    def _places_of(self, rows: DataFrame) -> set[int]:
        return {pos for (pos,) in rows.select(self._place).distinct().collect()}

    def _places_held(
        self, starts: Iterable[int], write_session: SparkSession
    ) -> set[int]:
        """Return the row positions in these slices, using cached values if a slice's files are unchanged."""
        positions, cache_misses = set(), []
        for start in starts:
            cached_files, cached_positions = self._newest_slices.get(
                start, (None, None)
            )
            if cached_files and cached_files == self._slice_folder(start).names():
                positions |= cached_positions
            else:
                cache_misses.append(start)
        return (
            positions | self._places_of(self._read_slices(cache_misses, write_session))
            if cache_misses
            else positions
        )

    def _read_slices(
        self, starts: Iterable[int], write_session: SparkSession
    ) -> DataFrame:
        """Read the given slices. Large reads bypass ``write_session``, which may be tuned for small batches."""
        slice_dirs = [self._slice_folder(start) for start in starts]
        size = sum(d.size() for d in slice_dirs)
        df = self._files(
            *[d.path for d in slice_dirs],
            reader=write_session if size <= _SMALL_SIZE_BYTES else None,
        )
        return coalesce_by_size(df.drop("slice"), size)

    def _slice_folder(self, start: int) -> Location:
        return self.folder / "{}/slice={}".format(*self._layout.locate(start))

    def _slices_around(self, positions: Iterable[int]) -> list[int]:
        """Return the sorted starts of all slices in the parent directories of these positions."""
        base_positions = {
            parent: pos - offset
            for pos in positions
            for parent, offset in [self._layout.locate(pos)]
        }
        entries = (
            (base, name)
            for parent, base in base_positions.items()
            for name in (self.folder / parent).names()
        )
        return sorted(base + int(name.removeprefix("slice=")) for base, name in entries)

    def _scan(self, subdirs: list[str]) -> DataFrame:
        if not subdirs:
            return create_empty_df(self.spark, self._schema)
        return self._files(*[(self.folder / name).path for name in subdirs]).select(
            *self._schema.names
        )

    def _files(self, *paths: str, reader: SparkSession | None = None) -> DataFrame:
        df_reader = (reader or self.spark).read.schema(
            schemas.record(self._schema, slice=schemas.INT)
        )
        return df_reader.options(
            basePath=self.folder.path, partitionOverwriteMode="static"
        ).parquet(*paths)

    def _overwrite_slices(self, rows: DataFrame, starts: Iterable[int]) -> None:
        """Write each row to the last slice that starts at or before its position.

        Rebalancing splits a large slice across multiple tasks.
        """

        def build_slice_expr(bounds: list[int]) -> str:
            if not (mid := len(bounds) // 2):
                return str(self._layout.locate(bounds[0])[1])
            return f"if(place < {bounds[mid]}, {build_slice_expr(bounds[:mid])}, {build_slice_expr(bounds[mid:])})"

        df = rows.withColumn("place", self._place).withColumn(
            "slice", F.expr(build_slice_expr(sorted(set(starts))))
        )
        if is_small_batch_session(rows.sparkSession):
            self._overwrite(df.drop("place").coalesce(1))
        else:
            self._overwrite(
                df.drop("place").hint("rebalance", *self._layout.partition_columns)
            )

    def _overwrite(self, rows: DataFrame) -> None:
        """Overwrite only the slices present in ``rows``. Sorting by key enables data skipping on symbol."""
        partition_columns = list(self._layout.partition_columns)
        writer = rows.sortWithinPartitions(
            *partition_columns, *self.spec.key
        ).write.partitionBy(partition_columns)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path, mode="overwrite"
        )

    def _overwrite_day(self, rows: DataFrame, day: date, *num_files: int) -> None:
        """Overwrite a date partition with a single slice. Spark picks the file count unless ``num_files`` is given."""
        day_df = rows.filter(F.col("bucket_date") == F.lit(day)).repartitionByRange(
            *num_files, *self.spec.key
        )
        sorted_df = (
            day_df.drop("bucket_date")
            .withColumn("slice", F.lit(0))
            .sortWithinPartitions("slice", *self.spec.key)
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            (self.folder / _date_partition_dir(day)).path,
            mode="overwrite",
            partitionBy="slice",
        )

    def _overwrite_with_nothing(self, days: Collection[date]) -> None:
        """Drop date partitions. A static partition overwrite with no rows removes the partition directory."""
        if not (
            days := [
                day for day in days if (self.folder / _date_partition_dir(day)).exists()
            ]
        ):
            return
        table_df = self._files(self.folder.path)
        empty_df = create_empty_df(self.spark, table_df.drop("bucket_date").schema)
        for day in days:
            statement = f"INSERT OVERWRITE {{table}} PARTITION (bucket_date = '{day}', slice) TABLE {{nothing}}"
            self.spark.sql(statement, table=table_df, nothing=empty_df)


def with_write_timestamp(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``written_at`` if it is missing, then select and cast the columns to match the table's schema."""
    if "written_at" not in rows.columns:
        rows = rows.withColumn("written_at", F.lit(datetime.now(UTC)))
    return rows.selectExpr(
        *[
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schemas.stored(spec.schema)
        ]
    )


def _merge_by_key(
    stored_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the updates plus the stored rows that have no update with the same key.

    Uses a left join because Spark would push an anti join below the small-file coalesce, causing a shuffle.
    """
    joined_df = stored_df.join(
        updates_df.selectExpr(*[f"`{k}`" for k in keys], "true AS is_replaced"),
        list(keys),
        "left",
    )
    return (
        joined_df.filter("is_replaced IS NULL")
        .drop("is_replaced")
        .unionByName(updates_df)
    )


def _date_partition_dir(day: date) -> str:
    return f"bucket_date={day}"


def _collect_partition_dates(rows: DataFrame) -> set[date]:
    return {day for (day,) in rows.select("bucket_date").distinct().collect()}


def _compute_checksum(rows: DataFrame) -> Row:
    """Return the row count and the sum of row hashes. Null flags are hashed too, since ``xxhash64`` skips nulls."""
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns))
    return rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))).first()
