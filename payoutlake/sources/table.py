"""A table stored as a plain directory of files, readable by any Spark reader, with crash-safe writes.

Spark commits output files one at a time, so an interrupted job can leave a partial write. Each change is therefore
staged next to the table, recorded in the state file, and only then published. Publishing is idempotent, so a pending
change is recovered by publishing it again the next time the table is accessed:

    silver_dividends/ex_year=2025/symbol_range=2/part-....parquet
    _silver_dividends/state.json

Existing rows are only deleted through Spark's overwrite mode, and only from a directory in which a table was created.
Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payoutlake.functions.ranges import alphabetical_bucket
from payoutlake.sources.folder import Folder

SYMBOL_RANGE_COLUMN = "symbol_range"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_STATE_FILE = "state.json"


class StreamProgress(NamedTuple):
    """A streaming query ID and micro-batch ID, recorded with a write to detect replays."""

    stream: str
    batch: int


class Partitions(NamedTuple):
    """A partition filter: matches partitions whose partition `columns` equal one of the tuples in `values`."""

    columns: Sequence[str]
    values: Collection[Sequence]

    def by(self, column: str) -> "Partitions":
        """Return a broader filter that matches on `column` only."""
        return Partitions(
            [column], {(values[self.columns.index(column)],) for values in self.values}
        )

    def names(self) -> list[str]:
        """Return the Hive-style partition names, such as 'a=1/b=2'."""
        pattern = "/".join(f"{column}={{}}" for column in self.columns)
        return [
            pattern.format(
                *(_NULL_PARTITION if value is None else value for value in row)
            )
            for row in self.values
        ]

    def condition(self) -> Column:
        """Return a predicate matching these partitions, which Spark uses for partition pruning."""
        return _partition_name(self.columns).isin(self.names())


@dataclass(frozen=True)
class _TableState:
    """Table metadata: the schema (empty until a write completes), each stream's last batch ID and any staged change."""

    columns: dict[str, str] = field(default_factory=dict)
    streams: dict[str, int] = field(default_factory=dict)
    staged: str | None = None
    replaces: list[str] | None = None


def _partition_name(columns: Sequence[str]) -> Column:
    values = {
        name: F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION))
        for name in columns
    }
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), value) for name, value in values.items())
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to `schema` by column name, filling missing columns with nulls and dropping extra ones."""
    source_types = {column.name: column.dataType for column in df.schema}
    casts = {
        column.name: (
            F.col(column.name) if column.name in source_types else F.lit(None)
        ).cast(column.dataType)
        for column in schema
        if source_types.get(column.name) != column.dataType
    }
    return (df.withColumns(casts) if casts else df).select(*schema.names)


@dataclass(frozen=True)
class Table:
    """A table at `path`, optionally partitioned by an integer or date column and then into `symbol_ranges`.

    Every write evolves the table to the incoming schema; a schema change triggers one full rewrite. Unless `rebalance`
    is off, rows are shuffled to limit the number of files per partition. Each file is sorted by `sort_by`. A table
    marked `is_derived` can be rebuilt at any time, so it is overwritten without staging. A `read_only` table raises on
    a pending change instead of publishing it, since the writer may still be running.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    symbol_ranges: int = 0
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    rebalance: bool = True
    is_derived: bool = False
    read_only: bool = False

    @property
    def layout(self) -> list[str]:
        """The partition columns, in directory order."""
        return [self.partition_by] * bool(self.partition_by) + [
            SYMBOL_RANGE_COLUMN
        ] * bool(self.symbol_ranges)

    @property
    def state_path(self) -> str:
        """The sibling directory that holds the state file, staged changes and streaming checkpoints."""
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{slash}_{name}"

    def exists(self) -> bool:
        """Return whether at least one write has completed."""
        return bool(self._settled().columns)

    def has_seen(self, progress: StreamProgress) -> bool:
        """Return whether this micro-batch has already been committed to the table."""
        return self._settled().streams.get(progress.stream, -1) >= progress.batch

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is valid until those partitions are overwritten."""
        if not (columns := self._settled().columns):
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return self._load(
            self.path, columns, None if partitions is None else partitions.condition()
        )

    def partitions_of(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values of the input rows."""
        return F.collect_set(
            F.struct(
                *(value.alias(name) for name, value in self._layout_values().items())
            )
        )

    def append(self, df: DataFrame, progress: StreamProgress | None = None) -> None:
        """Append `df` to the table."""
        self._write(df, [], progress)

    def overwrite(self, df: DataFrame, progress: StreamProgress | None = None) -> None:
        """Replace the whole table with `df`."""
        self._write(df, None, progress)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Partitions,
        progress: StreamProgress | None = None,
    ) -> None:
        """Overwrite `partitions` with `df`, whose rows must belong to them. Those receiving no rows are truncated."""
        columns = self._settled().columns
        self._write(
            df,
            self._occupied(columns, partitions.condition()) if columns else [],
            progress,
        )

    def compact(self) -> None:
        """Compact the partitions that contain more than one file, or the whole table if it is unpartitioned."""
        if not self.layout:
            self.overwrite(self.read().hint("rebalance"))
            return
        files_df = (
            self._scan(self.path, dict(self.read().dtypes))
            .select(*self.layout, "_metadata.file_path")
            .distinct()
        )
        values = (
            files_df.groupBy(*self.layout)
            .count()
            .filter("count > 1")
            .drop("count")
            .collect()
        )
        self.replace_partitions(
            self.read(Partitions(self.layout, values)), Partitions(self.layout, values)
        )

    def _write(
        self,
        df: DataFrame,
        partition_names: list[str] | None,
        progress: StreamProgress | None,
    ) -> None:
        """Write `df`, replacing the named partitions. An empty list appends; None overwrites the whole table."""
        old_state = self._settled()
        new_state = _TableState(
            dict(df.dtypes), old_state.streams | dict([progress] if progress else [])
        )
        if (
            old_state.columns
            and old_state.columns != new_state.columns
            and partition_names is not None
        ):
            retained_df = self._load(
                self.path,
                old_state.columns,
                ~_partition_name(self.layout).isin(partition_names),
            )
            df = conform_to_schema(retained_df, df.schema).union(df)
            partition_names = None

        if not old_state.columns:
            self._claim()
            self._save(self._arranged(df), self.path)
            self._remember(new_state)
        elif self.is_derived and partition_names != []:
            self._replace(self._arranged(df), partition_names)
            self._remember(new_state)
        else:
            staging_name = f"staged-{uuid.uuid4().hex}"
            staging = Folder(self.spark, f"{self.state_path}/{staging_name}")
            staging.create()
            # Overwrites are rebalanced and sorted on publish. Otherwise a publish task would sort entire staged files.
            is_append = partition_names == []
            self._save(
                self._arranged(df) if is_append else df,
                f"{self.state_path}/{staging_name}",
                partitioned=is_append,
            )
            self._remember(
                replace(new_state, staged=staging_name, replaces=partition_names)
            )
            self._settled()
            staging.release()

    def _settled(self) -> _TableState:
        """Publish any staged change and return the resulting table state."""
        state = _TableState(
            **json.loads(
                Folder(self.spark, self.state_path).read_text(_STATE_FILE) or "{}"
            )
        )
        if not state.staged:
            return state
        if self.read_only:
            raise RuntimeError(
                f"a change to {self.path} is being published; if its job was stopped, start it again"
            )
        staging_path = f"{self.state_path}/{state.staged}"
        if state.replaces == []:
            # Appends are published by moving files, so a retry only moves the remaining ones.
            Folder(self.spark, staging_path).move(
                self._files(staging_path), Folder(self.spark, self.path)
            )
        else:
            self._replace(
                self._arranged(self._load(staging_path, state.columns)), state.replaces
            )
        self._remember(state := replace(state, staged=None, replaces=None))
        return state

    def _remember(self, state: _TableState) -> None:
        Folder(self.spark, self.state_path).write_text(
            _STATE_FILE, json.dumps(asdict(state))
        )

    def _claim(self) -> None:
        if not Folder(self.spark, self.state_path).read_text(_STATE_FILE):
            if Folder(self.spark, self.path).names():
                raise FileExistsError(
                    f"{self.path} holds files that no table was created with"
                )
            self._remember(_TableState())

    def _replace(self, df: DataFrame, partition_names: list[str] | None) -> None:
        if not self.layout:
            self._save(df, self.path)
            return
        partition_names = (
            self._occupied(dict(df.dtypes))
            if partition_names is None
            else partition_names
        )
        observation = Observation()
        self._save(
            df.observe(observation, self.partitions_of().alias("values")),
            self.path,
            overwrite="dynamic",
        )
        for stale_partition in set(partition_names) - set(
            Partitions(self.layout, observation.get["values"]).names()
        ):
            empty_df = conform_to_schema(
                self.spark.range(0), df.drop(*self.layout).schema
            )
            self._save(empty_df, f"{self.path}/{stale_partition}", partitioned=False)

    def _save(
        self,
        df: DataFrame,
        path: str,
        partitioned: bool = True,
        overwrite: str = "static",
    ) -> None:
        writer = df.write.options(
            partitionOverwriteMode=overwrite, ignoreNullFields=False
        )
        if self.file_format == "parquet":
            writer = writer.option("compression", "zstd")
        writer.save(
            path, self.file_format, "overwrite", self.layout if partitioned else None
        )

    def _load(
        self, path: str, columns: dict[str, str], condition: Column | None = None
    ) -> DataFrame:
        return self._scan(path, columns, condition).select(*columns)

    def _scan(
        self, path: str, columns: dict[str, str], condition: Column | None = None
    ) -> DataFrame:
        # Declare the symbol range column explicitly, since partition discovery can't infer it for an empty table.
        column_types = columns | (
            {SYMBOL_RANGE_COLUMN: "int"} if self.symbol_ranges else {}
        )
        schema = StructType.fromDDL(
            ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
        )
        df = self.spark.read.load(path, self.file_format, schema)
        return df if condition is None else df.filter(condition)

    def _occupied(
        self, columns: dict[str, str], condition: Column | None = None
    ) -> list[str]:
        """Return the names of the non-empty partitions that match `condition`."""
        values = (
            self._scan(self.path, columns, condition)
            .select(*self.layout)
            .distinct()
            .collect()
        )
        return sorted(Partitions(self.layout, values).names())

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = self._laid_out(df)
        if self.layout and self.rebalance:
            # Unlike a repartition, this splits a partition that is too large for one task.
            df = df.hint("rebalance", *self.layout)
        return (
            df.sortWithinPartitions(*self.layout, *self.sort_by) if self.sort_by else df
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(
                SYMBOL_RANGE_COLUMN, self._layout_values()[SYMBOL_RANGE_COLUMN]
            )
            if self.symbol_ranges
            else df
        )

    def _layout_values(self) -> dict[str, Column]:
        return {
            name: (
                alphabetical_bucket("symbol", self.symbol_ranges)
                if name == SYMBOL_RANGE_COLUMN
                else F.col(name)
            )
            for name in self.layout
        }

    def _files(self, path: str) -> list[str]:
        return Folder(self.spark, path).names(
            "/".join([*(f"{name}=*" for name in self.layout), "part-*"])
        )
