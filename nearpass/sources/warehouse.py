"""The warehouse: an append-only catalog table of row versions, partitioned by month and sorted by key."""

import json
import re
from collections.abc import Collection, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import AtomicType, IntegerType, LongType

from nearpass.days import month_of
from nearpass.functions.dates import month_key
from nearpass.operators.counting import RowCounter
from nearpass.operators.versions import filter_by_approach_dates, get_current_rows
from nearpass.schemas import (
    HISTORY_SCHEMA,
    KEY,
    MONTH,
    RAW_SCHEMA,
    VERSION_ORDER,
    build_schema,
)
from nearpass.sources.files import Location
from nearpass.sources.partitioned import ConcurrentWriteError, PartitionedTable

TABLE_SCHEMA = build_schema(HISTORY_SCHEMA, approach_month=IntegerType())
REJECTED_SCHEMA = build_schema(RAW_SCHEMA, load_number=LongType())

_TABLE_NAME = re.compile(r"(\w+)\.(\w+)", re.ASCII)
_INSERT_TIMESTAMP_EXPR = "date_trunc('second', current_timestamp())"


def create_current_view(
    spark: SparkSession, view_name: str, source_table: str, temporary: bool = False
) -> None:
    """Create a SQL view of the latest row per key in ``source_table``. The view reflects later appends."""
    columns = spark.table(source_table).columns
    key_cols = [name for name in (*KEY, MONTH) if name in columns]
    order_by = ", ".join(f"{name} DESC" for name in VERSION_ORDER)
    spark.sql(f"""
        CREATE OR REPLACE {"TEMPORARY" if temporary else ""} VIEW {view_name} AS
        SELECT {", ".join(columns)}
        FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(key_cols)} ORDER BY {order_by}) AS _place
              FROM {source_table})
        WHERE _place = 1
    """)


def _location_clause(location: Location | None) -> str:
    if location is None:
        return ""
    escaped = location.absolute().replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def _get_max_load_number(versions_df: DataFrame) -> int:
    return versions_df.agg(F.max("_seq")).first()[0] or 0


class Warehouse:
    """An existing warehouse table, named ``database.table``. Use ``create`` to set one up."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.current_view = f"{name}_current"
        self.path = json.loads(
            spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0]
        )["location"]
        self.rejected = PartitionedTable(
            spark, f"{self.path}_rejected", REJECTED_SCHEMA, "load_number"
        )
        self._files = PartitionedTable(
            spark, self.path, TABLE_SCHEMA, MONTH, KEY, retired=f"{self.path}_retired"
        )
        self._load_numbers = self._files.root / "_loads"
        self._added_columns = self._files.root / "_columns"
        self.reverts = self._files.root / "_reverts"
        self._declare_added_columns()

    @classmethod
    def create(
        cls, spark: SparkSession, name: str, root: str | None = None
    ) -> "Warehouse":
        """Create the database and table if they do not exist, and return the table.

        If ``root`` is given, the table is stored at ``root/database/table`` and any existing
        partitions there are registered. Otherwise, the catalog's default location is used.
        """
        if not (match := _TABLE_NAME.fullmatch(name)):
            raise ValueError(f"expected a name like database.table, got {name!r}")
        if spark.catalog.tableExists(name):
            return cls(spark, name)
        database, table = match.groups()
        database_dir = Location(spark, root) / database if root else None
        column_defs = {
            field.name: f"{field.name} {field.dataType.simpleString()} NOT NULL"
            for field in TABLE_SCHEMA
        }
        column_defs["updated_at"] += f" DEFAULT {_INSERT_TIMESTAMP_EXPR}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} {_location_clause(database_dir)}"
        )
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({", ".join(column_defs.values())})
            USING parquet OPTIONS (compression 'snappy')
            PARTITIONED BY ({MONTH}) {_location_clause(database_dir and database_dir / table)}
        """)
        warehouse = cls(spark, name)
        warehouse._files.root.make_folder()
        warehouse._register_months()
        return warehouse

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, root: str | None = None
    ) -> "Warehouse":
        """Open a previously created table. An unknown name raises an error instead of creating an empty table."""
        if spark.catalog.tableExists(name) or (
            root and (Location(spark, root) / name.replace(".", "/")).exists()
        ):
            return cls.create(spark, name, root)
        raise FileNotFoundError(f"there is no table {name} in {root or 'the catalog'}")

    def create_current_view(self) -> str:
        """Create the ``<table>_current`` view of the current rows and return its name."""
        create_current_view(self.spark, self.current_view, self.name)
        return self.current_view

    def add_column(self, name: str, data_type: AtomicType) -> None:
        """Add a nullable column if it does not exist. It is null for existing rows and for loads that omit it."""
        if not re.fullmatch(r"[a-z]\w*", name, re.ASCII):
            raise ValueError(f"expected a plain column name, got {name!r}")
        if name not in self._files.schema.names:
            # The marker file lets applications without a persistent catalog recover the column.
            ordinal = len(self._added_columns.names())
            (
                self._added_columns / f"{ordinal:03d}-{name}-{data_type.simpleString()}"
            ).make_marker()
            self._declare_added_columns()

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all row versions, optionally filtered to the approach dates in ``days`` with partition pruning."""
        self.refresh()
        df = self._files.with_pending_rewrites(self.spark.table(self.name))
        return df if days is None else filter_by_approach_dates(df, days)

    def current(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered to the approach dates in ``days``.

        Compacted months are already deduplicated, so they need no shuffle and allow full predicate pushdown.
        """
        versions_df = self.read(days)
        months = self.compacted_months(
            None if days is None else set(map(month_of, days))
        )
        compacted_df = self._files.read(months)
        # Recheck now that the files are listed, in case a concurrent load landed before the listing.
        if not months or self.compacted_months(months) != months:
            return get_current_rows(versions_df)
        deduplicated_df = get_current_rows(versions_df.filter(~col(MONTH).isin(months)))
        return deduplicated_df.unionByName(
            compacted_df
            if days is None
            else filter_by_approach_dates(compacted_df, days)
        )

    def months(self) -> set[int]:
        """Return the approach months that have a partition."""
        return set(map(int, self._files.partitions()))

    def file_counts(self, months: Iterable[int]) -> dict[int, int]:
        """Return the file count of each given month, used to detect later loads."""
        return {
            int(month): n_files
            for month, n_files in self._files.file_counts(months).items()
        }

    def compacted_months(self, candidates: Iterable[int] | None = None) -> set[int]:
        """Return the months unchanged since compaction, which therefore have one row per key."""
        return set(
            filter(
                self._files.is_sealed,
                self.months() if candidates is None else candidates,
            )
        )

    def note_compacted(self, file_counts: Mapping[int, int]) -> None:
        """Mark months as compacted (one row per key) as of the given ``file_counts``."""
        for month, n_files in file_counts.items():
            self._files.seal(month, n_files)

    def reserve_load_numbers(self, count: int = 1) -> range:
        """Reserve ``count`` load numbers greater than any used before.

        The high-water mark is stored in a marker file, so daily loads avoid a full table scan.
        """
        last_load_number = self._last_load_number()
        if not (self._load_numbers / str(last_load_number + count)).make_marker():
            raise ConcurrentWriteError(f"another job is loading {self.name}")
        return range(last_load_number + 1, last_load_number + count + 1)

    def note_load_number(self, load_number: int) -> None:
        """Record an externally assigned ``_seq`` so later load numbers exceed it. Call before appending its rows."""
        # Until the first marker exists, the high-water mark is computed from the table data.
        if self._load_numbers.exists():
            (self._load_numbers / str(load_number)).make_marker()

    def import_versions(self, versions_df: DataFrame) -> int:
        """Append a full version history, for example from another system, and return its row count."""
        if self._load_numbers.exists():
            self.note_load_number(_get_max_load_number(versions_df))
        return self.append(versions_df)

    def append(self, versions_df: DataFrame) -> int:
        """Append a cleaned load and return its row count. A null in a required column fails the whole write.

        Range partitioning by month and key produces about one file per task and month, with separate key ranges.
        """
        self.finish_rewrites()
        row_counter = RowCounter()
        # Write by path to preserve the sort by key; insertInto would re-sort by month only.
        self._files.append_as_distributed(
            row_counter.watch(self._files.distribute(self._conform(versions_df)))
        )
        self._register_months()
        return row_counter.count

    def rewrite_months(
        self,
        versions_df: DataFrame,
        expected_file_counts: Mapping[int, int],
        compacted: bool = False,
        distributed: bool = False,
    ) -> None:
        """Replace months with ``versions_df`` derived from them, failing if they differ from ``expected_file_counts``.

        Each row is written once. Set ``distributed`` to skip the shuffle if the data is already range-partitioned
        by month and key. Replaced files are moved to ``<table>_retired``.
        """
        file_counts = {
            str(month): n_files for month, n_files in expected_file_counts.items()
        }
        try:
            self._files.rewrite(
                versions_df, file_counts, seal=compacted, distributed=distributed
            )
        finally:
            self.spark.catalog.refreshTable(self.name)

    def finish_rewrites(self) -> None:
        """Complete any interrupted rewrites."""
        if self._files.finish_rewrites():
            self._register_months()

    def refresh(self) -> None:
        """Refresh table metadata to pick up writes from other applications.

        Spark caches a table's file listing. ``read`` and ``current`` call this, but plain SQL does not.
        """
        self._declare_added_columns()
        self._register_months()
        self.spark.catalog.refreshTable(self.name)

    def _conform(self, versions_df: DataFrame) -> DataFrame:
        if "updated_at" not in versions_df.columns:
            versions_df = versions_df.withColumn(
                "updated_at", expr(_INSERT_TIMESTAMP_EXPR)
            )
        # Spark does not enforce NOT NULL on Parquet tables.
        required_col_exprs = (
            f"coalesce(CAST({field.name} AS {field.dataType.simpleString()}), "
            f"raise_error('{self.name} takes no null in {field.name}')) AS {field.name}"
            for field in HISTORY_SCHEMA
        )
        added_col_exprs = (
            f"CAST({field.name if field.name in versions_df.columns else 'NULL'} AS {field.dataType.simpleString()}) "
            f"AS {field.name}"
            for field in self._files.schema
            if field.name not in TABLE_SCHEMA.names
        )
        return versions_df.selectExpr(*required_col_exprs, *added_col_exprs).withColumn(
            MONTH, month_key()
        )

    def _declare_added_columns(self) -> None:
        added_col_types = dict(
            marker.split("-")[1:] for marker in self._added_columns.names()
        )
        if added_col_types.keys() <= set(self._files.schema.names):
            return
        catalog_cols = self.spark.table(self.name).columns
        if missing_cols := [
            f"{name} {data_type}"
            for name, data_type in added_col_types.items()
            if name not in catalog_cols
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({', '.join(missing_cols)})"
            )
            if self.spark.catalog.tableExists(self.current_view):
                self.create_current_view()
        self._files.schema = build_schema(self.spark.table(self.name).schema)

    def _register_months(self) -> None:
        """Register all month partitions in the catalog, including any that an interrupted job left unregistered."""
        if partition_specs := " ".join(
            f"PARTITION ({MONTH} = {month})" for month in sorted(self.months())
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )

    def _last_load_number(self) -> int:
        if markers := self._load_numbers.names():
            return max(map(int, markers))
        if not self._files.root.names():
            return 0
        return _get_max_load_number(self.read())
