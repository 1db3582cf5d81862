"""Read the study's source tables from files or a database, conformed to their declared schemas."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched
from math import ceil
from os import PathLike
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, to_json, xxhash64
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StructField,
    StructType,
)

from samplelink.functions.dates import YearRange
from samplelink.schemas import DATE, SOURCE_SCHEMAS
from samplelink.sources.csv_records import max_unsplit_bytes
from samplelink.sources.csv_tables import read_csv
from samplelink.sources.key_ranges import ALL_ROWS_PREDICATE, KeyRangePlanner
from samplelink.sources.lab_files import DELIVERY_COLUMNS, IS_WORKBOOK
from samplelink.sources.listing import list_files, with_file_contents
from samplelink.workspace import exists, new_scratch_dir

# The date column used to filter each table by year.
DATE_COLUMN_BY_TABLE = {"captures": "capture_date", "captures_2012": "capture_date"}


class MissingColumnError(ValueError):
    """Raised when a source table is missing a column from its declared schema."""


@dataclass(frozen=True)
class FolderSource:
    """Tables stored at ``<path>/<table>.<format>``, each a single file or a directory of files."""

    path: str
    format: str = "parquet"

    def load(
        self, spark: SparkSession, table: str, years: YearRange | None = None
    ) -> DataFrame:
        path = f"{self.path}/{table}.{self.format}"
        if self.format == "csv":
            df = read_csv(spark, path, SOURCE_SCHEMAS[table], null_text="NA")
        else:
            df = spark.read.load(path, self.format)
        return _conform_and_filter_years(df, table, years)

    def fingerprint(self, spark: SparkSession, table: str) -> str:
        """Return a checksum that changes when a table file is added, removed or rewritten."""
        path = f"{self.path}/{table}.{self.format}"
        if not exists(spark, path):
            return ""
        files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        return _sum_hashes(files_df, xxhash64("path", "length", "modificationTime"))

    def pinned(self, years: YearRange | None) -> Self:
        return self


@dataclass(frozen=True)
class JdbcSource:
    """Tables read from a JDBC ``url`` using at most ``connections`` concurrent connections.

    ``relations`` maps a table name to a database table or aliased subquery, and ``columns`` maps
    its column names to those in the database. ``options`` holds JDBC options such as ``user``.
    Reads are range-partitioned evenly on the table's integer columns, the first of which should
    be indexed. When a table is copied, each range is limited to roughly ``range_rows`` rows.
    """

    url: str
    relations: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    range_rows: int = 5_000_000

    def load(
        self, spark: SparkSession, table: str, years: YearRange | None = None
    ) -> DataFrame:
        """Read the live table. Each action queries the database again, with filters pushed down."""
        jdbc_table = _JdbcTable(self, spark, table, years)
        return jdbc_table.scan(jdbc_table.predicates(self.connections)).coalesce(
            self.connections
        )

    def copy(
        self, spark: SparkSession, table: str, years: YearRange | None = None
    ) -> DataFrame:
        """Copy the table to the shared directory and return the snapshot.

        Key ranges are fetched in batches, one range per connection, so a lost executor or a
        dropped connection only retries one range, regardless of table size.
        """
        jdbc_table = _JdbcTable(self, spark, table, years)
        path = new_scratch_dir(spark, table)
        num_batches = ceil(jdbc_table.count() / self.range_rows / self.connections)
        for batch in batched(
            jdbc_table.predicates(num_batches * self.connections), self.connections
        ):
            jdbc_table.scan(batch).write.parquet(path, mode="append")
        return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(path)

    def fingerprint(self, spark: SparkSession, table: str) -> str:
        return _compute_table_checksum(self.load(spark, table))

    def pinned(self, years: YearRange | None) -> "DatabaseCopy":
        return DatabaseCopy(self, years)


@dataclass(frozen=True)
class DatabaseCopy:
    """Snapshots of a database's tables, filtered to ``years`` and taken on first access."""

    database: JdbcSource
    years: YearRange | None = None
    copies: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    def load(
        self, spark: SparkSession, table: str, years: YearRange | None = None
    ) -> DataFrame:
        if table not in self.copies:
            self.copies[table] = self.database.copy(spark, table, self.years)
        return _conform_and_filter_years(self.copies[table], table, years)

    def fingerprint(self, spark: SparkSession, table: str) -> str:
        return _compute_table_checksum(self.load(spark, table))

    def pinned(self, years: YearRange | None) -> Self:
        return self


class _JdbcTable:
    """A JDBC table filtered by year, described by its database column names and types."""

    def __init__(
        self,
        database: JdbcSource,
        spark: SparkSession,
        table: str,
        years: YearRange | None,
    ):
        self.table, self.years = table, years
        options = {"fetchsize": "10000", **database.options}
        relation = database.relations.get(table, table)

        def read_jdbc(rows: str, predicates: list[str] | None = None) -> DataFrame:
            return spark.read.jdbc(
                database.url, rows, predicates=predicates, properties=options
            )

        def run_query(query: str) -> list[tuple]:
            return read_jdbc(f"({query}) counted").collect()

        self._read = partial(read_jdbc, relation)
        self._ranges = KeyRangePlanner(run_query, relation, database.connections)
        column_mapping = database.columns.get(table, {})
        source_df = read_jdbc(relation)
        db_names = {
            name: column_mapping.get(name, name) for name in SOURCE_SCHEMAS[table].names
        }
        _require_columns(source_df, db_names.values(), table)
        db_fields = {column.name.lower(): column for column in source_df.schema}
        self._columns = {
            name: db_fields[db_name.lower()] for name, db_name in db_names.items()
        }
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            database.url
        )

    def count(self) -> int:
        return self._ranges.count(self._condition())

    def predicates(self, num_ranges: int) -> list[str]:
        keys = [
            self._quoted(column)
            for column in self._columns.values()
            if _is_integer_type(column.dataType)
        ]
        return self._ranges.predicates(keys, num_ranges, self._condition())

    def scan(self, predicates: Sequence[str]) -> DataFrame:
        df = self._read(list(predicates))
        aliased_columns = [
            df[f"`{column.name}`"].alias(name) for name, column in self._columns.items()
        ]
        return _conform_and_filter_years(
            df.select(aliased_columns), self.table, self.years
        )

    def _condition(self) -> str:
        """Return the year filter for range planning. IDs correlate with dates, so it avoids skew."""
        date_field = self._columns.get(DATE_COLUMN_BY_TABLE.get(self.table))
        if not self.years or not date_field or date_field.dataType != DATE:
            return ALL_ROWS_PREDICATE
        return self.years.condition(self._quoted(date_field), literal="{{d '{}'}}")

    def _quoted(self, column: StructField) -> str:
        return self._dialect.quoteIdentifier(column.name)


def _is_integer_type(kind: DataType) -> bool:
    return (
        isinstance(kind, IntegralType)
        or isinstance(kind, DecimalType)
        and kind.scale == 0
    )


@dataclass(frozen=True)
class InboxSource:
    """A directory of raw files exposed as the ``lab_files`` table, named by relative path.

    A modified file counts as a new delivery. Hidden files, whose name or directory starts with
    ``_`` or ``.`` (such as in-progress uploads), are listed without content. Large files other than
    workbooks are never loaded whole: they get a ``location`` instead and are read in splits.
    """

    path: str
    manifests: dict[str, DataFrame] | None = field(
        default=None, repr=False, compare=False
    )

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return the file listing from ``list_files``. A pinned inbox caches its first listing."""
        manifest_cache = {} if self.manifests is None else self.manifests
        if self.path not in manifest_cache:
            manifest_cache[self.path] = list_files(spark, self.path)
        return manifest_cache[self.path]

    def deliveries(self, manifest_df: DataFrame) -> DataFrame:
        """Build the ``lab_files`` rows for the given manifest rows."""
        max_bytes = max_unsplit_bytes(manifest_df.sparkSession)
        files_df = with_file_contents(
            manifest_df, self.path, expr(f"length > {max_bytes} AND NOT {IS_WORKBOOK}")
        )
        received_at = expr("convert_timezone('UTC', timestamp_millis(millis))")
        return files_df.withColumn("received_at", received_at).selectExpr(
            *DELIVERY_COLUMNS,
            "IF(length = 0, X'', content) AS content",
            *{"location"}.intersection(files_df.columns),
        )

    def load(
        self, spark: SparkSession, table: str, years: YearRange | None = None
    ) -> DataFrame:
        if table != "lab_files":
            raise ValueError(f"an inbox holds lab files, not the table {table}")
        return self.deliveries(self.manifest(spark))

    def fingerprint(self, spark: SparkSession, table: str) -> str:
        return _sum_hashes(self.manifest(spark), col("file_id"))

    def pinned(self, years: YearRange | None) -> Self:
        return replace(self, manifests={}) if self.manifests is None else self


def _sum_hashes(rows: DataFrame, hash_col: Column) -> str:
    return str(rows.select(F.sum(hash_col.cast("decimal(38)"))).first()[0])


def _compute_table_checksum(rows: DataFrame) -> str:
    """Sum the row hashes to detect changes, since database tables expose no modification time."""
    return _sum_hashes(rows, xxhash64(to_json(struct("*"))))


# A plain path is a directory of Parquet tables. A mapping specifies a location per table.
TableSource = FolderSource | JdbcSource | DatabaseCopy | InboxSource
Location = str | PathLike | TableSource
Source = Location | Mapping[str, Location]


def resolve_table_source(source: Source, table: str) -> TableSource:
    return _to_table_source(source[table] if isinstance(source, Mapping) else source)


def _to_table_source(location: Location) -> TableSource:
    return (
        FolderSource(str(location))
        if isinstance(location, str | PathLike)
        else location
    )


def pinned(source: Source, years: YearRange | None = None) -> Source:
    """Pin ``source`` so that repeated reads within a run return the same rows.

    A database table is snapshotted on first use, and an inbox is listed only once. ``years`` must
    cover all the captures the run needs. Pinning is idempotent, so several jobs can share one
    snapshot of the source.
    """
    if isinstance(source, Mapping):
        return _PinnedTableSources(source, years)
    return _to_table_source(source).pinned(years)


class _PinnedTableSources(dict):
    """Pins each table's source lazily on first lookup, preserving the mapping's default values."""

    def __init__(self, locations: Mapping[str, Location], years: YearRange | None):
        self.locations, self.years = locations, years

    def __missing__(self, table: str) -> TableSource:
        return self.setdefault(
            table, resolve_table_source(self.locations, table).pinned(self.years)
        )


def read_table(
    spark: SparkSession, source: Source, table: str, years: YearRange | None = None
) -> DataFrame:
    """Read a source table with its declared schema, filtering capture tables to ``years``."""
    return resolve_table_source(source, table).load(spark, table, years)


def _conform_and_filter_years(
    rows: DataFrame, table: str, years: YearRange | None
) -> DataFrame:
    rows = conform_to_schema(rows, SOURCE_SCHEMAS[table], table)
    return (
        rows.filter(years.condition(DATE_COLUMN_BY_TABLE[table]))
        if years and table in DATE_COLUMN_BY_TABLE
        else rows
    )


def conform_to_schema(rows: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select and cast the columns of ``rows`` to match ``schema``.

    A missing column raises an error. Passing the schema to a file reader instead would fill the
    column with nulls and silently leave every sample unmatched.
    """
    if rows.schema == schema:
        return rows
    _require_columns(rows, schema.names, table)
    return rows.select(
        [
            rows[column.name].cast(column.dataType).alias(column.name)
            for column in schema
        ]
    )


def _require_columns(
    rows: DataFrame, required_columns: Iterable[str], table: str
) -> None:
    actual_columns = {name.lower() for name in rows.columns}
    if missing := [
        name for name in required_columns if name.lower() not in actual_columns
    ]:
        raise MissingColumnError(
            f"table {table} lacks the columns: {', '.join(missing)}"
        )
