"""Reading and conforming the eight audit tables.

``read_tables`` reads every table against its declared schema and fills the
columns a file omits with their schema defaults. ``conform`` turns the rows as
delivered into the dataset every report reads: exact repeated rows count once,
and of an invoice recorded in several versions only the most recently recorded
row is kept. Nothing else is dropped or changed, so validation can still see
orphans, NULLs and out-of-range values.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levyaudit.sources.schemas import DEFAULTS, SCHEMAS, TABLE_NAMES


class AuditTables:
    """The eight input DataFrames of one audit, as attributes.

    Each is given as a DataFrame or as a function that opens it, which is
    called when the table is first used.
    """

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        if set(tables) != set(TABLE_NAMES):
            raise ValueError(f"an audit has the tables {', '.join(TABLE_NAMES)}")
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self._tables:
            raise AttributeError(name)
        if not isinstance(self._tables[name], DataFrame):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in TABLE_NAMES]

    def with_table(self, name: str, df: DataFrame) -> "AuditTables":
        return AuditTables(**{**self._tables, name: df})


def table_path(path: str, name: str, fmt: str = "parquet") -> str:
    """Location of one table under a dataset folder: ``<path>/<name>.<fmt>``."""
    return f"{path.rstrip('/')}/{name}.{fmt}"


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of table ``name``.

    A declared column missing from ``df`` gets its schema default, or NULL if
    it has none. Columns outside the schema are dropped. Generates ``rate_id``
    when the rate table omits it, numbering versions by their natural key.
    """
    schema = SCHEMAS[name]
    present = set(df.columns)
    defaults = DEFAULTS.get(name, {})
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        elif name == "tax_rates" and field.name == "rate_id":
            cols.append(F.lit(None).cast(T.LongType()).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    out = df.select(*cols)
    if name == "tax_rates" and "rate_id" not in present:
        # Rate tables are small (a few rows per jurisdiction and category), so
        # one ordered numbering over the natural key is cheap and repeatable.
        from pyspark.sql import Window

        order = Window.orderBy("jurisdiction_id", "tax_category", "effective_from")
        out = out.withColumn("rate_id", F.row_number().over(order).cast(T.LongType()))
    return out


def _needs_presence_check(name: str) -> bool:
    """Tables where an omitted column differs from a NULL one: defaults, or a generated key."""
    return name in DEFAULTS or name == "tax_rates"


def file_columns(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> set[str]:
    """Column names a stored table carries (its footer or header line)."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    return set(reader.load(table_path(path, name, fmt)).columns)


def read_table(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet", present: set[str] | None = None
) -> DataFrame:
    """Read one table with its declared schema.

    ``fmt`` is a Spark source format (``parquet``, ``csv``, ``orc``, ``json``)
    read from ``<path>/<name>.<fmt>``, or ``table`` to read the catalog table
    ``<path>.<name>``. ``present`` names the columns the stored table carries;
    it is looked up when the table has defaulted columns and it is not given.
    """
    if fmt == "table":
        return conform_table(spark.table(f"{path}.{name}"), name)
    if present is None:
        present = file_columns(spark, path, name, fmt) if _needs_presence_check(name) else {
            f.name for f in SCHEMAS[name].fields
        }
    declared = T.StructType([f for f in SCHEMAS[name].fields if f.name in present])
    raw = spark.read.format(fmt).schema(declared)
    if fmt == "csv":
        raw = raw.option("header", True).option("mode", "FAILFAST")
    return conform_table(raw.load(table_path(path, name, fmt)), name)


def read_tables(spark: SparkSession, path: str, fmt: str = "parquet") -> AuditTables:
    """All eight tables as delivered (typed, defaults filled, not deduplicated), each opened when used."""
    return AuditTables(**{name: partial(read_table, spark, path, name, fmt) for name in TABLE_NAMES})


def latest_versions(invoices: DataFrame) -> DataFrame:
    """Keep, per ``transaction_id``, the row with the greatest ``recorded_at``.

    Rows sharing ``transaction_id`` and ``recorded_at`` are copies, so the pick
    is the same for every column, and columns that a report does not use are
    never read. ``max_by`` aggregates partially before the shuffle, so an
    invoice delivered many times never concentrates in one task.
    """
    latest = [F.max_by(c, "recorded_at").alias(c) for c in invoices.columns if c not in ("transaction_id", "recorded_at")]
    return invoices.groupBy("transaction_id").agg(*latest, F.max("recorded_at").alias("recorded_at")).select(*invoices.columns)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each invoice line once.

    Rows sharing a ``line_id`` are copies, so they share the transaction too;
    de-duplicating on (transaction_id, line_id) after hash-partitioning by
    ``transaction_id`` gives the same rows, and leaves the lines partitioned
    the way the invoice join and the per-invoice totals need them, which
    saves a shuffle of the largest table.
    """
    return lines.repartition("transaction_id").dropDuplicates(["transaction_id", "line_id"])


def conform(raw: AuditTables, unique_keys: bool = False) -> AuditTables:
    """The conformed dataset: repeated rows once, latest invoice versions.

    With ``unique_keys`` the six reference tables are taken as delivered: when
    their primary key holds no value twice they cannot contain repeated rows,
    and skipping the whole-row distinct lets each report read only the columns
    it uses.
    """

    def conformed(name: str) -> DataFrame:
        df = getattr(raw, name)
        if name == "invoices":
            return latest_versions(df)
        if name == "invoice_lines":
            return distinct_lines(df)
        return df if unique_keys else df.dropDuplicates()

    return AuditTables(**{name: partial(conformed, name) for name in TABLE_NAMES})


def load_conformed(spark: SparkSession, path: str, fmt: str = "parquet", unique_keys: bool = True) -> AuditTables:
    """Read and conform the dataset under ``path``; lazy, nothing is computed.

    By default the reference tables are trusted to have unique primary keys
    (see ``conform``); pass ``unique_keys=False`` for sources that may repeat rows.
    """
    return conform(read_tables(spark, path, fmt), unique_keys)


def read_conformed(spark: SparkSession, path: str) -> AuditTables:
    """Read a dataset already conformed and written by ``save_tables``."""
    return AuditTables(
        **{name: lambda name=name: conform_table(spark.read.parquet(table_path(path, name)), name) for name in TABLE_NAMES}
    )
