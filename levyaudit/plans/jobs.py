"""Dataset jobs: load and conform, validate, run every report, export BI files, upsert versions.

Every job writes with overwrite semantics into a folder it is given (or a
fresh folder under the session's shared ``spark.checkpoint.dir``), so a rerun
after a stop produces the same tables. Each returns a small summary
DataFrame computed from what was written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from levyaudit.functions.money import amount, money, zero_money
from levyaudit.plans import detail as d
from levyaudit.plans import determination as det
from levyaudit.plans import exemptions as ex
from levyaudit.plans import nexus as nx
from levyaudit.plans import reconciliation as rc
from levyaudit.plans import reporting as rp
from levyaudit.plans import validation as va
from levyaudit.sources.schemas import SCHEMAS
from levyaudit.sources.sinks import export_csv, fresh_output, save_divided, save_table
from levyaudit.sources.tables import (
    AuditTables, conform, conform_table, latest_versions, load_conformed, read_conformed, read_tables, table_path,
)
from levyaudit.streaming.epochs import run_available


def _counted(spark: SparkSession, label: str, parts: list[tuple[str, DataFrame]], count_col: str) -> DataFrame:
    """``(label, count_col)`` per named DataFrame, counted by Spark."""
    rows = [df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(name).alias(label), count_col) for name, df in parts]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def load_audit_dataset(spark: SparkSession, path: str, output: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Read the eight raw tables with declared schemas, conform them and write the conformed dataset.

    Returns ``(table_name, rows_read, rows_written)``; the written tables are
    under ``output`` as ``<table>.parquet``.
    """
    output = output or fresh_output(spark, "conformed")
    raw = read_tables(spark, path, fmt)
    for name, df in conform(raw).items():
        save_table(df, table_path(output, name))
    written = read_conformed(spark, output)
    read_counts = _counted(spark, "table_name", raw.items(), "rows_read")
    written_counts = _counted(spark, "table_name", written.items(), "rows_written")
    return read_counts.join(written_counts, "table_name").select(
        "table_name", F.col("rows_read").cast("bigint"), F.col("rows_written").cast("bigint")
    ).orderBy("table_name")


def validate_audit_dataset(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write the conformed dataset, its constraint violations and the lines that fail.

    Violations go to ``<output>/violations.parquet`` and the invoice lines that
    break a rule to ``<output>/quarantine/invoice_lines.parquet``.
    """
    output = output or fresh_output(spark, "validation")
    conformed_path = f"{output}/conformed"
    for name, df in load_conformed(spark, path, unique_keys=False).items():
        save_table(df, table_path(conformed_path, name))
    t = read_conformed(spark, conformed_path)
    found_path = f"{output}/violations.parquet"
    save_table(va.violations(t), found_path)
    found = spark.read.parquet(found_path)
    save_table(va.quarantined_lines(t, found), f"{output}/quarantine/invoice_lines.parquet")
    return found.orderBy("table_name", "rule", F.col("row_key").asc_nulls_first())


def _reports(t: AuditTables, detail: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """The twenty audit reports with their default parameters, over a persisted detail."""
    return {
        "state_sales_summary": lambda: det.state_sales_summary(detail),
        "line_tax_variance": lambda: det.line_tax_variance(detail),
        "collection_findings": lambda: det.collection_findings(detail),
        "exemption_audit": lambda: ex.exemption_audit(t),
        "exemption_exposure": lambda: ex.exemption_exposure(detail),
        "nexus_running_totals": lambda: nx.nexus_running_totals(t),
        "nexus_first_crossing": lambda: nx.nexus_first_crossing(t),
        "remittance_reconciliation": lambda: rc.remittance_reconciliation(t),
        "effective_rate_check": lambda: det.effective_rate_check(detail),
        "taxability_matrix": lambda: det.taxability_matrix(t),
        "customer_risk_ranking": lambda: rp.customer_risk_ranking(detail),
        "monthly_trend": lambda: rp.monthly_trend(t),
        "expiring_certificates": lambda: ex.expiring_certificates(t),
        "expired_certificate_usage": lambda: ex.expired_certificate_usage(t),
        "rate_change_impact": lambda: det.rate_change_impact(detail),
        "category_contribution": lambda: det.category_contribution(detail),
        "missing_rate_audit": lambda: det.missing_rate_audit(detail),
        "exemption_utilization": lambda: det.exemption_utilization(detail),
        "compliance_scorecard": lambda: rp.compliance_scorecard(t, detail),
        "exposure_summary": lambda: rp.exposure_summary(t, detail),
    }


def run_all_reports(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Conform the dataset, then write each of the twenty reports as its own table.

    The line-level detail (with the unsupported-exemption flag) is written once
    and read by every report that needs it, instead of re-joining five tables
    per report. Returns ``(report_name, row_count)`` from the written tables.
    """
    output = output or fresh_output(spark, "reports")
    conformed_path = f"{output}/conformed"
    load_audit_dataset(spark, path, conformed_path).collect()
    t = read_conformed(spark, conformed_path)
    detail_path = f"{output}/detail.parquet"
    save_table(d.detail_with_support(t), detail_path)
    detail = spark.read.parquet(detail_path)
    written = []
    for name, build in _reports(t, detail).items():
        target = f"{output}/reports/{name}.parquet"
        save_table(build(), target)
        written.append((name, spark.read.parquet(target)))
    return _counted(spark, "report_name", written, "row_count").select(
        "report_name", F.col("row_count").cast("bigint")
    ).orderBy("report_name")


def export_bi_datasets(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write the four BI datasets as ordered CSV folders; returns ``(dataset, rows)``.

    The line-level detail is written once, to ``<output>/detail.parquet``, and read by every dataset.
    """
    output = output or fresh_output(spark, "bi")
    t = load_conformed(spark, path)
    save_table(d.detail_with_support(t), f"{output}/detail.parquet")
    flagged = spark.read.parquet(f"{output}/detail.parquet")
    datasets = {
        "fact_transaction_detail": (rp.bi_fact_transaction_detail(flagged), False),
        "state_scorecard": (rp.compliance_scorecard(t, flagged), True),
        "nexus_tracking": (nx.bi_nexus_tracking(t), False),
        "exposure_summary": (rp.exposure_summary(t, flagged), True),
    }
    written = [(name, export_csv(df, f"{output}/{name}", single_file=small)) for name, (df, small) in datasets.items()]
    return spark.createDataFrame(written, "dataset string, rows bigint").orderBy("dataset")


def write_monthly_facts(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write the conformed invoices and lines divided by month of sale; returns what each month holds.

    ``<output>/invoices.parquet`` and ``<output>/invoice_lines.parquet`` have one
    folder for each ``period``, so a report on one month reads that month alone. A line
    goes with its invoice; lines without one are kept under a NULL period.
    """
    output = output or fresh_output(spark, "monthly")
    t = load_conformed(spark, path)
    month = F.date_format("txn_date", "yyyy-MM")
    invoices = t.invoices.withColumn("period", month)
    periods = t.invoices.select("transaction_id", month.alias("period"))
    facts = {"invoices": invoices, "invoice_lines": t.invoice_lines.join(periods, "transaction_id", "left")}
    written = {}
    for name, df in facts.items():
        save_divided(df.select(*SCHEMAS[name].fieldNames(), "period"), table_path(output, name), "period")
        written[name] = spark.read.schema(StructType([*SCHEMAS[name].fields, StructField("period", StringType())])).parquet(table_path(output, name))
    one, none = F.lit(1), F.lit(0)
    rows = written["invoices"].select("period", one.alias("_invoice"), none.alias("_line"), zero_money().alias("_sales"), zero_money().alias("_tax"))
    rows = rows.unionByName(written["invoice_lines"].select(
        "period", none.alias("_invoice"), one.alias("_line"), amount(F.col("quantity"), F.col("unit_price")).alias("_sales"),
        F.coalesce("tax_collected", zero_money()).alias("_tax"),
    ))
    return rows.groupBy("period").agg(
        F.sum("_invoice").alias("invoices"), F.sum("_line").alias("lines"), money(F.sum("_sales")).alias("sales"),
        money(F.sum("_tax")).alias("tax_collected"),
    ).orderBy("period")


def exposure_ledger(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Write every item behind the exposure totals to ``<output>/ledger.parquet``, divided by state; returns them all."""
    output = output or fresh_output(spark, "exposure")
    t = load_conformed(spark, path)
    items = rp.exposure_items(t, d.detail_with_support(t))
    save_divided(items, f"{output}/ledger.parquet", "state_code")
    ledger = spark.read.schema(items.schema).parquet(f"{output}/ledger.parquet").select(*items.columns)
    return ledger.orderBy("exposure_type", F.col("amount").desc(), "line_id", "rate_id")


def merge_invoice_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into the keyed invoice table: the greater ``recorded_at`` wins per transaction.

    Idempotent: merging the same rows again, or exact repeats, changes nothing.
    """
    rows = batch if current is None else current.unionByName(batch)
    return latest_versions(rows)


def upsert_invoice_versions(
    spark: SparkSession, path: str, target: str | None = None, landing: str | None = None, block_size: int = 1 << 20,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Merge delivered invoice files into a table keyed by transaction; returns the whole table.

    Files are those of the ``invoices`` table under ``path``, or all under
    ``<landing>/invoices``. Each is merged once, whatever dates it holds: a file
    stream remembers in ``<target>/_checkpoint`` which files it has read, so a
    later run takes up only files delivered since. The target is partitioned
    into blocks of ``block_size`` consecutive transaction ids; a batch reads and
    rewrites only the blocks it touches (dynamic partition overwrite). The merged
    blocks are checkpointed before they replace the old ones, and merging a batch
    again after a stop changes nothing, so no row is lost or doubled.
    """
    target = target or fresh_output(spark, "invoices")
    table = f"{target}/table"
    block = F.floor(F.col("transaction_id") / F.lit(block_size)).cast("long")
    schema = SCHEMAS["invoices"]
    source = f"{landing.rstrip('/')}/invoices" if landing else f"{path.rstrip('/')}/invoices.parque[t]"
    present = set(spark.read.option("recursiveFileLookup", bool(landing)).parquet(source).columns)
    declared = StructType([f for f in schema.fields if f.name in present])
    reader = spark.readStream.schema(declared).option("maxFilesPerTrigger", files_per_batch)
    files = reader.option("recursiveFileLookup", bool(landing)).parquet(source)

    def merge(rows: DataFrame, _: int) -> None:
        batch = conform_table(rows, "invoices").withColumn("id_block", block)
        try:
            current = spark.read.parquet(table).join(batch.select("id_block").distinct(), "id_block", "left_semi")
        except AnalysisException:  # the first batch
            current = None
        merged = merge_invoice_batch(current, batch).checkpoint(eager=True)
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("id_block").parquet(table)

    run_available(files, merge, f"{target}/_checkpoint")
    stored = StructType([*schema.fields, StructField("id_block", LongType())])
    return spark.read.schema(stored).parquet(table).select(*schema.fieldNames()).orderBy("transaction_id")
