"""Streaming audit jobs over invoices and lines arriving as Parquet files.

Sources are file streams: by default the table's file ``<path>/<table>.parquet``
in the dataset folder, or every Parquet file landing in ``landing/<table>``.
Each job processes micro-batches with ``foreachBatch`` into epoch-committed
tables (``levyaudit.streaming.epochs``) under ``output``, with the stream's
own checkpoint in ``output/_checkpoint``; restarting with the same ``output``
resumes where the last committed batch ended. Per-key memory (seen line
ids, latest or first version of each invoice) lives in the stream's keyed
state store, so a micro-batch looks up only its own keys; the findings job
also reads the stored versions and lines of the invoices a batch touches.
Each job returns
its final table once all available input is consumed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levyaudit.operators.running import running_totals
from levyaudit.plans.detail import detail_rows, unsupported_exemptions
from levyaudit.plans.determination import finding_rows
from levyaudit.sources.schemas import SCHEMAS
from levyaudit.sources.sinks import fresh_output
from levyaudit.sources.tables import conform_table, load_conformed
from levyaudit.streaming import epochs as ep
from levyaudit.streaming.totals import invoice_totals


def stream_table(
    spark: SparkSession, path: str, name: str, landing: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """A file stream of table ``name`` with its declared schema; columns that the files omit get their defaults."""
    # Files may land directly or inside folders written by other jobs. Without a landing folder, a glob path makes
    # the source list the table's single file, or the part files of its folder, whichever layout the dataset uses.
    source = f"{landing.rstrip('/')}/{name}" if landing else f"{path.rstrip('/')}/{name}.parque[t]"
    present = spark.read.option("recursiveFileLookup", bool(landing)).parquet(source).columns
    declared = T.StructType([f for f in SCHEMAS[name].fields if f.name in present])
    reader = spark.readStream.schema(declared).option("recursiveFileLookup", bool(landing))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return conform_table(reader.parquet(source), name)


_INVOICE_SCHEMA = SCHEMAS["invoices"]
_LINE_SCHEMA = SCHEMAS["invoice_lines"]


def _newer_versions(batch: DataFrame, known: DataFrame) -> DataFrame:
    """Invoice rows of ``batch`` more recently recorded than every version already stored."""
    latest = ep.latest_by_key(batch.dropDuplicates(), "transaction_id", ["recorded_at"])
    stored = (
        known.join(latest.select("transaction_id"), "transaction_id", "left_semi")
        .groupBy("transaction_id").agg(F.max("recorded_at").alias("_seen"))
    )
    return latest.join(stored, "transaction_id", "left").where(
        F.col("_seen").isNull() | (F.col("recorded_at") > F.col("_seen"))
    ).drop("_seen")


def stream_line_deduplication(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append streamed invoice lines to the conformed line table, dropping re-delivered ones.

    Seen ``line_id`` values live in the stream's keyed state store (hash
    partitioned by key and saved with the checkpoint), so a micro-batch looks
    up only its own keys instead of scanning the stored line table, and the
    check survives restarts.
    """
    root = output or fresh_output(spark, "stream-lines")

    def process(batch: DataFrame, epoch: int) -> None:
        if epoch <= ep.committed_epoch(spark, root):
            return
        ep.write_epoch(batch, root, "lines", epoch)
        ep.commit(spark, root, epoch)

    lines = stream_table(spark, path, "invoice_lines", landing, files_per_batch).dropDuplicates(["line_id"])
    ep.run_available(lines, process, f"{root}/_checkpoint")
    done = ep.committed_epoch(spark, root)
    return ep.read_table(spark, root, "lines", _LINE_SCHEMA, done).drop("epoch").orderBy("line_id")


_ALERT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("invoice_no", T.StringType()),
    T.StructField("customer_id", T.LongType()), T.StructField("jurisdiction_id", T.LongType()),
    T.StructField("txn_date", T.DateType()), T.StructField("recorded_at", T.TimestampType()),
    T.StructField("listed", T.BooleanType()),
])


def stream_unsupported_exemption_alerts(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the current list of exempt invoices with no valid certificate as versions arrive.

    Each newer version of an invoice replaces the earlier one: listed if it is
    exempt and unsupported, otherwise removed. The latest version per invoice
    is a streaming aggregation kept in the stream's keyed state; in update
    mode each micro-batch receives the current version of just the invoices
    it touched, so no stored history is scanned. Certificates are reference
    data.
    """
    root = output or fresh_output(spark, "stream-exemptions")
    certificates = load_conformed(spark, path).exemption_certificates

    def process(current: DataFrame, epoch: int) -> None:
        if epoch <= ep.committed_epoch(spark, root):
            return
        bad = unsupported_exemptions(current, certificates).select("transaction_id", F.lit(True).alias("listed"))
        alerts = current.join(bad, "transaction_id", "left").select(
            "transaction_id", "invoice_no", "customer_id", "jurisdiction_id", "txn_date", "recorded_at",
            F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        )
        ep.write_epoch(alerts, root, "alerts", epoch)
        ep.commit(spark, root, epoch)

    invoices = stream_table(spark, path, "invoices", landing, files_per_batch)
    latest = ep.latest_by_key(invoices, "transaction_id", ["recorded_at"])
    ep.run_available(latest, process, f"{root}/_checkpoint", output_mode="update")
    done = ep.committed_epoch(spark, root)
    current = ep.latest_by_key(ep.read_table(spark, root, "alerts", _ALERT_SCHEMA, done), "transaction_id", ["recorded_at"])
    return current.where(F.col("listed")).select(
        "transaction_id", "invoice_no", "customer_id", "jurisdiction_id", "txn_date"
    ).orderBy("transaction_id")


_FINDING_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("line_id", T.LongType()),
    T.StructField("rate_id", T.LongType()), T.StructField("invoice_no", T.StringType()),
    T.StructField("state_code", T.StringType()), T.StructField("sku", T.StringType()),
    T.StructField("line_amount", T.DecimalType(18, 2)), T.StructField("expected_tax", T.DecimalType(18, 2)),
    T.StructField("tax_collected", T.DecimalType(18, 2)), T.StructField("variance", T.DecimalType(18, 2)),
    T.StructField("finding", T.StringType()),
])


def stream_collection_findings(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Flag under- and over-collected lines as invoices and lines arrive, keyed by line.

    Both streams are unioned into one query. After each batch, the findings
    of every invoice touched by it (a new version or new lines) are recomputed
    and replace that invoice's earlier findings; an invoice left with none is
    recorded with an empty marker row. Customers, jurisdictions, products and
    rates are reference data.
    """
    root = output or fresh_output(spark, "stream-findings")
    ref = load_conformed(spark, path)
    inv_cols = [f.name for f in _INVOICE_SCHEMA.fields]
    line_cols = [f.name for f in _LINE_SCHEMA.fields]

    def tagged(df: DataFrame, kind: str, own: list[str], other: T.StructType) -> DataFrame:
        cols = [F.lit(kind).alias("_kind"), F.struct(*own).alias(kind)]
        cols.append(F.lit(None).cast(other).alias("line" if kind == "invoice" else "invoice"))
        return df.select(*cols)

    invoices = tagged(stream_table(spark, path, "invoices", landing, files_per_batch), "invoice", inv_cols, _LINE_SCHEMA)
    # Re-delivered lines are dropped by the stream's keyed state, before the union.
    fresh_lines = stream_table(spark, path, "invoice_lines", landing, files_per_batch).dropDuplicates(["line_id"])
    lines = tagged(fresh_lines, "line", line_cols, _INVOICE_SCHEMA)
    events = invoices.unionByName(lines)

    def process(batch: DataFrame, epoch: int) -> None:
        if epoch <= ep.committed_epoch(spark, root):
            return
        batch_inv = batch.where(F.col("_kind") == "invoice").select("invoice.*")
        batch_lines = batch.where(F.col("_kind") == "line").select("line.*")
        known_inv = ep.read_table(spark, root, "invoices", _INVOICE_SCHEMA, epoch - 1)
        ep.write_epoch(_newer_versions(batch_inv, known_inv), root, "invoices", epoch)
        ep.write_epoch(batch_lines, root, "lines", epoch)

        all_inv = ep.read_table(spark, root, "invoices", _INVOICE_SCHEMA, epoch)
        all_lines = ep.read_table(spark, root, "lines", _LINE_SCHEMA, epoch)
        touched = all_inv.where(F.col("epoch") == epoch).select("transaction_id").unionByName(
            all_lines.where(F.col("epoch") == epoch).select("transaction_id")
        ).distinct()
        current = ep.latest_by_key(
            all_inv.drop("epoch").join(touched, "transaction_id", "left_semi"), "transaction_id", ["recorded_at"]
        )
        scope = ref.with_table("invoices", current).with_table(
            "invoice_lines", all_lines.drop("epoch").join(touched, "transaction_id", "left_semi")
        )
        found = finding_rows(detail_rows(scope)).select(*[f.name for f in _FINDING_SCHEMA.fields])
        markers = touched.select("transaction_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in _FINDING_SCHEMA.fields[1:]])
        ep.write_epoch(found.unionByName(markers), root, "findings", epoch)
        ep.commit(spark, root, epoch)

    ep.run_available(events, process, f"{root}/_checkpoint")
    done = ep.committed_epoch(spark, root)
    rows = ep.read_table(spark, root, "findings", _FINDING_SCHEMA, done)
    last = rows.groupBy("transaction_id").agg(F.max("epoch").alias("epoch"))
    current = rows.join(last, ["transaction_id", "epoch"]).where(F.col("line_id").isNotNull())
    return current.orderBy(F.col("variance").desc(), "line_id", F.col("rate_id").asc_nulls_first()).select(
        "invoice_no", "state_code", "sku", "line_amount", "expected_tax", "tax_collected", "variance", "finding"
    )


_SEEN_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("state_code", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
])
_STATE_TOTAL_SCHEMA = T.StructType([
    T.StructField("state_code", T.StringType()), T.StructField("received_sales", T.DecimalType(28, 2)),
])
_NEXUS_ALERT_SCHEMA = T.StructType([
    T.StructField("state_code", T.StringType()), T.StructField("alerted_at", T.TimestampType()),
    T.StructField("transaction_id", T.LongType()), T.StructField("sales_at_alert", T.DecimalType(28, 2)),
    T.StructField("nexus_sales_threshold", T.DecimalType(18, 2)),
])


def too_late(lateness_days: int) -> F.Column:
    """Whether an invoice was recorded after midnight UTC at the end of its sale day plus ``lateness_days`` days."""
    deadline = (F.unix_date("txn_date").cast("long") + 1 + lateness_days) * 86_400_000_000
    return F.unix_micros("recorded_at") >= deadline


def first_arrivals(invoices: DataFrame) -> DataFrame:
    """Streaming: the first-recorded row of each transaction, in the micro-batch that first delivers it.

    A streaming aggregation keyed by transaction keeps its earliest row and
    the times of the first and latest micro-batch that delivered it
    (``current_timestamp()`` is the micro-batch's own time in a stream). Run
    in update mode, a batch sees every transaction it touched; those whose
    first batch is this one are new, so no stored history is scanned.
    """
    cols = [c for c in invoices.columns if c != "transaction_id"]
    latest = invoices.withColumn("_batch", F.current_timestamp()).groupBy("transaction_id").agg(
        F.min_by(F.struct(*cols), F.col("recorded_at")).alias("_v"),
        F.min("_batch").alias("_first_batch"),
        F.max("_batch").alias("_this_batch"),
    )
    return latest.where(F.col("_first_batch") == F.col("_this_batch")).select("transaction_id", "_v.*")


def stream_nexus_monitor(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """One alert per state when gross sales of invoices received so far first reach its threshold.

    Invoices count in arrival order (``recorded_at``, then id), each by its
    first-recorded row; amounts come from the line table. Running totals per
    state carry over between batches as a snapshot table (one row per state)
    written with every committed batch, so a batch reads the last snapshot,
    not the history of received invoices.
    """
    root = output or fresh_output(spark, "stream-nexus")
    ref = load_conformed(spark, path)
    totals_of = invoice_totals(spark, path)
    thresholds = ref.jurisdictions.groupBy("state_code").agg(F.min("nexus_sales_threshold").alias("nexus_sales_threshold"))
    states = ref.jurisdictions.select("jurisdiction_id", "state_code")

    def process(batch: DataFrame, epoch: int) -> None:
        if epoch <= ep.committed_epoch(spark, root):
            return
        last = ep.committed_epoch(spark, root)
        alerted = ep.read_table(spark, root, "alerts", _NEXUS_ALERT_SCHEMA, epoch - 1).select("state_code")
        opening = ep.read_table(spark, root, "totals", _STATE_TOTAL_SCHEMA, last).where(F.col("epoch") == last).select(
            "state_code", F.col("received_sales").alias("_open")
        )
        ep.write_epoch(batch, root, "arrived", epoch)
        arrived = ep.read_table(spark, root, "arrived", _INVOICE_SCHEMA, epoch).where(F.col("epoch") == epoch)
        arrivals = totals_of(arrived.join(states, "jurisdiction_id")).select(
            "transaction_id", "state_code", "recorded_at", F.col("sales").alias("amount")
        )
        ep.write_epoch(arrivals.select("transaction_id", "state_code", "amount"), root, "received", epoch)
        received = ep.read_table(spark, root, "received", _SEEN_SCHEMA, epoch).where(F.col("epoch") == epoch)
        added = received.groupBy("state_code").agg(F.sum("amount").alias("_added"))
        totals = opening.join(added, "state_code", "full").select(
            "state_code",
            (F.coalesce(F.col("_open"), F.lit(0)) + F.coalesce(F.col("_added"), F.lit(0))).cast("decimal(28,2)").alias("received_sales"),
        )
        ep.write_epoch(totals, root, "totals", epoch)
        run = running_totals(
            arrivals.join(alerted, "state_code", "left_anti"), ["state_code"], ["recorded_at", "transaction_id"],
            sums={"_run": "amount"},
        )
        hits = (
            run.join(opening, "state_code", "left").join(thresholds, "state_code")
            .withColumn("_total", F.coalesce(F.col("_open"), F.lit(0)) + F.col("_run"))
            .where(F.col("_total") >= F.col("nexus_sales_threshold"))
        )
        first = hits.groupBy("state_code").agg(
            F.min_by(F.struct("recorded_at", "transaction_id", "_total", "nexus_sales_threshold"),
                     F.struct("recorded_at", "transaction_id")).alias("_h")
        ).select(
            "state_code", F.col("_h.recorded_at").alias("alerted_at"), F.col("_h.transaction_id").alias("transaction_id"),
            F.col("_h._total").cast("decimal(28,2)").alias("sales_at_alert"), F.col("_h.nexus_sales_threshold").alias("nexus_sales_threshold"),
        )
        ep.write_epoch(first, root, "alerts", epoch)
        ep.commit(spark, root, epoch)

    arrivals = first_arrivals(stream_table(spark, path, "invoices", landing, files_per_batch))
    ep.run_available(arrivals, process, f"{root}/_checkpoint", output_mode="update")
    done = ep.committed_epoch(spark, root)
    return ep.read_table(spark, root, "alerts", _NEXUS_ALERT_SCHEMA, done).drop("epoch").orderBy("alerted_at", "state_code")


_ACCEPTED_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()), T.StructField("state_code", T.StringType()),
    T.StructField("txn_date", T.DateType()), T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("late", T.BooleanType()), T.StructField("recorded_at", T.TimestampType()),
])
_DAY_SCHEMA = T.StructType([
    T.StructField("state_code", T.StringType()), T.StructField("txn_date", T.DateType()),
    T.StructField("invoices", T.LongType()), T.StructField("gross_sales", T.DecimalType(18, 2)),
    T.StructField("late_invoices", T.LongType()),
])


_CLOCK_SCHEMA = T.StructType([T.StructField("now", T.TimestampType())])


def _daily(rows: DataFrame) -> DataFrame:
    return rows.groupBy("state_code", "txn_date").agg(
        F.count(F.when(~F.col("late"), 1)).alias("invoices"),
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("amount"))), F.lit(0)).cast("decimal(18,2)").alias("gross_sales"),
        F.count(F.when(F.col("late"), 1)).alias("late_invoices"),
    )


def stream_daily_sales_with_lateness(
    spark: SparkSession,
    path: str,
    lateness_days: int = 7,
    output: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Daily sales per state by sale date, dropping invoices recorded too long after their sale day.

    An invoice (its first-recorded row) is accepted when ``recorded_at`` is
    before midnight UTC ending ``txn_date`` plus ``lateness_days`` days; later
    ones are dropped, counted, and written to the ``late_invoices`` side table.
    A day is final, and written to ``final_days``, once the latest arrival seen
    passes that deadline, since no accepted row can still arrive for it.
    """
    root = output or fresh_output(spark, "stream-daily")
    states = load_conformed(spark, path).jurisdictions.select("jurisdiction_id", "state_code")
    totals_of = invoice_totals(spark, path)

    def process(batch: DataFrame, epoch: int) -> None:
        if epoch <= ep.committed_epoch(spark, root):
            return
        ep.write_epoch(batch, root, "arrived", epoch)
        arrived = ep.read_table(spark, root, "arrived", _INVOICE_SCHEMA, epoch).where(F.col("epoch") == epoch)
        rows = totals_of(arrived.join(states, "jurisdiction_id")).select(
            "transaction_id", "state_code", "txn_date", F.col("sales").alias("amount"), too_late(lateness_days).alias("late"), "recorded_at"
        )
        last = ep.committed_epoch(spark, root)
        ep.write_epoch(rows, root, "received", epoch)
        written = ep.read_table(spark, root, "received", _ACCEPTED_SCHEMA, epoch).where(F.col("epoch") == epoch).drop("epoch")
        ep.write_epoch(written.where(F.col("late")), root, "late_invoices", epoch)
        # Per-day partial sums of this batch: finalising days reads these
        # (one row per state and day per batch), not every received invoice.
        ep.write_epoch(_daily(written), root, "day_partials", epoch)
        # The latest arrival time is the only value read on the driver; the
        # clock table carries it between batches.
        clock = ep.read_table(spark, root, "clock", _CLOCK_SCHEMA, last).where(F.col("epoch") == last).select("now")
        now = written.select(F.col("recorded_at").alias("now")).unionByName(clock).agg(F.max("now")).first()[0]
        ep.write_epoch(spark.createDataFrame([(now,)], _CLOCK_SCHEMA), root, "clock", epoch)
        finals = ep.read_table(spark, root, "final_days", _DAY_SCHEMA, epoch - 1).select("state_code", "txn_date")
        if now is not None:
            # a day's deadline is midnight UTC at its end plus the lateness; collected timestamps are in local time
            last_final_day = (now.astimezone(dt.timezone.utc) - dt.timedelta(days=lateness_days + 1)).date()
            partials = ep.read_table(spark, root, "day_partials", _DAY_SCHEMA, epoch)
            closing = (
                partials.where(F.col("txn_date") <= F.lit(last_final_day))
                .groupBy("state_code", "txn_date")
                .agg(
                    F.sum("invoices").alias("invoices"),
                    F.sum("gross_sales").cast("decimal(18,2)").alias("gross_sales"),
                    F.sum("late_invoices").alias("late_invoices"),
                )
                .join(finals, ["state_code", "txn_date"], "left_anti")
            )
            ep.write_epoch(closing, root, "final_days", epoch)
        ep.commit(spark, root, epoch)

    arrivals = first_arrivals(stream_table(spark, path, "invoices", landing, files_per_batch))
    ep.run_available(arrivals, process, f"{root}/_checkpoint", output_mode="update")
    done = ep.committed_epoch(spark, root)
    received = ep.read_table(spark, root, "received", _ACCEPTED_SCHEMA, done).drop("epoch")
    return _daily(received).select("state_code", "txn_date", "invoices", "gross_sales", "late_invoices").orderBy(
        "state_code", "txn_date"
    )
