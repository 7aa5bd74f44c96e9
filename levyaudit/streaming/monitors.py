"""Streams that watch for what should have happened, and for what happens too often.

Missing returns are found by the calendar: a period is judged once the invoices'
clock passes its due date, whether or not anything arrives for it. Bursts of
exempt purchases are kept as sessions, which merge when a purchase between them
arrives. Both write epoch-committed tables, like ``levyaudit.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levyaudit.plans.detail import supporting_certificate_join
from levyaudit.plans.reconciliation import utc_date
from levyaudit.sources.schemas import SCHEMAS
from levyaudit.sources.sinks import fresh_output
from levyaudit.sources.tables import load_conformed
from levyaudit.streaming import epochs as ep
from levyaudit.streaming.jobs import first_arrivals, stream_table, too_late
from levyaudit.streaming.totals import invoice_totals

PERIOD = ["jurisdiction_id", "period_year", "period_month"]


def _table(**columns: str | T.DataType) -> T.StructType:
    out = T.StructType()
    for name, kind in columns.items():
        out.add(name, kind)
    return out


_PERIOD = {"jurisdiction_id": "long", "period_year": "integer", "period_month": "integer"}
_ENTRY = _table(at="timestamp", day="date", **_PERIOD, batch="timestamp")
_TOUCHED = _table(kind="string", id="long", entries=T.ArrayType(_ENTRY), this_batch="timestamp")
_BOOKED = _table(**_PERIOD, day="date", invoices="long", tax="decimal(28,2)")
_FILED = _table(**_PERIOD, day="date")
_CLOCK = _table(day="date")
_VERDICT = _table(**_PERIOD, due_date="date", invoices="long", tax_collected="decimal(18,2)", resolved_date="date", missing="boolean")


def _bookings(versions: DataFrame) -> DataFrame:
    """What each invoice version adds to its period on the day it is recorded, and takes back when the next one is."""
    following = F.lead("day").over(Window.partitionBy("id").orderBy("at"))
    both = F.array(F.struct("day", F.lit(1).alias("sign")), F.struct(F.col("next").alias("day"), F.lit(-1).alias("sign")))
    return versions.withColumn("next", following).select("id", *PERIOD, F.explode(both).alias("e")).select("id", *PERIOD, "e.*").where("day is not null")


def stream_missing_return_alerts(
    spark: SparkSession,
    path: str,
    due_day: int = 20,
    output: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """One alert for each month of sales whose return was not filed by its due date, closed when the return comes.

    Invoices and returns are streamed together. Keyed state holds each invoice's
    versions, so a batch books only what it changes: a new version takes back
    what the one before it added. The books are kept as sums per period and
    day, from which any due date can be judged, also again when a late file
    changes them. A batch judges the periods that fell due since the last one
    and those that it touches.
    """
    root = output or fresh_output(spark, "stream-returns")
    totals_of = invoice_totals(spark, path)
    due = F.date_add(F.add_months(F.make_date("period_year", "period_month", F.lit(1)), 1), due_day - 1)

    def entries(rows: DataFrame, kind: str, key: str, at: F.Column, day: F.Column, year: F.Column, month: F.Column) -> DataFrame:
        return rows.select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), at.alias("at"), day.alias("day"), "jurisdiction_id",
            year.alias("period_year"), month.alias("period_month"), F.current_timestamp().alias("batch"),
        )

    invoices = entries(
        stream_table(spark, path, "invoices", landing, files_per_batch), "invoice", "transaction_id", F.col("recorded_at"),
        utc_date(F.col("recorded_at")), F.year("txn_date"), F.month("txn_date"),
    )
    returns = entries(
        stream_table(spark, path, "tax_returns", landing, files_per_batch).where("filed_date is not null"), "return", "return_id",
        F.lit(None).cast("timestamp"), F.col("filed_date"), F.col("period_year"), F.col("period_month"),
    )
    events = invoices.unionByName(returns).groupBy("kind", "id").agg(
        F.collect_set(F.struct("at", "day", *PERIOD, "batch")).alias("entries"), F.max("batch").alias("this_batch")
    )

    def process(batch: DataFrame, epoch: int) -> None:
        last = ep.committed_epoch(spark, root)
        if epoch <= last:
            return
        ep.write_epoch(batch, root, "touched", epoch)
        touched = ep.read_table(spark, root, "touched", _TOUCHED, epoch).where(F.col("epoch") == epoch)
        rows = touched.select("kind", "id", "this_batch", F.explode("entries").alias("e")).select("kind", "id", "this_batch", "e.*")
        # an entry delivered again keeps its first batch
        rows = rows.groupBy("kind", "id", "at", "day", *PERIOD).agg(F.min("batch").alias("batch"), F.max("this_batch").alias("this_batch"))
        sold, earlier = rows.where("kind = 'invoice'"), F.col("batch") < F.col("this_batch")

        changes = _bookings(sold).unionByName(_bookings(sold.where(earlier)).withColumn("sign", -F.col("sign")))
        changes = changes.groupBy("id", *PERIOD, "day").agg(F.sum("sign").alias("sign")).where("sign <> 0")
        booked = totals_of(changes.withColumnRenamed("id", "transaction_id")).groupBy(*PERIOD, "day").agg(
            F.sum("sign").alias("invoices"), F.sum(F.col("sign") * F.col("tax")).cast("decimal(28,2)").alias("tax")
        )
        ep.write_epoch(booked, root, "booked", epoch)
        ep.write_epoch(rows.where("kind = 'return'").where(~earlier).select(*PERIOD, "day"), root, "filed", epoch)
        ep.write_epoch(sold.agg(F.max("day").alias("day")), root, "clock", epoch)

        before = ep.read_table(spark, root, "clock", _CLOCK, last).agg(F.max("day")).first()[0]
        now = ep.read_table(spark, root, "clock", _CLOCK, epoch).agg(F.max("day")).first()[0]
        books, filed = (ep.read_table(spark, root, name, schema, epoch) for name, schema in (("booked", _BOOKED), ("filed", _FILED)))
        books = books.withColumn("due_date", due).where(F.col("due_date") < F.lit(now))
        fell_due = books.where(F.lit(before is None) | (F.col("due_date") >= F.lit(before)))
        news = (df.where(F.col("epoch") == epoch).select(*PERIOD) for df in (books, filed))
        judged = books.join(fell_due.select(*PERIOD).unionByName(next(news)).unionByName(next(news)).distinct(), PERIOD, "left_semi")
        by_then = F.col("day") <= F.col("due_date")
        open_periods = judged.groupBy(*PERIOD, "due_date").agg(
            F.coalesce(F.sum(F.when(by_then, F.col("invoices"))), F.lit(0)).alias("invoices"),
            F.coalesce(F.sum(F.when(by_then, F.col("tax"))), F.lit(0)).cast("decimal(18,2)").alias("tax_collected"),
        )
        answers = open_periods.select(*PERIOD, "due_date").join(filed, PERIOD).groupBy(*PERIOD).agg(
            F.max(by_then).alias("in_time"), F.min(F.when(~by_then, F.col("day"))).alias("resolved_date")
        )
        verdicts = open_periods.join(answers, PERIOD, "left").withColumn("missing", (F.col("invoices") > 0) & ~F.coalesce("in_time", F.lit(False)))
        ep.write_epoch(verdicts.select(*_VERDICT.fieldNames()), root, "alerts", epoch)
        ep.commit(spark, root, epoch)

    ep.run_available(events, process, f"{root}/_checkpoint", output_mode="update")
    verdicts = ep.read_table(spark, root, "alerts", _VERDICT, ep.committed_epoch(spark, root))
    latest = verdicts.groupBy(*PERIOD).agg(F.max_by(F.struct("due_date", "invoices", "tax_collected", "resolved_date", "missing"), "epoch").alias("v"))
    return latest.select(*PERIOD, "v.*").where("missing").drop("missing").orderBy("due_date", "jurisdiction_id")


_SESSION = _table(
    customer_id="long", first_date="date", last_date="date", invoices="long", exempt_sales="decimal(28,2)", unsupported_invoices="long"
)


def merge_sessions(sessions: DataFrame, gap_days: int) -> DataFrame:
    """Join a customer's sessions that lie at most ``gap_days`` apart; the order they came in doesn't matter."""
    # first one row a day, so that a very busy customer is no long task
    daily = sessions.groupBy("customer_id", "first_date", "last_date").agg(*_session_sums())
    order = Window.partitionBy("customer_id").orderBy("first_date", "last_date")
    reach = F.max("last_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.datediff("first_date", reach) > gap_days, F.lit(True)).cast("int")
    numbered = daily.withColumn("starts", starts).withColumn("number", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("customer_id", "number").agg(F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"), *_session_sums())
    return merged.select(*_SESSION.fieldNames())


def _session_sums() -> list[F.Column]:
    return [F.sum(c).cast(_SESSION[c].dataType).alias(c) for c in ("invoices", "exempt_sales", "unsupported_invoices")]


def stream_exempt_purchase_sessions(
    spark: SparkSession,
    path: str,
    lateness_days: int = 7,
    gap_days: int = 3,
    min_invoices: int = 5,
    output: str | None = None,
    landing: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Runs of at least ``min_invoices`` exempt purchases by one customer, each at most ``gap_days`` after the one before.

    Invoices count by their first-recorded row, if it came in time (as in the
    daily sales stream). Open sessions are carried from batch to batch. One
    moves to the ``sessions`` table once the latest arrival shows that no invoice
    in time can still join it. Should files come out of order all the same, the
    pieces merge when the table is read.
    """
    root = output or fresh_output(spark, "stream-sessions")
    totals_of = invoice_totals(spark, path)
    certificates = load_conformed(spark, path).exemption_certificates

    def process(batch: DataFrame, epoch: int) -> None:
        last = ep.committed_epoch(spark, root)
        if epoch <= last:
            return
        ep.write_epoch(batch, root, "arrived", epoch)
        arrived = ep.read_table(spark, root, "arrived", SCHEMAS["invoices"], epoch).where(F.col("epoch") == epoch).drop("epoch")
        ep.write_epoch(arrived.agg(F.max(utc_date(F.col("recorded_at"))).alias("day")), root, "clock", epoch)
        now = ep.read_table(spark, root, "clock", _CLOCK, epoch).agg(F.max("day")).first()[0]

        exempt = arrived.where((F.col("exemption_applied") == 1) & ~too_late(lateness_days))
        unsupported = supporting_certificate_join(exempt, certificates, "left_anti").select("transaction_id", F.lit(1).alias("unsupported_invoices"))
        single = totals_of(exempt).join(unsupported, "transaction_id", "left").select(
            "customer_id", F.col("txn_date").alias("first_date"), F.col("txn_date").alias("last_date"), F.lit(1).alias("invoices"),
            F.col("sales").alias("exempt_sales"), F.coalesce("unsupported_invoices", F.lit(0)).alias("unsupported_invoices"),
        )
        carried = ep.read_table(spark, root, "open", _SESSION, last).where(F.col("epoch") == last).drop("epoch")
        ep.write_epoch(merge_sessions(single.unionByName(carried), gap_days), root, "merged", epoch)
        merged = ep.read_table(spark, root, "merged", _SESSION, epoch).where(F.col("epoch") == epoch).drop("epoch")
        # the last day on which a purchase could join, and the last on which it could be recorded in time
        over = F.date_add("last_date", gap_days + lateness_days) < F.lit(now)
        ep.write_epoch(merged.where(over), root, "sessions", epoch)
        ep.write_epoch(merged.where(~over), root, "open", epoch)
        ep.commit(spark, root, epoch)

    arrivals = first_arrivals(stream_table(spark, path, "invoices", landing, files_per_batch))
    ep.run_available(arrivals, process, f"{root}/_checkpoint", output_mode="update")
    done = ep.committed_epoch(spark, root)
    still_open = ep.read_table(spark, root, "open", _SESSION, done).where(F.col("epoch") == done)
    pieces = ep.read_table(spark, root, "sessions", _SESSION, done).unionByName(still_open).drop("epoch")
    found = merge_sessions(pieces, gap_days).where(F.col("invoices") >= min_invoices)
    return found.withColumn("exempt_sales", F.col("exempt_sales").cast("decimal(18,2)")).orderBy("customer_id", "first_date")
