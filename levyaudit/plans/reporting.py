"""Management reports: risk ranking, trends, scorecard, exposure summary and rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyaudit.functions.money import EXACT_TAX, amount, money, percent
from levyaudit.functions.tax import due_tax, floored_shortfall, statutory_tax
from levyaudit.operators.running import running_totals
from levyaudit.sources.tables import AuditTables

UNDER_COLLECTED = "Under-collected tax (taxable sales)"
UNSUPPORTED = "Tax on unsupported exempt sales"
NOT_REMITTED = "Tax collected but not yet remitted"


def unsupported_tax() -> F.Column:
    """Full tax on a taxable line of an unsupported exempt invoice, else 0."""
    hit = F.col("unsupported") & (F.col("exemption_applied") == 1) & (F.col("is_taxable") == 1)
    return F.when(hit, statutory_tax()).otherwise(F.lit(0))


def customer_risk_ranking(detail_flagged: DataFrame) -> DataFrame:
    """Rank customer names by unsupported exempt tax plus floored under-collection.

    Namesakes merge, spellings that differ in case or spaces stay apart and
    NULL names form one group. Totals are ranked unrounded with gaps after
    ties: a name's rank is 1 + the number of names with a strictly greater
    total. The rank comes from a balanced prefix count over the distinct totals
    rather than a single-partition global window.
    """
    exposure = unsupported_tax() + floored_shortfall()
    # Written once to the checkpoint folder: the totals are read by the ranking and the final join.
    totals = detail_flagged.groupBy("customer_name").agg(F.sum(exposure).alias("_total")).where(
        F.col("_total") > 0
    ).checkpoint(eager=True)
    levels = totals.groupBy("_total").agg(F.count(F.lit(1)).alias("_n"))
    ranked_levels = running_totals(levels, [], ["_total"], sums={"_cum": "_n"}, descending=True).select(
        "_total", (F.col("_cum") - F.col("_n") + 1).cast("int").alias("risk_rank")
    )
    return totals.join(ranked_levels, "_total").select(
        "risk_rank", "customer_name", money(F.col("_total")).alias("total_exposure")
    ).orderBy("risk_rank", F.col("customer_name").asc_nulls_first())


def monthly_trend(t: AuditTables) -> DataFrame:
    """Monthly sales and tax with the previous month-with-sales and month-over-month growth."""
    inv = t.invoices.select("transaction_id", F.date_format("txn_date", "yyyy-MM").alias("period"))
    lines = t.invoice_lines.select("transaction_id", "quantity", "unit_price", "tax_collected")
    monthly = lines.join(inv, "transaction_id").groupBy("period").agg(
        F.sum(amount(F.col("quantity"), F.col("unit_price"))).alias("_sales"),
        F.sum("tax_collected").alias("_tax"),
    )
    # One row per calendar month with sales: the global window is calendar-bounded.
    prior = F.lag("_sales").over(Window.orderBy("period"))
    rows = monthly.withColumn("_prior", prior)
    growth = F.when(F.col("_prior") != 0, percent(F.col("_sales") - F.col("_prior"), F.col("_prior"), 1, 10))
    return rows.select(
        "period", money(F.col("_sales")).alias("sales"), money(F.col("_tax")).alias("tax_collected"),
        money(F.col("_prior")).alias("prior_month_sales"), growth.alias("mom_growth_pct"),
    ).orderBy("period")


def compliance_scorecard(t: AuditTables, detail_flagged: DataFrame) -> DataFrame:
    """Per state with sales: gross, collected, remitted, their gap and unsupported-exemption exposure.

    Remitted counts every return of the state's jurisdictions, any period,
    amendments included; states with returns but no sales are omitted.
    """
    sales = detail_flagged.groupBy("state_code").agg(
        money(F.sum("line_amount")).alias("gross_sales"),
        money(F.sum("tax_collected")).alias("tax_collected"),
        money(F.sum(unsupported_tax())).alias("_exposure"),
    )
    remitted = (
        t.tax_returns.join(t.jurisdictions.select("jurisdiction_id", "state_code"), "jurisdiction_id")
        .groupBy("state_code").agg(money(F.sum("tax_remitted")).alias("_remitted"))
    )
    rows = sales.join(remitted, "state_code", "left")
    remit = F.coalesce(F.col("_remitted"), F.lit(0)).cast("decimal(18,2)")
    return rows.select(
        "state_code", "gross_sales", "tax_collected", remit.alias("tax_remitted"),
        money(F.col("tax_collected") - remit).alias("reconciliation_gap"),
        F.coalesce(F.col("_exposure"), F.lit(0)).cast("decimal(18,2)").alias("invalid_exemption_exposure"),
    ).orderBy(F.col("gross_sales").desc(), "state_code")


def exposure_summary(t: AuditTables, detail_flagged: DataFrame) -> DataFrame:
    """Always three totals: floored under-collection, unsupported exempt tax, tax in unfiled periods.

    "Not yet remitted" covers only periods with no return row at all; short or
    undated returns count as filed. Each amount is summed exactly and rounded
    once; empty input gives zeros.
    """
    both = detail_flagged.agg(
        F.sum(floored_shortfall()).alias("_under"), F.sum(unsupported_tax()).alias("_unsupported")
    )
    keys = ["jurisdiction_id", "period_year", "period_month"]
    inv = t.invoices.select(
        "transaction_id", "jurisdiction_id", F.year("txn_date").alias("period_year"),
        F.month("txn_date").alias("period_month"),
    )
    unfiled = (
        t.invoice_lines.select("transaction_id", "tax_collected")
        .join(inv, "transaction_id")
        .join(t.tax_returns.select(*keys), keys, "left_anti")
        .agg(F.sum("tax_collected").alias("_unfiled"))
    )

    def entry(label: str, col: str, pos: int) -> Column:
        return F.struct(
            F.lit(label).alias("exposure_type"),
            money(F.coalesce(F.col(col), F.lit(0))).alias("amount"),
            F.lit(pos).alias("_pos"),
        )

    # Both detail totals come from one pass; exploding the single aggregate row
    # keeps the union from planning (and running) that pass once per total.
    totals = both.select(
        F.explode(F.array(entry(UNDER_COLLECTED, "_under", 1), entry(UNSUPPORTED, "_unsupported", 2))).alias("_e")
    ).select("_e.*")
    rows = totals.unionByName(unfiled.select(entry(NOT_REMITTED, "_unfiled", 3).alias("_e")).select("_e.*"))
    return rows.orderBy("_pos").drop("_pos")


def exposure_items(t: AuditTables, detail_flagged: DataFrame) -> DataFrame:
    """Every item behind the totals of :func:`exposure_summary`, with what it adds, exact and unrounded.

    A line may stand under more than one type, and once per rate version in force.
    """
    keys = ["jurisdiction_id", "period_year", "period_month"]
    shown = ["line_id", "rate_id", "transaction_id", "invoice_no", "customer_id", "jurisdiction_id", "state_code", "txn_date"]

    def entry(label: str, value: Column) -> Column:
        return F.struct(F.lit(label).alias("exposure_type"), value.cast(EXACT_TAX).alias("amount"))

    # both detail types come from one pass over the detail
    entries = F.array(entry(UNDER_COLLECTED, floored_shortfall()), entry(UNSUPPORTED, unsupported_tax()))
    from_detail = detail_flagged.select(*shown, F.explode(entries).alias("_e")).select("_e.exposure_type", *shown, "_e.amount")
    inv = t.invoices.select(
        "transaction_id", "invoice_no", "customer_id", "jurisdiction_id", "txn_date",
        F.year("txn_date").alias("period_year"), F.month("txn_date").alias("period_month"),
    )
    unfiled = (
        inv.join(t.tax_returns.select(*keys), keys, "left_anti")
        .join(t.jurisdictions.select("jurisdiction_id", "state_code"), "jurisdiction_id", "left")
        .join(t.invoice_lines.select("line_id", "transaction_id", "tax_collected"), "transaction_id")
        .withColumn("rate_id", F.lit(None).cast("bigint"))
        .select(F.lit(NOT_REMITTED).alias("exposure_type"), *shown, F.col("tax_collected").cast(EXACT_TAX).alias("amount"))
    )
    return from_detail.unionByName(unfiled).where("amount <> 0")


def bi_fact_transaction_detail(detail: DataFrame) -> DataFrame:
    """Denormalised line fact for BI with expected tax and variance as in the variance report."""
    due = due_tax()
    return (
        detail.select(
            "invoice_no", "txn_date", "state_code", "customer_name", "customer_type", "sku", "tax_category",
            "quantity", "unit_price", "line_amount", "exemption_applied", "is_taxable", "combined_rate",
            money(due).alias("expected_tax"), "tax_collected", money(due - F.col("tax_collected")).alias("variance"),
            "line_id", "rate_id",
        )
        .orderBy("txn_date", "invoice_no", "line_id", F.col("rate_id").asc_nulls_first())
        .drop("line_id", "rate_id")
    )


def customer_audit_profile(t: AuditTables, detail_flagged: DataFrame) -> DataFrame:
    """Per customer: invoices, gross, exempt and unsupported exempt sales, shortfall, certificates on file."""
    agg = detail_flagged.groupBy("customer_id").agg(
        F.first("customer_name").alias("customer_name"),
        F.first("customer_type").alias("customer_type"),
        F.countDistinct("transaction_id").alias("invoices"),
        money(F.sum("line_amount")).alias("gross_sales"),
        money(F.sum(F.when(F.col("exemption_applied") == 1, F.col("line_amount")).otherwise(0))).alias("exempt_sales"),
        money(F.sum(F.when(F.col("unsupported"), F.col("line_amount")).otherwise(0))).alias("unsupported_exempt_sales"),
        money(F.sum(floored_shortfall())).alias("shortfall"),
    )
    certs = t.exemption_certificates.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_certs"))
    return agg.join(certs, "customer_id", "left").select(
        "customer_id", "customer_name", "customer_type", "invoices", "gross_sales", "exempt_sales",
        "unsupported_exempt_sales", "shortfall", F.coalesce(F.col("_certs"), F.lit(0)).cast("bigint").alias("certificates"),
    ).orderBy("customer_id")


def _located_lines(t: AuditTables) -> DataFrame:
    inv = t.invoices.select("transaction_id", "customer_id", "jurisdiction_id", "txn_date", "exemption_applied")
    lines = t.invoice_lines.select("transaction_id", "quantity", "unit_price", "tax_collected")
    return (
        lines.join(inv, "transaction_id")
        .join(t.jurisdictions.select("jurisdiction_id", "state_code"), "jurisdiction_id")
        .withColumn("line_amount", amount(F.col("quantity"), F.col("unit_price")))
    )


def state_locality_rollup(t: AuditTables) -> DataFrame:
    """Sales and tax per jurisdiction, with state subtotals and a grand total.

    An invoice has one jurisdiction, so distinct invoice counts add up across
    levels; the state and total levels roll up the small per-jurisdiction table
    from its exact sums.
    """
    per_jur = _located_lines(t).groupBy("state_code", "jurisdiction_id").agg(
        F.countDistinct("transaction_id").alias("_inv"),
        F.sum("line_amount").alias("_gross"),
        F.coalesce(F.sum("tax_collected"), F.lit(0)).alias("_tax"),
    )

    def level(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("level"), "state_code", F.col("jurisdiction_id").cast("bigint"),
            F.col("_inv").cast("bigint").alias("invoices"), money(F.col("_gross")).alias("gross_sales"),
            money(F.col("_tax")).alias("tax_collected"),
        )

    per_state = per_jur.groupBy("state_code").agg(
        F.sum("_inv").alias("_inv"), F.sum("_gross").alias("_gross"), F.sum("_tax").alias("_tax")
    ).withColumn("jurisdiction_id", F.lit(None).cast("bigint"))
    total = per_jur.agg(
        F.coalesce(F.sum("_inv"), F.lit(0)).alias("_inv"), F.coalesce(F.sum("_gross"), F.lit(0)).alias("_gross"),
        F.coalesce(F.sum("_tax"), F.lit(0)).alias("_tax"),
    ).withColumn("state_code", F.lit(None).cast("string")).withColumn("jurisdiction_id", F.lit(None).cast("bigint"))
    rows = level(per_jur, "JURISDICTION").unionByName(level(per_state, "STATE")).unionByName(level(total, "TOTAL"))
    return rows.orderBy("level", F.col("state_code").asc_nulls_first(), F.col("jurisdiction_id").asc_nulls_first())


def yoy_state_growth(t: AuditTables) -> DataFrame:
    """Per state and calendar year: sales, the previous calendar year's sales and the growth percentage."""
    yearly = _located_lines(t).groupBy("state_code", F.year("txn_date").alias("year")).agg(
        F.sum("line_amount").alias("_sales")
    )
    prior = yearly.select("state_code", (F.col("year") + 1).alias("year"), F.col("_sales").alias("_prior"))
    rows = yearly.join(prior, ["state_code", "year"], "left")
    growth = F.when(F.col("_prior") != 0, percent(F.col("_sales") - F.col("_prior"), F.col("_prior"), 1, 10))
    return rows.select(
        "state_code", F.col("year").cast("int"), money(F.col("_sales")).alias("sales"),
        money(F.col("_prior")).alias("prior_year_sales"), growth.alias("growth_pct"),
    ).orderBy("state_code", "year")


def out_of_state_shipments(t: AuditTables) -> DataFrame:
    """Sales shipped to a state other than the customer's home state, per home and ship-to state."""
    rows = _located_lines(t).withColumnRenamed("state_code", "ship_to_state").join(
        t.customers.select("customer_id", F.col("state_code").alias("home_state")), "customer_id"
    ).where(F.col("home_state") != F.col("ship_to_state"))
    agg = rows.groupBy("home_state", "ship_to_state").agg(
        F.countDistinct("transaction_id").alias("invoices"),
        money(F.sum("line_amount")).alias("gross_sales"),
        money(F.sum(F.when(F.col("exemption_applied") == 1, F.col("line_amount")).otherwise(0))).alias("exempt_sales"),
        money(F.coalesce(F.sum("tax_collected"), F.lit(0))).alias("tax_collected"),
    )
    return agg.orderBy(F.col("gross_sales").desc(), "home_state", "ship_to_state")
