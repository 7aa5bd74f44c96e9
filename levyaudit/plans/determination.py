"""Determination reports: was the right tax charged on each line?

Each function takes transaction detail rows (``levyaudit.plans.detail``) or the
audit tables and returns a lazy, ordered DataFrame. Money is summed exactly and
rounded once, half away from zero; ties in the stated order are broken by
stable keys so every run returns the same row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyaudit.functions.money import money, percent, ratio, zero_money
from levyaudit.functions.tax import due_tax, floored_shortfall, statutory_tax, taxable_not_exempt
from levyaudit.operators.intervals import in_window
from levyaudit.plans.detail import sale_lines, supporting_certificate_join
from levyaudit.sources.tables import AuditTables

UNDER = "UNDER-COLLECTED (liability)"
OVER = "OVER-COLLECTED (refund risk)"


def state_sales_summary(detail: DataFrame) -> DataFrame:
    """Per state: distinct invoices, gross sales, sales in taxable categories, tax collected.

    ``taxable_base`` includes exempt sales of taxable categories; lines with no
    rate count in gross sales only.
    """
    agg = detail.groupBy("state_code").agg(
        F.countDistinct("transaction_id").alias("num_invoices"),
        money(F.sum("line_amount")).alias("gross_sales"),
        money(F.sum(F.when(F.col("is_taxable") == 1, F.col("line_amount")).otherwise(0))).alias("taxable_base"),
        money(F.coalesce(F.sum("tax_collected"), F.lit(0))).alias("tax_collected"),
    )
    return agg.orderBy(F.col("gross_sales").desc(), "state_code")


def line_tax_variance(detail: DataFrame) -> DataFrame:
    """Every detail row with expected tax and the rounded difference from tax collected.

    The difference of the unrounded due and the collected tax is rounded, not
    the parts, so due 0.125 against 0.13 collected shows -0.01.
    """
    due = due_tax()
    gap = due - F.col("tax_collected")
    return (
        detail.select(
            "invoice_no", "state_code", "sku", "tax_category", "line_amount", "exemption_applied",
            money(due).alias("expected_tax"), "tax_collected", money(gap).alias("variance"),
            F.abs(gap).alias("_gap"), "line_id", "rate_id",
        )
        .orderBy(F.col("_gap").desc_nulls_last(), "line_id", F.col("rate_id").asc_nulls_first())
        .drop("_gap", "line_id", "rate_id")
    )


def collection_findings(detail: DataFrame) -> DataFrame:
    """Rows whose collected tax differs from the rounded expected tax, labelled by direction.

    Expected tax is rounded first. A non-exempt line with no rate has no
    expected tax and never appears; an exempt line with tax collected does.
    """
    return (
        finding_rows(detail)
        .orderBy(F.col("variance").desc(), "line_id", F.col("rate_id").asc_nulls_first())
        .select("invoice_no", "state_code", "sku", "line_amount", "expected_tax", "tax_collected",
                "variance", "finding")
    )


def finding_rows(detail: DataFrame) -> DataFrame:
    """Unordered collection findings, keeping the detail row keys and owners."""
    expected = money(due_tax())
    rows = detail.withColumn("expected_tax", expected).withColumn(
        "variance", (F.col("expected_tax") - F.col("tax_collected")).cast("decimal(18,2)")
    )
    rows = rows.where(F.col("variance").isNotNull() & (F.col("variance") != 0))
    return rows.withColumn("finding", F.when(F.col("variance") > 0, F.lit(UNDER)).otherwise(F.lit(OVER)))


def effective_rate_check(detail: DataFrame) -> DataFrame:
    """Per state: effective rate collected on taxable non-exempt sales against the statutory rate.

    The numerator of ``effective_rate`` is all tax collected in the state,
    including on lines outside the base; both rates are NULL on a zero base.
    """
    base = taxable_not_exempt()
    agg = detail.groupBy("state_code").agg(
        F.sum(F.when(base, F.col("line_amount")).otherwise(0)).alias("_base"),
        F.sum("tax_collected").alias("_collected"),
        F.sum(F.when(base, statutory_tax()).otherwise(0)).alias("_statutory"),
    )
    return agg.select(
        "state_code",
        money(F.col("_base")).alias("taxable_sales"),
        money(F.col("_collected")).alias("tax_collected"),
        ratio(F.col("_collected"), F.col("_base"), 4).alias("effective_rate"),
        ratio(F.col("_statutory"), F.col("_base"), 4).alias("expected_rate"),
    ).orderBy("state_code")


DEFAULT_MATRIX_STATES = ("CA", "TX", "NY", "FL", "WA")


def taxability_matrix(t: AuditTables, states: Sequence[str] = DEFAULT_MATRIX_STATES) -> DataFrame:
    """Category × state grid of open-ended rate versions: ``Taxable``, ``Exempt`` or NULL.

    "Current" means ``effective_to IS NULL``, even for a version starting in
    the future. ``Taxable`` wins when any jurisdiction of the state taxes the
    category.
    """
    rates = t.tax_rates.where(F.col("effective_to").isNull()).join(
        t.jurisdictions.select("jurisdiction_id", "state_code"), "jurisdiction_id"
    )
    grid = (
        rates.groupBy("tax_category")
        .pivot("state_code", list(states))
        .agg(F.max(F.when(F.col("is_taxable") == 1, 1).otherwise(0)))
    )
    return grid.select("tax_category", *[_taxability_label(s) for s in states]).orderBy(F.col("tax_category").asc_nulls_first())


def _taxability_label(state: str):
    c = F.col(f"`{state}`")
    return F.when(c == 1, F.lit("Taxable")).when(c == 0, F.lit("Exempt")).alias(state)


def rate_change_impact(detail: DataFrame, state: str = "CA", category: str = "TPP") -> DataFrame:
    """Non-exempt lines of one state and category with the rate in effect and the signed shortfall.

    Correct lines are kept and ``is_taxable`` is not tested.
    """
    rows = detail.where(
        (F.col("state_code") == state) & (F.col("tax_category") == category) & (F.col("exemption_applied") == 0)
    )
    tax = statutory_tax()
    return (
        rows.select(
            "invoice_no", "state_code", "txn_date", "tax_category", "line_amount",
            F.col("combined_rate").alias("rate_in_effect"), money(tax).alias("expected_tax"),
            "tax_collected", money(tax - F.col("tax_collected")).alias("shortfall"),
            "line_id", "rate_id",
        )
        .orderBy("txn_date", "line_id", F.col("rate_id").asc_nulls_first())
        .drop("line_id", "rate_id")
    )


def category_contribution(detail: DataFrame) -> DataFrame:
    """Sales, share of all sales and tax collected per product category as written."""
    agg = detail.groupBy("tax_category").agg(
        F.sum("line_amount").alias("_sales"), F.sum("tax_collected").alias("_tax")
    )
    # One row per category: the global window runs over a handful of rows.
    total = F.sum("_sales").over(Window.partitionBy())
    return agg.select(
        "tax_category",
        money(F.col("_sales")).alias("sales"),
        percent(F.col("_sales"), total).alias("pct_of_sales"),
        money(F.col("_tax")).alias("tax_collected"),
    ).orderBy(F.col("sales").desc(), F.col("tax_category").asc_nulls_first())


def missing_rate_audit(detail: DataFrame) -> DataFrame:
    """Detail rows with no rate version in force, exempt or not."""
    return (
        detail.where(F.col("combined_rate").isNull())
        .select("invoice_no", "state_code", "sku", "tax_category", "txn_date", "line_id")
        .orderBy("state_code", "txn_date", "line_id")
        .drop("line_id")
    )


def exemption_utilization(detail: DataFrame) -> DataFrame:
    """Per customer type as written: total sales, sales flagged exempt and the exempt share."""
    agg = detail.groupBy("customer_type").agg(
        F.sum("line_amount").alias("_total"),
        F.sum(F.when(F.col("exemption_applied") == 1, F.col("line_amount")).otherwise(0)).alias("_exempt"),
    )
    return agg.select(
        "customer_type",
        money(F.col("_total")).alias("total_sales"),
        money(F.col("_exempt")).alias("exempt_sales"),
        percent(F.col("_exempt"), F.col("_total")).alias("pct_exempt"),
    ).orderBy(F.col("pct_exempt").desc_nulls_last(), F.col("customer_type").asc_nulls_first())


def stale_rate_charges(detail: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Taxable non-exempt lines charged at the superseded rate instead of the one in force.

    The prior version of a matched rate is the same jurisdiction and category's
    version with the greatest earlier ``effective_from``. A line is listed when
    its collected tax equals the amount at the prior rate, rounded, and differs
    from the amount at the rate in force.
    """
    # Versions starting strictly earlier, by day number; the latest of them
    # (highest rate_id among equal starts) is the prior version. Rate versions
    # are few per jurisdiction and category, so the window is small.
    earlier = (
        Window.partitionBy("jurisdiction_id", "tax_category")
        .orderBy(F.unix_date("effective_from"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior = (
        tax_rates.select(
            "rate_id",
            F.max_by("combined_rate", F.struct("effective_from", "rate_id")).over(earlier).alias("prior_rate"),
            F.count(F.lit(1)).over(earlier).alias("_earlier"),
        )
        .where(F.col("_earlier") > 0)
        .select("rate_id", "prior_rate")
    )
    rows = detail.where(taxable_not_exempt() & F.col("rate_id").isNotNull()).join(prior, "rate_id")
    expected = money(statutory_tax())
    at_prior = money(statutory_tax(rate="prior_rate"))
    rows = rows.withColumn("expected_tax", expected).withColumn("_at_prior", at_prior)
    rows = rows.where((F.col("tax_collected") == F.col("_at_prior")) & (F.col("tax_collected") != F.col("expected_tax")))
    return rows.select(
        "line_id", "rate_id", "invoice_no", "state_code", "txn_date", "tax_category", "line_amount",
        F.col("combined_rate").alias("rate_in_effect"), "prior_rate", "expected_tax", "tax_collected",
        (F.col("expected_tax") - F.col("tax_collected")).cast("decimal(18,2)").alias("shortfall"),
    ).orderBy("state_code", "txn_date", "line_id", "rate_id")


def over_collection_refunds(detail: DataFrame) -> DataFrame:
    """Per customer and jurisdiction: tax collected above the rounded expected tax."""
    over = finding_rows(detail).where(F.col("finding") == OVER)
    agg = over.groupBy("customer_id", "jurisdiction_id").agg(
        F.first("customer_name").alias("customer_name"),
        F.first("state_code").alias("state_code"),
        F.count(F.lit(1)).alias("lines"),
        (-F.sum("variance")).cast("decimal(18,2)").alias("over_collected"),
    )
    return agg.select(
        "customer_id", "customer_name", "jurisdiction_id", "state_code", "lines", "over_collected"
    ).orderBy(F.col("over_collected").desc(), "customer_id", "jurisdiction_id")


def top_products_by_shortfall(detail: DataFrame, k: int = 10) -> DataFrame:
    """Per state, the ``k`` products with the largest floored under-collection.

    Totals of 0 are dropped; ties go to the lower product id. The top-k is the
    point of the report, so the per-state limit is intended.
    """
    rows = detail.where(taxable_not_exempt()).withColumn("_short", floored_shortfall())
    agg = rows.groupBy("state_code", "product_id").agg(
        F.sum("_short").alias("_total"),
        F.count(F.when(F.col("_short") > 0, 1)).alias("lines"),
        F.first("sku").alias("sku"),
    ).where(F.col("_total") > 0)
    w = Window.partitionBy("state_code").orderBy(F.col("_total").desc(), "product_id")
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "state_code", F.col("rank").cast("int").alias("rank"), "product_id", "sku", "lines",
        money(F.col("_total")).alias("shortfall"),
    ).orderBy("state_code", "rank")


def rate_change_exposure(detail: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Per state, category and month: tax charged at superseded rates against the tax due.

    Adds up :func:`stale_rate_charges`. The shortfall is signed: lines charged too
    much offset lines charged too little, and a month that nets to 0 stays.
    """
    rows = stale_rate_charges(detail, tax_rates)
    return rows.groupBy("state_code", "tax_category", F.date_format("txn_date", "yyyy-MM").alias("period")).agg(
        F.count(F.lit(1)).alias("lines"),
        money(F.sum("line_amount")).alias("sales"),
        money(F.sum("tax_collected")).alias("tax_charged"),
        money(F.sum("expected_tax")).alias("tax_due"),
        money(F.sum("shortfall")).alias("shortfall"),
    ).orderBy("state_code", "tax_category", "period")


def determine_invoice_tax(t: AuditTables) -> DataFrame:
    """Tax due on every invoice line from certificates and rates alone, as at the sale.

    The first that holds decides: ``EXEMPT`` if a certificate covers the invoice,
    whatever the seller flagged; ``NO RATE``; ``RATE CONFLICT`` if rate versions
    in force disagree; ``NOT TAXABLE``; else ``TAXABLE``. Each line is looked up
    once against all versions of its jurisdiction and category, so overlapping
    versions never repeat it.
    """
    supported = supporting_certificate_join(
        t.invoices.select("transaction_id", "customer_id", "jurisdiction_id", "txn_date"), t.exemption_certificates, "left_semi"
    ).select("transaction_id", F.lit(True).alias("supported"))
    lines = sale_lines(t, t.invoices.join(supported, "transaction_id", "left"), extra=("supported",))
    version = F.struct("effective_from", "effective_to", F.struct("is_taxable", "combined_rate").alias("rate"))
    versions = t.tax_rates.groupBy("jurisdiction_id", "tax_category").agg(F.collect_list(version).alias("versions"))
    in_force = F.filter("versions", lambda v: in_window(F.col("txn_date"), v["effective_from"], v["effective_to"]))
    rates = F.array_distinct(F.transform(in_force, lambda v: v["rate"]))
    rows = lines.join(versions, ["jurisdiction_id", "tax_category"], "left").withColumn(
        "_rates", F.coalesce(rates, F.array().cast("array<struct<is_taxable:int,combined_rate:decimal(9,6)>>"))
    )
    rate = F.get("_rates", F.lit(0))
    determination = (
        F.when(F.col("supported"), "EXEMPT").when(F.size("_rates") == 0, "NO RATE").when(F.size("_rates") > 1, "RATE CONFLICT")
        .when(rate["is_taxable"] == 0, "NOT TAXABLE").otherwise("TAXABLE")
    )
    rows = rows.withColumn("determination", determination)
    rows = rows.withColumn("combined_rate", F.when(F.col("determination") == "TAXABLE", rate["combined_rate"]))
    due = F.when(F.col("determination").isin("EXEMPT", "NOT TAXABLE"), zero_money()).otherwise(money(statutory_tax()))
    return rows.select(
        "line_id", "transaction_id", "line_amount", "determination", "combined_rate", due.alias("tax_due"), "tax_collected"
    ).orderBy("line_id")
