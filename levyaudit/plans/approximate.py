"""Approximate and sampled reports, for quick looks at very large ledgers.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for quantiles)
merge across partitions, so a heavy group never concentrates in one task.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyaudit.functions.money import EXACT_TAX, amount, money
from levyaudit.functions.tax import floored_shortfall, statutory_tax, taxable_not_exempt
from levyaudit.operators.intervals import interval_join
from levyaudit.plans.detail import sale_lines
from levyaudit.sources.tables import AuditTables


def approx_distinct_customers_by_state(t: AuditTables, rsd: float = 0.01) -> DataFrame:
    """Per ship-to state and month: exact invoices and an approximate count of distinct buying customers."""
    rows = t.invoices.join(t.jurisdictions.select("jurisdiction_id", "state_code"), "jurisdiction_id").withColumn(
        "period", F.date_format("txn_date", "yyyy-MM")
    )
    return rows.groupBy("state_code", "period").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
    ).orderBy("state_code", "period")


def line_amount_quantiles_by_category(t: AuditTables, accuracy: int = 10000) -> DataFrame:
    """Per product category: exact line count and approximate 50th, 90th and 99th percentile amounts.

    ``percentile_approx`` returns values that occur in the data, with rank
    error about ``1 / accuracy`` of the group size.
    """
    lines = t.invoice_lines.join(t.products.select("product_id", "tax_category"), "product_id").withColumn(
        "line_amount", amount(F.col("quantity"), F.col("unit_price"))
    )
    agg = lines.groupBy("tax_category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("line_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "tax_category", "lines", *[F.col("_q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    ).orderBy(F.col("tax_category").asc_nulls_first())


def _sampled_shortfalls(detail: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Draw taxable non-exempt lines and add up their shortfalls per state and size of the tax at stake.

    Lines with more tax at stake are drawn more often, as in monetary unit
    sampling: a line's chance is in proportion to its statutory tax, rounded up
    to a power of two, and 1 at most. It is set per state so that ``fraction``
    of the lines are drawn on average. The draw follows from a hash of the row's
    key and the seed, so the same seed draws the same rows however the data is
    partitioned.
    """
    stake = F.greatest(F.abs(statutory_tax()).cast("double"), F.lit(0.01))
    population = detail.where(taxable_not_exempt()).select(
        "state_code", "line_id", "rate_id", floored_shortfall().alias("_short"), F.ceil(F.log2(stake)).cast("int").alias("_size")
    )
    # one row per state and power of two: a few dozen for each state
    sizes = population.groupBy("state_code", "_size").agg(F.count(F.lit(1)).alias("_n")).withColumn("_weight", F.pow(F.lit(2.0), "_size"))
    state = Window.partitionBy("state_code")
    largest = state.orderBy(F.desc("_size")).rowsBetween(Window.unboundedPreceding, 0)
    drawn = F.lit(float(fraction)) * F.sum("_n").over(state)
    rest = F.sum(F.col("_n") * F.col("_weight")).over(state) - F.sum(F.col("_n") * F.col("_weight")).over(largest)
    # a size is drawn whole if that, with all above it, leaves smaller ones no more than their share
    sizes = sizes.withColumn("_whole", F.sum("_n").over(largest) + rest / F.col("_weight") <= drawn)
    left = drawn - F.sum(F.when(F.col("_whole"), F.col("_n")).otherwise(0)).over(state)
    share = F.sum(F.when(F.col("_whole"), 0.0).otherwise(F.col("_n") * F.col("_weight"))).over(state)
    chances = sizes.select(
        F.col("state_code").alias("_state"), F.col("_size").alias("_of"),
        F.when(F.col("_whole"), 1.0).otherwise(F.least(F.lit(1.0), left * F.col("_weight") / share)).alias("_chance"),
    )
    draw = F.pmod(F.xxhash64("line_id", "rate_id", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    rows = population.join(chances, F.col("state_code").eqNullSafe(F.col("_state")) & (F.col("_size") == F.col("_of")))
    sampled = F.when(draw < F.col("_chance"), F.col("_short"))
    inexact = sampled.cast("double")
    return rows.groupBy("state_code", "_size", "_chance").agg(
        F.count(F.lit(1)).alias("_n"), F.count(sampled).alias("_drawn"), F.coalesce(F.sum(sampled), F.lit(0)).alias("_sampled"),
        F.coalesce(F.sum(inexact**2), F.lit(0.0)).alias("_squares"), F.coalesce(F.sum(inexact**4), F.lit(0.0)).alias("_fourths"),
    )


def _estimates() -> list[Column]:
    return [
        F.sum("_n").alias("population_lines"), F.sum("_drawn").alias("sampled_lines"),
        money(F.sum((F.col("_sampled") / F.col("_chance")).cast(EXACT_TAX))).alias("estimated_shortfall"),
    ]


def sampled_shortfall_projection(detail: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Per state: under-collection projected from a random sample of taxable non-exempt lines.

    Each drawn shortfall counts divided by its line's chance of being drawn,
    which keeps the estimate unbiased.
    """
    return _sampled_shortfalls(detail, fraction, seed).groupBy("state_code").agg(*_estimates()).orderBy("state_code")


def shortfall_confidence(detail: DataFrame, fraction: float = 0.05, confidence: float = 0.95, seed: int = 42) -> DataFrame:
    """The estimates of :func:`sampled_shortfall_projection` with a confidence interval for each state's total.

    Lines are drawn independently, so the sample itself shows the estimate's
    variance. A few large shortfalls may carry most of it; the fewer they are,
    the wider the interval, by Student's distribution with as many degrees of
    freedom as the terms of the variance are worth. No total can be below what
    the drawn lines are short.
    """
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    missed = (1 - F.col("_chance")) / F.col("_chance") ** 2
    rows = _sampled_shortfalls(detail, fraction, seed).groupBy("state_code").agg(
        *_estimates(), F.sum("_sampled").alias("_seen"), F.sum(missed * F.col("_squares")).alias("_variance"),
        F.sum(missed**2 * F.col("_fourths")).alias("_spread"),
    )
    freedom = F.greatest(F.lit(2.0), F.coalesce(F.try_divide(2 * F.col("_variance") ** 2, F.col("_spread")), F.lit(1e9)))
    # Student's quantile from the normal one, by the first terms of its expansion
    quantile = z + (z**3 + z) / (4 * freedom) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * freedom**2)
    reach = (quantile * F.sqrt("_variance")).cast(EXACT_TAX)
    return rows.select(
        "state_code", "population_lines", "sampled_lines", "estimated_shortfall",
        F.least("estimated_shortfall", money(F.greatest("_seen", F.col("estimated_shortfall") - reach))).alias("lower"),
        money(F.col("estimated_shortfall") + reach).alias("upper"),
    ).orderBy("state_code")


def audit_sample_selection(t: AuditTables, sample_size: int = 100, replacements: int = 20, seed: int = 42) -> DataFrame:
    """Taxable non-exempt lines drawn for manual review: ``sample_size`` per state, then replacements in order.

    Lines are ranked by a hash of their id and the seed, so every line has the same
    chance of any position, and a larger sample begins with the smaller one.
    Each task keeps its own first lines of a state before any are exchanged.
    """
    rates = t.tax_rates.where("is_taxable = 1").select(
        F.col("jurisdiction_id").alias("_jurisdiction"), F.col("tax_category").alias("_category"), "effective_from", "effective_to"
    )
    # a semi-join lists a line once, however many rate versions are in force
    population = interval_join(
        sale_lines(t).where("exemption_applied = 0"), rates, keys=[("jurisdiction_id", "_jurisdiction"), ("tax_category", "_category")],
        point="txn_date", start="effective_from", end="effective_to", how="left_semi",
    )
    drawn = Window.partitionBy("state_code").orderBy(F.xxhash64("line_id", F.lit(seed)), "line_id")
    ranked = population.withColumn("position", F.row_number().over(drawn)).where(F.col("position") <= sample_size + replacements)
    role = F.when(F.col("position") <= sample_size, "SAMPLE").otherwise("REPLACEMENT")
    return ranked.select(
        "state_code", "position", role.alias("role"), "line_id", "transaction_id", "invoice_no", "line_amount", "tax_collected"
    ).orderBy("state_code", "position")


def heavy_hitter_products(t: AuditTables, k: int = 20) -> DataFrame:
    """The ``k`` products on the most distinct invoice lines, orphans included.

    Counts are exact: a grouped count combines map-side, so even a product on
    a third of all lines is counted without a hot task, and exact counts meet
    any error allowance. ``orderBy().limit(k)`` plans as a per-partition top-k.
    """
    counts = t.invoice_lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.col("lines").desc(), "product_id").limit(k)
    # k rows at most: the ranking window runs over the top-k only.
    w = Window.orderBy(F.col("lines").desc(), "product_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "lines").orderBy("rank")
