"""Where tax exposure concentrates: the smallest combinations of attributes that explain it."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyaudit.functions.money import EXACT_TAX
from levyaudit.functions.tax import floored_shortfall
from levyaudit.plans.reporting import unsupported_tax

ATTRIBUTES = ("state_code", "tax_category", "customer_type", "product_id", "customer_id", "month")


def exposure_drivers(detail_flagged: DataFrame, min_share: str | Decimal = "0.05", lift: int = 2, most: int = 3) -> DataFrame:
    """Combinations of up to ``most`` attribute values that hold at least ``min_share`` of all exposure.

    A combination counts if its share of exposure is at least ``lift`` times its
    share of sales, and if no part of it does already. Exposure is under-collected
    tax and tax on unsupported exempt sales, never below 0 on a line.

    No combination has more exposure than any of its values alone. So a first
    pass finds the values that hold ``min_share`` by themselves, at most
    ``1 / min_share`` for each attribute, and a second one adds up combinations of
    those only. That bounds what reaches the driver, where shares are compared
    as exact fractions.
    """
    share = Fraction(str(min_share))
    if share <= 0:
        raise ValueError("min_share must be above 0")
    exposure = F.greatest(floored_shortfall() + unsupported_tax(), F.lit(0)).cast(EXACT_TAX)
    # written once, as the joins behind the detail cost more than both passes
    rows = detail_flagged.withColumn("month", F.date_format("txn_date", "yyyy-MM")).select(
        *ATTRIBUTES, exposure.alias("exposure"), F.col("line_amount").alias("sales")
    ).checkpoint()
    spark, schema = rows.sparkSession, rows.schema
    result = ", ".join(f"{c} {schema[c].dataType.simpleString()}" for c in ATTRIBUTES) + ", exposure decimal(28,8), exposure_share double, sales_share double"
    totals = rows.agg(F.sum("exposure"), F.sum("sales")).first()
    if not totals[0] or not totals[1]:
        return spark.createDataFrame([], result)
    all_exposure, all_sales = map(Fraction, totals)
    enough = Decimal(-(-(share * all_exposure * 10**8) // 1)).scaleb(-8)  # exposure has 8 decimal places

    each = F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value")) for c in ATTRIBUTES))
    single = rows.where("exposure > 0").select(F.explode(each).alias("one"), "exposure").groupBy("one").agg(F.sum("exposure").alias("exposure"))
    large = [r["one"] for r in single.where((F.col("exposure") >= enough) & F.col("one.value").isNotNull()).collect()]
    kept = {c: [r["value"] for r in large if r["attribute"] == c] for c in ATTRIBUTES}

    # other values become NULL, which leaves few different rows
    reduced = rows.select(*(F.when(F.col(c).cast("string").isin(kept[c]), F.col(c)).alias(c) for c in ATTRIBUTES), "exposure", "sales")
    reduced = reduced.groupBy(*ATTRIBUTES).agg(F.sum("exposure").alias("exposure"), F.sum("sales").alias("sales"))
    chosen = [c for n in range(1, most + 1) for c in combinations([a for a in ATTRIBUTES if kept[a]], n)]
    if not chosen:
        return spark.createDataFrame([], result)

    def fixed(names: tuple[str, ...]) -> F.Column:
        values = F.struct(*(F.col(c) if c in names else F.lit(None).cast(schema[c].dataType).alias(c) for c in ATTRIBUTES))
        return F.when(F.forall(F.array(*(F.col(c).isNull() for c in names)), lambda is_null: ~is_null), values)

    sums = reduced.select(F.explode(F.array(*map(fixed, chosen))).alias("values"), "exposure", "sales").where("values is not null").groupBy("values").agg(
        F.sum("exposure").alias("exposure"), F.sum("sales").alias("sales")
    ).where(F.col("exposure") >= enough)
    candidates = [({c: v for c, v in r["values"].asDict().items() if v is not None}, r["exposure"], r["sales"]) for r in sums.collect()]

    drivers: list[tuple[dict, Decimal, float, float]] = []
    for values, amount, sales in sorted(candidates, key=lambda c: len(c[0])):
        of_exposure, of_sales = Fraction(amount) / all_exposure, Fraction(sales) / all_sales
        if of_exposure >= lift * of_sales and not any(d.items() <= values.items() for d, *_ in drivers):
            drivers.append((values, amount, float(of_exposure), float(of_sales)))
    out = [(*(values.get(c) for c in ATTRIBUTES), *rest) for values, *rest in drivers]
    return spark.createDataFrame(out, result).orderBy(F.desc("exposure"), *ATTRIBUTES)
