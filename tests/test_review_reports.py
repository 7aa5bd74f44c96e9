"""Review samples, confidence intervals, exposure drivers and crossing forecasts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from levyaudit import queries as q
from levyaudit.functions.tax import floored_shortfall, taxable_not_exempt
from levyaudit.plans.approximate import audit_sample_selection, sampled_shortfall_projection, shortfall_confidence
from levyaudit.plans.drivers import ATTRIBUTES, exposure_drivers
from levyaudit.sources.tables import load_conformed


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def test_audit_sample_is_a_growing_choice_from_the_population(spark, odd):
    t = load_conformed(spark, odd)
    rows = q.transaction_detail(spark, odd).where("exemption_applied = 0 and is_taxable = 1").collect()
    population = defaultdict(dict)
    for r in rows:
        population[r.state_code][r.line_id] = (r.transaction_id, r.invoice_no, r.line_amount, r.tax_collected)
    small, large, other = (audit_sample_selection(t, *p).collect() for p in ((10, 5), (30, 10), (30, 10, 7)))
    assert small != large[: len(small)] and {r.line_id for r in large} != {r.line_id for r in other}
    for sample, size in ((small, 15), (large, 40), (other, 40)):
        by_state = defaultdict(list)
        for r in sample:
            by_state[r.state_code].append(r)
            assert tuple(r)[4:] == population[r.state_code][r.line_id]
        assert {s: len(x) for s, x in by_state.items()} == {s: min(size, len(x)) for s, x in population.items()}
        assert all([r.position for r in x] == list(range(1, len(x) + 1)) and len({r.line_id for r in x}) == len(x) for x in by_state.values())
    places = {(r.state_code, r.position): r.line_id for r in large}
    assert all(places[r.state_code, r.position] == r.line_id and r.role == ("SAMPLE" if r.position <= 10 else "REPLACEMENT") for r in small)


def test_confidence_interval_holds_the_total(spark):
    ids = spark.range(40000)
    gap = F.when(F.col("id") % 7 == 0, F.pmod(F.xxhash64("id"), F.lit(900)) / 100).otherwise(0)
    detail = ids.select(
        F.when(F.col("id") % 4 == 0, "AA").otherwise("BB").alias("state_code"), F.col("id").alias("line_id"), F.lit(1).alias("rate_id"),
        F.lit(0).alias("exemption_applied"), F.lit(1).alias("is_taxable"), (100 + F.col("id") % 50).cast("decimal(18,2)").alias("line_amount"),
        F.lit(0.1).cast("decimal(9,6)").alias("combined_rate"), ((100 + F.col("id") % 50) / 10 - gap).cast("decimal(18,2)").alias("tax_collected"),
    ).cache()
    exact = dict(detail.where(taxable_not_exempt()).groupBy("state_code").agg(F.sum(floored_shortfall())).collect())
    held = []
    for seed in range(10):
        rows = shortfall_confidence(detail, seed=seed).collect()
        held += [r.lower <= exact[r.state_code] <= r.upper for r in rows]
        assert all(r.lower <= r.estimated_shortfall <= r.upper for r in rows)
    assert sum(held) >= 16  # 19 of 20 expected
    shared = ["state_code", "population_lines", "sampled_lines", "estimated_shortfall"]
    assert shortfall_confidence(detail).select(shared).collect() == sampled_shortfall_projection(detail).collect()
    for narrow, wide in zip(shortfall_confidence(detail, confidence=0.5).collect(), shortfall_confidence(detail, confidence=0.99).collect()):
        assert wide.lower < narrow.lower and narrow.upper < wide.upper
    assert [(r.lower, r.upper) for r in shortfall_confidence(detail, fraction=1.0).collect()] == [(round(exact[s], 2),) * 2 for s in sorted(exact)]


def plain_drivers(ledger, detail, min_share):
    exposure, sales = defaultdict(Fraction), defaultdict(Fraction)
    for rows, sums in ((ledger, exposure), (detail, sales)):
        for values, amount in rows:
            for n in range(4):
                for chosen in combinations(range(6), n):
                    sums[tuple(values[i] if i in chosen else None for i in range(6)), n] += Fraction(amount)
    everything = (None,) * 6, 0
    found = []
    for (values, n), amount in sorted(exposure.items(), key=lambda x: x[0][1]):
        share, of_sales = amount / exposure[everything], sales[values, n] / sales[everything]
        inside = any(all(a in (None, b) for a, b in zip(d, values)) for d, _ in found)
        if n and share >= Fraction(min_share) and share >= 2 * of_sales and not inside:
            found.append((values, amount))
    return {(values, amount) for values, amount in found}


@pytest.mark.parametrize("min_share", ["0.05", "0.012"])
def test_drivers_equal_a_search_over_all_combinations(spark, odd, min_share):
    detail = q._flagged(spark, odd)[1].withColumn("month", F.date_format("txn_date", "yyyy-MM")).cache()
    sold = [(tuple(r)[:6], r.line_amount) for r in detail.select(*ATTRIBUTES, "line_amount").collect()]
    items = q.exposure_ledger(spark, odd).where("exposure_type <> 'Tax collected but not yet remitted' and amount > 0")
    lines = detail.select("line_id", "rate_id", *[c for c in ATTRIBUTES if c not in ("state_code", "customer_id")])
    found = [(tuple(r)[:6], r.amount) for r in items.join(lines, ["line_id", "rate_id"]).select(*ATTRIBUTES, "amount").collect()]
    got = exposure_drivers(detail, min_share).collect()
    assert {(tuple(r)[:6], Fraction(r.exposure)) for r in got} == plain_drivers(found, sold, min_share) and got
    assert [r.exposure for r in got] == sorted((r.exposure for r in got), reverse=True)


def test_no_drivers_without_exposure(spark, odd):
    detail = q._flagged(spark, odd)[1]
    assert exposure_drivers(detail.where("false")).collect() == exposure_drivers(detail.where("is_taxable = 0")).collect() == []
