"""Approximate, sampled, learned and graph queries against exact or brute-force answers."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from levyaudit import queries as q
from levyaudit.functions.tax import floored_shortfall, taxable_not_exempt
from levyaudit.sources.tables import load_conformed


@pytest.fixture(scope="module")
def sf(data_dir):
    return str(data_dir / "sf0.01")


def test_approx_distinct_customers_within_allowance(spark, sf):
    t = load_conformed(spark, sf)
    exact = (
        t.invoices.join(t.jurisdictions.select("jurisdiction_id", "state_code"), "jurisdiction_id")
        .groupBy("state_code", F.date_format("txn_date", "yyyy-MM").alias("period"))
        .agg(F.countDistinct("customer_id").alias("exact"))
    )
    got = q.approx_distinct_customers_by_state(spark, sf).join(exact, ["state_code", "period"], "full").toPandas()
    assert got["customers"].notna().all() and got["exact"].notna().all()
    err = (got["customers"] - got["exact"]).abs()
    ok = (err <= 0.05 * got["exact"]) | ((got["exact"] < 40) & (err <= 2))
    assert ok.all()


def test_quantiles_are_actual_amounts_within_rank_error(spark, sf):
    t = load_conformed(spark, sf)
    lines = (
        t.invoice_lines.join(t.products.select("product_id", "tax_category"), "product_id")
        .select("tax_category", (F.col("quantity") * F.col("unit_price")).cast("decimal(18,2)").alias("a"))
        .toPandas()
    )
    got = q.line_amount_quantiles_by_category(spark, sf).toPandas()
    for _, row in got.iterrows():
        cat = row["tax_category"]
        values = sorted(lines[lines["tax_category"].isna()]["a"] if cat is None else lines[lines["tax_category"] == cat]["a"])
        n = len(values)
        assert row["lines"] == n
        for qv, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{col} of {cat} is not a line amount"
            lo, hi = (qv - 0.01) * n, (qv + 0.01) * n
            assert any(lo - 1 <= r <= hi + 1 for r in ranks)


def _synthetic_detail(spark, n):
    """Made-up detail rows: taxable lines at 10% with shortfalls spread over 0..10, plus odd rows."""
    ids = spark.range(n)
    rows = ids.select(
        F.when(F.col("id") % 3 == 0, "AA").otherwise("BB").alias("state_code"),
        F.col("id").alias("line_id"),
        F.lit(1).cast("long").alias("rate_id"),
        F.when(F.col("id") % 50 == 0, 1).otherwise(0).alias("exemption_applied"),
        F.when(F.col("id") % 40 == 0, 0).otherwise(1).alias("is_taxable"),
        F.lit(100).cast("decimal(18,2)").alias("line_amount"),
        F.lit(0.1).cast("decimal(9,6)").alias("combined_rate"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise((F.col("id") % 11).cast("decimal(18,2)")).alias("tax_collected"),
    )
    return rows


def test_sampled_projection_is_repeatable_and_unbiased(spark):
    detail = _synthetic_detail(spark, 60000).cache()
    first = q._ap.sampled_shortfall_projection(detail, 0.05, 7).collect()
    assert first == q._ap.sampled_shortfall_projection(detail, 0.05, 7).collect()
    population = detail.where(taxable_not_exempt()).withColumn("_s", floored_shortfall())
    exact = {r[0]: (float(r[1]), r[2]) for r in population.groupBy("state_code").agg(F.sum("_s"), F.count("*")).collect()}
    means = {s: 0.0 for s in exact}
    for seed in range(10):
        for r in q._ap.sampled_shortfall_projection(detail, 0.05, seed).collect():
            total, lines = exact[r["state_code"]]
            assert r["population_lines"] == lines
            # Each row is drawn with probability 0.05: the sample size follows.
            assert abs(r["sampled_lines"] - 0.05 * lines) <= 4 * math.sqrt(0.05 * 0.95 * lines)
            assert abs(float(r["estimated_shortfall"]) - total) <= 0.10 * total
            means[r["state_code"]] += float(r["estimated_shortfall"]) / 10
    assert all(abs(means[s] - exact[s][0]) <= 0.03 * exact[s][0] for s in exact)
    detail.unpersist()


def _key(name):
    return None if name is None else " ".join(name.split()).casefold()


def test_namesakes_and_related_groups_match_brute_force(spark, sf):
    t = load_conformed(spark, sf)
    cust = t.customers.select("customer_id", "customer_name").toPandas()
    certs = t.exemption_certificates.select("customer_id", "certificate_no").toPandas()
    cust["k"] = cust["customer_name"].map(_key)
    groups = cust.dropna(subset=["k"]).groupby("k")["customer_id"].apply(lambda s: sorted(set(s)))
    want = {k: ids for k, ids in groups.items() if len(ids) >= 2}
    got = {r["name_key"]: list(r["customer_ids"]) for r in q.customer_namesake_groups(spark, sf).collect()}
    assert got == want

    parent = {c: c for c in cust["customer_id"]}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(ids):
        ids = [i for i in ids if i in parent]
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            parent[max(a, b)] = min(a, b)

    for ids in want.values():
        link(ids)
    for _, g in certs.groupby("certificate_no"):
        link(sorted(set(g["customer_id"])))
    roots = {c: find(c) for c in parent}
    sizes = pd.Series(roots).value_counts().to_dict()
    got = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in q.related_customer_groups(spark, sf).collect()}
    assert got == {c: (r, sizes[r]) for c, r in roots.items()}
