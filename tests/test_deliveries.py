"""Jobs and streams that follow invoices as they are recorded, against versions that look at the whole history."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from levyaudit import queries as q
from levyaudit.sources.schemas import SCHEMAS
from levyaudit.streaming.monitors import stream_exempt_purchase_sessions, stream_missing_return_alerts


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def land(spark, path, folder, name, column, parts):
    """Write a table as files in order of ``column``."""
    rows = spark.read.parquet(f"{path}/{name}.parquet").orderBy(F.col(column).asc_nulls_last()).collect()
    size = -(-len(rows) // parts)
    for n in range(parts):
        spark.createDataFrame(rows[n * size : (n + 1) * size], SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}/{n}")


def utc_day(moment):
    return moment.astimezone(dt.timezone.utc).date()


def history(spark, path):
    invoices, lines = (spark.read.parquet(f"{path}/{name}.parquet").collect() for name in ("invoices", "invoice_lines"))
    versions, sums = defaultdict(dict), defaultdict(lambda: [D(0), D(0)])
    for r in invoices:
        versions[r.transaction_id][r.recorded_at] = r
    for r in {r.line_id: r for r in lines}.values():
        sums[r.transaction_id][0] += r.quantity * r.unit_price
        sums[r.transaction_id][1] += r.tax_collected or 0
    return versions, sums


def plain_alerts(spark, path, due_day):
    versions, sums = history(spark, path)
    returns = defaultdict(list)
    for r in spark.read.parquet(f"{path}/tax_returns.parquet").where("filed_date is not null").collect():
        returns[r.jurisdiction_id, r.period_year, r.period_month].append(r.filed_date)
    clock = max(utc_day(at) for of in versions.values() for at in of)
    alerts = defaultdict(lambda: [0, D(0)])
    for number, of in versions.items():
        for year, month in {(r.txn_date.year, r.txn_date.month) for r in of.values()}:
            due = dt.date(year + month // 12, month % 12 + 1, due_day)
            known = [at for at in of if utc_day(at) <= due]
            booked = of[max(known)] if known else None
            if booked and due < clock and (booked.txn_date.year, booked.txn_date.month) == (year, month):
                filed = returns[booked.jurisdiction_id, year, month]
                if not any(f <= due for f in filed):
                    entry = alerts[due, booked.jurisdiction_id, year, month, min(filed, default=None)]
                    entry[0] += 1
                    entry[1] += sums[number][1]
    return sorted(((j, y, m, due, n, tax, resolved) for (due, j, y, m, resolved), (n, tax) in alerts.items()), key=lambda r: (r[3], r[0]))


def test_missing_return_alerts(spark, odd, scratch):
    expected = plain_alerts(spark, odd, 20)
    assert [tuple(r) for r in q.stream_missing_return_alerts(spark, odd).collect()] == expected and expected
    land(spark, odd, f"{scratch}/all", "invoices", "recorded_at", 3)
    land(spark, odd, f"{scratch}/all", "tax_returns", "filed_date", 3)
    # the last files arrive after a stop
    for name in ("invoices", "tax_returns"):
        for n in (0, 1):
            spark.read.parquet(f"{scratch}/all/{name}/{n}").write.parquet(f"{scratch}/landing/{name}/{n}")
    options = {"output": f"{scratch}/out", "landing": f"{scratch}/landing", "files_per_batch": 1}
    early = stream_missing_return_alerts(spark, odd, **options).count()
    assert 0 < early < len(expected)
    for name in ("invoices", "tax_returns"):
        spark.read.parquet(f"{scratch}/all/{name}/2").write.parquet(f"{scratch}/landing/{name}/2")
    assert [tuple(r) for r in stream_missing_return_alerts(spark, odd, **options).collect()] == expected
    assert stream_missing_return_alerts(spark, odd, **options).count() == len(expected)


def plain_sessions(spark, path, lateness, gap, least):
    versions, sums = history(spark, path)
    certificates = defaultdict(list)
    for c in spark.read.parquet(f"{path}/exemption_certificates.parquet").collect():
        certificates[c.customer_id, c.jurisdiction_id].append(c)
    bought = defaultdict(list)
    for number, of in versions.items():
        r = of[min(of)]
        if r.exemption_applied == 1 and (utc_day(r.recorded_at) - r.txn_date).days <= lateness:
            held = any(c.issued_date <= r.txn_date and (c.expiry_date is None or r.txn_date <= c.expiry_date) for c in certificates[r.customer_id, r.jurisdiction_id])
            bought[r.customer_id].append((r.txn_date, sums[number][0], int(not held)))
    out = []
    for customer, rows in bought.items():
        runs = []
        for row in sorted(rows):
            if not runs or (row[0] - runs[-1][-1][0]).days > gap:
                runs.append([])
            runs[-1].append(row)
        out += [(customer, r[0][0], r[-1][0], len(r), sum(x[1] for x in r), sum(x[2] for x in r)) for r in runs if len(r) >= least]
    return sorted(out)


def test_exempt_purchase_sessions(spark, data_dir, scratch):
    path = str(data_dir / "sf0.001")
    expected = plain_sessions(spark, path, 7, 6, 2)
    settings = {"gap_days": 6, "min_invoices": 2}
    assert [tuple(r) for r in stream_exempt_purchase_sessions(spark, path, **settings).collect()] == expected and expected
    land(spark, path, f"{scratch}/all", "invoices", "recorded_at", 4)
    options = {**settings, "output": f"{scratch}/out", "landing": f"{scratch}/landing"}
    for n in (0, 2, 1, 3):  # one run for each file, one of them out of order
        spark.read.parquet(f"{scratch}/all/invoices/{n}").write.parquet(f"{scratch}/landing/invoices/{n}")
        found = [tuple(r) for r in stream_exempt_purchase_sessions(spark, path, **options).collect()]
    # an invoice whose versions lie in two files counts by the file that came first
    assert len(set(found) ^ set(expected)) <= 2
    assert spark.read.parquet(f"{scratch}/out/sessions").count() > 0


def scorecard(spark, path):
    return {r.state_code: (r.gross_sales, r.tax_collected, r.invalid_exemption_exposure) for r in q.compliance_scorecard(spark, path).collect()}


def added_up(changes):
    sums = defaultdict(lambda: [D(0)] * 3)
    for r in changes:
        sums[r.state_code] = [a + b for a, b in zip(sums[r.state_code], r[2:])]
    return {s: (a, b, round(c, 2)) for s, (a, b, c) in sums.items() if any((a, b, c))}
