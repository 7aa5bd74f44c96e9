"""Plan hygiene and partitioning: no cartesian products or Python in the reports, same rows at any width."""

from __future__ import annotations

import pytest

from levyaudit import queries as q

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")
JOBS = {"load_audit_dataset", "validate_audit_dataset", "run_all_reports", "export_bi_datasets", "upsert_invoice_versions"}
SKIP = {"AuditTables", "DataFrame", "SparkSession", "load_conformed", "read_table"}
REPORTS = sorted(
    n for n in dir(q)
    if not n.startswith("_") and n not in SKIP and n not in JOBS and not n.startswith("stream_") and callable(getattr(q, n))
)


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_cartesian_product_or_python(spark, data_dir, name):
    df = getattr(q, name)(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [w for w in FORBIDDEN if w in plan]


@pytest.mark.parametrize("name", ["collection_findings", "customer_risk_ranking",
                                  "state_locality_rollup", "related_customer_groups"])
def test_results_do_not_depend_on_partition_count(spark, data_dir, name):
    path = str(data_dir / "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        narrow = [tuple(r) for r in getattr(q, name)(spark, path).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        wide = [tuple(r) for r in getattr(q, name)(spark, path).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert narrow == wide and narrow
