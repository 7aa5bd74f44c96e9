"""Entry points: every report as a function of a SparkSession and a dataset folder.

Each function reads the eight raw tables under ``path`` (``<path>/<table>.parquet``),
conforms them and returns the report as a lazy DataFrame with the report's
default parameters. Use the functions in ``levyaudit.plans`` directly to pass
other parameters or an already conformed dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from levyaudit.plans import detail as _d
from levyaudit.plans import determination as _det
from levyaudit.plans import drivers as _dr
from levyaudit.plans import approximate as _ap
from levyaudit.plans import entities as _en
from levyaudit.plans import jobs as _jobs
from levyaudit.plans import reporting as _rp
from levyaudit.sources.tables import AuditTables, load_conformed, read_table
from levyaudit.streaming import jobs as _st
from levyaudit.streaming import monitors as _mo


def _t(spark: SparkSession, path: str) -> AuditTables:
    return load_conformed(spark, path)


def _detail(spark: SparkSession, path: str) -> DataFrame:
    return _d.detail_rows(_t(spark, path))


def _flagged(spark: SparkSession, path: str) -> tuple[AuditTables, DataFrame]:
    t = _t(spark, path)
    return t, _d.detail_with_support(t)


# Shared building blocks.
def transaction_detail(spark: SparkSession, path: str) -> DataFrame:
    return _d.transaction_detail(_t(spark, path))


def effective_rate_lookup(spark: SparkSession, path: str) -> DataFrame:
    return _d.effective_rate_lookup(_t(spark, path))


def expected_tax(spark: SparkSession, path: str) -> DataFrame:
    return _d.expected_tax(_detail(spark, path))


def unsupported_exemptions(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return _d.unsupported_exemptions(t.invoices, t.exemption_certificates).orderBy("transaction_id")


# Determination.
def state_sales_summary(spark: SparkSession, path: str) -> DataFrame:
    return _det.state_sales_summary(_detail(spark, path))


def line_tax_variance(spark: SparkSession, path: str) -> DataFrame:
    return _det.line_tax_variance(_detail(spark, path))


def collection_findings(spark: SparkSession, path: str) -> DataFrame:
    return _det.collection_findings(_detail(spark, path))


def effective_rate_check(spark: SparkSession, path: str) -> DataFrame:
    return _det.effective_rate_check(_detail(spark, path))


def taxability_matrix(spark: SparkSession, path: str) -> DataFrame:
    return _det.taxability_matrix(_t(spark, path))


def rate_change_impact(spark: SparkSession, path: str) -> DataFrame:
    return _det.rate_change_impact(_detail(spark, path))


def category_contribution(spark: SparkSession, path: str) -> DataFrame:
    return _det.category_contribution(_detail(spark, path))


def missing_rate_audit(spark: SparkSession, path: str) -> DataFrame:
    return _det.missing_rate_audit(_detail(spark, path))


def exemption_utilization(spark: SparkSession, path: str) -> DataFrame:
    return _det.exemption_utilization(_detail(spark, path))


def stale_rate_charges(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return _det.stale_rate_charges(_d.detail_rows(t), t.tax_rates)


def over_collection_refunds(spark: SparkSession, path: str) -> DataFrame:
    return _det.over_collection_refunds(_detail(spark, path))


def top_products_by_shortfall(spark: SparkSession, path: str) -> DataFrame:
    return _det.top_products_by_shortfall(_detail(spark, path))


def bi_fact_transaction_detail(spark: SparkSession, path: str) -> DataFrame:
    return _rp.bi_fact_transaction_detail(_detail(spark, path))


# Management reporting.
def customer_risk_ranking(spark: SparkSession, path: str) -> DataFrame:
    return _rp.customer_risk_ranking(_flagged(spark, path)[1])


def monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return _rp.monthly_trend(_t(spark, path))


def compliance_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return _rp.compliance_scorecard(*_flagged(spark, path))


def exposure_summary(spark: SparkSession, path: str) -> DataFrame:
    return _rp.exposure_summary(*_flagged(spark, path))


def bi_state_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return compliance_scorecard(spark, path)


def bi_exposure_summary(spark: SparkSession, path: str) -> DataFrame:
    return exposure_summary(spark, path)


def customer_audit_profile(spark: SparkSession, path: str) -> DataFrame:
    return _rp.customer_audit_profile(*_flagged(spark, path))


def state_locality_rollup(spark: SparkSession, path: str) -> DataFrame:
    return _rp.state_locality_rollup(_t(spark, path))


def yoy_state_growth(spark: SparkSession, path: str) -> DataFrame:
    return _rp.yoy_state_growth(_t(spark, path))


def out_of_state_shipments(spark: SparkSession, path: str) -> DataFrame:
    return _rp.out_of_state_shipments(_t(spark, path))


# Entities and versions.
def customer_namesake_groups(spark: SparkSession, path: str) -> DataFrame:
    return _en.customer_namesake_groups(_t(spark, path))


def related_customer_groups(spark: SparkSession, path: str) -> DataFrame:
    return _en.related_customer_groups(_t(spark, path))


def invoice_version_changes(spark: SparkSession, path: str) -> DataFrame:
    return _en.invoice_version_changes(read_table(spark, path, "invoices"))


# Approximate, sampled and learned.
def approx_distinct_customers_by_state(spark: SparkSession, path: str) -> DataFrame:
    return _ap.approx_distinct_customers_by_state(_t(spark, path))


def line_amount_quantiles_by_category(spark: SparkSession, path: str) -> DataFrame:
    return _ap.line_amount_quantiles_by_category(_t(spark, path))


def sampled_shortfall_projection(spark: SparkSession, path: str) -> DataFrame:
    return _ap.sampled_shortfall_projection(_detail(spark, path))


def heavy_hitter_products(spark: SparkSession, path: str) -> DataFrame:
    return _ap.heavy_hitter_products(_t(spark, path))


# Dataset jobs; output goes to a fresh folder under the session's spark.checkpoint.dir.
def load_audit_dataset(spark: SparkSession, path: str) -> DataFrame:
    return _jobs.load_audit_dataset(spark, path)


def validate_audit_dataset(spark: SparkSession, path: str) -> DataFrame:
    return _jobs.validate_audit_dataset(spark, path)


def run_all_reports(spark: SparkSession, path: str) -> DataFrame:
    return _jobs.run_all_reports(spark, path)


def export_bi_datasets(spark: SparkSession, path: str) -> DataFrame:
    return _jobs.export_bi_datasets(spark, path)


def upsert_invoice_versions(spark: SparkSession, path: str) -> DataFrame:
    return _jobs.upsert_invoice_versions(spark, path)


# Streaming jobs over the dataset folder's invoice and line files.
def stream_collection_findings(spark: SparkSession, path: str) -> DataFrame:
    return _st.stream_collection_findings(spark, path)


def stream_nexus_monitor(spark: SparkSession, path: str) -> DataFrame:
    return _st.stream_nexus_monitor(spark, path)


def stream_daily_sales_with_lateness(spark: SparkSession, path: str) -> DataFrame:
    return _st.stream_daily_sales_with_lateness(spark, path)


def stream_unsupported_exemption_alerts(spark: SparkSession, path: str) -> DataFrame:
    return _st.stream_unsupported_exemption_alerts(spark, path)


def stream_line_deduplication(spark: SparkSession, path: str) -> DataFrame:
    return _st.stream_line_deduplication(spark, path)


def determine_invoice_tax(spark: SparkSession, path: str) -> DataFrame:
    return _det.determine_invoice_tax(_t(spark, path))


def rate_change_exposure(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return _det.rate_change_exposure(_d.detail_rows(t), t.tax_rates)


def exposure_ledger(spark: SparkSession, path: str) -> DataFrame:
    return _jobs.exposure_ledger(spark, path)


def write_monthly_facts(spark: SparkSession, path: str) -> DataFrame:
    return _jobs.write_monthly_facts(spark, path)


# Review samples, forecasts and causes.
def audit_sample_selection(spark: SparkSession, path: str) -> DataFrame:
    return _ap.audit_sample_selection(_t(spark, path))


def shortfall_confidence(spark: SparkSession, path: str) -> DataFrame:
    return _ap.shortfall_confidence(_detail(spark, path))


def exposure_drivers(spark: SparkSession, path: str) -> DataFrame:
    return _dr.exposure_drivers(_flagged(spark, path)[1])


def stream_missing_return_alerts(spark: SparkSession, path: str) -> DataFrame:
    return _mo.stream_missing_return_alerts(spark, path)


def stream_exempt_purchase_sessions(spark: SparkSession, path: str) -> DataFrame:
    return _mo.stream_exempt_purchase_sessions(spark, path)
