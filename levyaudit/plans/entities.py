"""Customer entity reports: namesakes and related-customer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyaudit.functions.text import name_key
from levyaudit.operators.components import connected_components
from levyaudit.sources.tables import AuditTables


def customer_namesake_groups(t: AuditTables) -> DataFrame:
    """Names shared by two or more customers once case and white space are normalised."""
    keyed = t.customers.where(F.col("customer_name").isNotNull()).withColumn("name_key", name_key(F.col("customer_name")))
    groups = keyed.groupBy("name_key").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids"),
        F.countDistinct("customer_name").alias("spellings"),
    ).where(F.col("customers") >= 2)
    return groups.orderBy("name_key")


def _star_edges(members: DataFrame, key: str) -> DataFrame:
    """Link every member of a key group to the group's least id: a star, never all pairs."""
    hubs = members.groupBy(key).agg(F.min("customer_id").alias("dst"))
    return members.join(hubs, key).select(F.col("customer_id").alias("src"), "dst")


def related_customer_groups(t: AuditTables) -> DataFrame:
    """Customers grouped transitively by shared normalised name or shared certificate number.

    ``group_id`` is the least customer id of the group and ``group_size`` its
    number of customers; customers with no link form a group of one.
    """
    customers = t.customers.select("customer_id", "customer_name").dropDuplicates(["customer_id"])
    by_name = customers.where(F.col("customer_name").isNotNull()).select(
        "customer_id", name_key(F.col("customer_name")).alias("_k")
    )
    by_cert = t.exemption_certificates.select("customer_id", F.col("certificate_no").alias("_k")).join(
        customers.select("customer_id"), "customer_id", "left_semi"
    ).where(F.col("_k").isNotNull())
    edges = _star_edges(by_name, "_k").unionByName(_star_edges(by_cert, "_k"))
    comp = connected_components(customers.select(F.col("customer_id").alias("node")), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), "group_size"
    ).orderBy("customer_id")


def invoice_version_changes(raw_invoices: DataFrame) -> DataFrame:
    """Invoices recorded in several versions, with what changed from the first to the latest.

    Reads the invoices as delivered; exact repeats count once. NULL equals NULL
    when versions are compared.
    """
    cols = ["invoice_no", "customer_id", "jurisdiction_id", "txn_date", "exemption_applied"]
    per = raw_invoices.dropDuplicates().groupBy("transaction_id").agg(
        F.countDistinct("recorded_at").alias("versions"),
        F.min("recorded_at").alias("first_recorded_at"), F.max("recorded_at").alias("last_recorded_at"),
        F.min_by(F.struct(*cols), "recorded_at").alias("_first"),
        F.max_by(F.struct(*cols), "recorded_at").alias("_last"),
    ).where(F.col("versions") >= 2)

    def changed(c: str) -> F.Column:
        return ~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}"))

    return per.select(
        "transaction_id", F.col("_last.invoice_no").alias("invoice_no"), "versions", "first_recorded_at",
        "last_recorded_at", changed("exemption_applied").alias("changed_exemption"),
        changed("txn_date").alias("changed_date"), changed("jurisdiction_id").alias("changed_jurisdiction"),
        changed("customer_id").alias("changed_customer"),
    ).orderBy("transaction_id")
