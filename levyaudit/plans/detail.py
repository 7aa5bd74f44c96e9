"""Shared building blocks: the line-level transaction detail and its lookups.

``transaction_detail`` is the fact every determination report reads: one row
per conformed invoice line and matching rate version, with the invoice's
customer, jurisdiction and product. Lines are inner-joined, so a line whose
invoice, customer, jurisdiction or product is missing is not in the detail;
a line with no rate in force keeps one row with NULL rate columns, and
overlapping rate versions repeat the line on purpose (they double-count, and
the reports must show that rather than pick one version).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyaudit.functions.money import amount
from levyaudit.functions.tax import due_tax
from levyaudit.operators.intervals import interval_join
from levyaudit.sources.tables import AuditTables

DETAIL_COLUMNS = (
    "transaction_id", "invoice_no", "txn_date", "exemption_applied", "customer_id",
    "customer_name", "customer_type", "jurisdiction_id", "state_code", "product_id", "sku",
    "tax_category", "line_id", "quantity", "unit_price", "line_amount", "tax_collected",
    "is_taxable", "combined_rate",
)


def attach_rate(lines: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Add ``rate_id``, ``is_taxable`` and ``combined_rate`` in force on ``txn_date``.

    ``lines`` must carry ``jurisdiction_id``, ``tax_category`` and ``txn_date``.
    A version matches on equal jurisdiction and exact category text, with
    ``effective_from <= txn_date <= effective_to`` (NULL end open). Lines with
    no match are kept once with NULLs; overlapping versions repeat the line.
    """
    rates = tax_rates.select(
        F.col("jurisdiction_id").alias("r_jurisdiction_id"),
        F.col("tax_category").alias("r_tax_category"),
        "rate_id", "is_taxable", "combined_rate", "effective_from", "effective_to",
    )
    joined = interval_join(
        lines, rates,
        keys=[("jurisdiction_id", "r_jurisdiction_id"), ("tax_category", "r_tax_category")],
        point="txn_date", start="effective_from", end="effective_to", how="left",
    )
    return joined.drop("effective_from", "effective_to")


def sale_lines(t: AuditTables, invoices: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Invoice lines with their invoice, customer, jurisdiction and product, once each and without rates.

    ``invoices`` replaces the conformed invoices, for callers that first add
    invoice-level columns (named in ``extra``) which are then carried onto
    every line. Invoice-level flags are cheaper to compute on the invoices
    than on the lines, which are several times more numerous.
    """
    head = t.invoices if invoices is None else invoices
    head = head.select(
        "transaction_id", "invoice_no", "txn_date", "exemption_applied", "customer_id",
        "jurisdiction_id", *extra,
    )
    lines = t.invoice_lines.select(
        "line_id", "transaction_id", "product_id", "quantity", "unit_price", "tax_collected"
    )
    customers = t.customers.select("customer_id", "customer_name", "customer_type")
    jurisdictions = t.jurisdictions.select("jurisdiction_id", "state_code")
    products = t.products.select("product_id", "sku", "tax_category")
    # Customers and jurisdictions join the invoice headers, which are fewer and
    # narrower than the lines; the lines then meet the headers on
    # transaction_id, the key they are already partitioned by.
    headers = head.join(customers, "customer_id").join(jurisdictions, "jurisdiction_id")
    return (
        lines.join(headers, "transaction_id")
        .join(products, "product_id")
        .withColumn("line_amount", amount(F.col("quantity"), F.col("unit_price")))
    )


def detail_rows(t: AuditTables, invoices: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Transaction detail with ``rate_id`` kept, the key of a detail row with ``line_id``; see :func:`sale_lines`."""
    with_rate = attach_rate(sale_lines(t, invoices, extra), t.tax_rates)
    return with_rate.select(*DETAIL_COLUMNS, "rate_id", *extra)


def transaction_detail(t: AuditTables) -> DataFrame:
    """Invoice lines with their invoice, customer, jurisdiction, product and rate in force."""
    return detail_rows(t).select(*DETAIL_COLUMNS)


def effective_rate_lookup(t: AuditTables) -> DataFrame:
    """Each conformed line with the taxability and rate in force for its jurisdiction and category.

    Lines whose invoice or product is missing are dropped; customers and
    jurisdictions are not required.
    """
    invoices = t.invoices.select("transaction_id", "jurisdiction_id", "txn_date")
    lines = t.invoice_lines.select("line_id", "transaction_id", "product_id")
    products = t.products.select("product_id", "tax_category")
    base = lines.join(invoices, "transaction_id").join(products, "product_id")
    return attach_rate(base, t.tax_rates).select(
        "line_id", "transaction_id", "jurisdiction_id", "tax_category", "txn_date",
        "rate_id", "is_taxable", "combined_rate",
    )


def expected_tax(detail: DataFrame) -> DataFrame:
    """Detail rows with the unrounded statutory tax due, trusting the exemption flag."""
    return detail.select(
        "line_id", "rate_id", "line_amount", "exemption_applied", "is_taxable", "combined_rate",
        due_tax().alias("expected_tax"),
    )


def supporting_certificate_join(invoices: DataFrame, certificates: DataFrame, how: str) -> DataFrame:
    """Join invoices to certificates valid on their sale date for the same customer and jurisdiction.

    ``exemption_type`` is never matched. A certificate that expires before it
    is issued supports nothing, since no date lies in its window.
    """
    certs = certificates.select(
        F.col("customer_id").alias("c_customer_id"),
        F.col("jurisdiction_id").alias("c_jurisdiction_id"),
        "certificate_id", "certificate_no", "issued_date", "expiry_date",
    )
    return interval_join(
        invoices, certs,
        keys=[("customer_id", "c_customer_id"), ("jurisdiction_id", "c_jurisdiction_id")],
        point="txn_date", start="issued_date", end="expiry_date", how=how,
    )


def unsupported_exemptions(invoices: DataFrame, certificates: DataFrame) -> DataFrame:
    """Invoices flagged exempt with no certificate valid on the sale date, once each.

    An anti-join never repeats an invoice, however many certificates exist.
    """
    exempt = invoices.where(F.col("exemption_applied") == 1).select(
        "transaction_id", "invoice_no", "customer_id", "jurisdiction_id", "txn_date"
    )
    return supporting_certificate_join(exempt, certificates, "left_anti")


def flag_unsupported(invoices: DataFrame, certificates: DataFrame) -> DataFrame:
    """Add boolean ``unsupported`` to invoices: flagged exempt with no valid certificate.

    Computed once per invoice and joined back on ``transaction_id``, so an
    invoice is never repeated by several certificates.
    """
    bad = unsupported_exemptions(invoices, certificates).select(
        "transaction_id", F.lit(True).alias("unsupported")
    )
    return invoices.join(bad, "transaction_id", "left").withColumn(
        "unsupported", F.coalesce(F.col("unsupported"), F.lit(False))
    )


def detail_with_support(t: AuditTables) -> DataFrame:
    """Detail rows (with ``rate_id``) and the invoice-level ``unsupported`` flag."""
    flagged = flag_unsupported(t.invoices, t.exemption_certificates)
    return detail_rows(t, flagged, extra=("unsupported",))
