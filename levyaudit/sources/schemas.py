"""Declared schemas of the eight audit tables.

Files are always read against these schemas, never inferred. The defaults are
the values the source schema gives a column that a row omits; an explicit NULL
is kept as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)

TABLE_NAMES = (
    "jurisdictions",
    "tax_rates",
    "products",
    "customers",
    "exemption_certificates",
    "invoices",
    "invoice_lines",
    "tax_returns",
)


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


SCHEMAS: dict[str, T.StructType] = {
    "jurisdictions": T.StructType([
        _f("jurisdiction_id", T.LongType()),
        _f("state_code", T.StringType()),
        _f("state_name", T.StringType()),
        _f("locality", T.StringType()),
        _f("nexus_sales_threshold", MONEY),
        _f("nexus_txn_threshold", T.IntegerType()),
    ]),
    "tax_rates": T.StructType([
        _f("rate_id", T.LongType()),
        _f("jurisdiction_id", T.LongType()),
        _f("tax_category", T.StringType()),
        _f("is_taxable", T.IntegerType()),
        _f("combined_rate", RATE),
        _f("effective_from", T.DateType()),
        _f("effective_to", T.DateType()),
    ]),
    "products": T.StructType([
        _f("product_id", T.LongType()),
        _f("sku", T.StringType()),
        _f("product_name", T.StringType()),
        _f("tax_category", T.StringType()),
        _f("unit_price", MONEY),
    ]),
    "customers": T.StructType([
        _f("customer_id", T.LongType()),
        _f("customer_name", T.StringType()),
        _f("customer_type", T.StringType()),
        _f("state_code", T.StringType()),
    ]),
    "exemption_certificates": T.StructType([
        _f("certificate_id", T.LongType()),
        _f("customer_id", T.LongType()),
        _f("jurisdiction_id", T.LongType()),
        _f("exemption_type", T.StringType()),
        _f("issued_date", T.DateType()),
        _f("expiry_date", T.DateType()),
        _f("certificate_no", T.StringType()),
    ]),
    "invoices": T.StructType([
        _f("transaction_id", T.LongType()),
        _f("invoice_no", T.StringType()),
        _f("customer_id", T.LongType()),
        _f("jurisdiction_id", T.LongType()),
        _f("txn_date", T.DateType()),
        _f("exemption_applied", T.IntegerType()),
        _f("recorded_at", T.TimestampType()),
    ]),
    "invoice_lines": T.StructType([
        _f("line_id", T.LongType()),
        _f("transaction_id", T.LongType()),
        _f("product_id", T.LongType()),
        _f("quantity", T.IntegerType()),
        _f("unit_price", MONEY),
        _f("tax_collected", MONEY),
    ]),
    "tax_returns": T.StructType([
        _f("return_id", T.LongType()),
        _f("jurisdiction_id", T.LongType()),
        _f("period_year", T.IntegerType()),
        _f("period_month", T.IntegerType()),
        _f("tax_remitted", MONEY),
        _f("filed_date", T.DateType()),
    ]),
    # the seller's own purchases, which only the use tax report reads
    "purchases": T.StructType([
        _f("purchase_id", T.LongType()),
        _f("vendor_name", T.StringType()),
        _f("jurisdiction_id", T.LongType()),
        _f("tax_category", T.StringType()),
        _f("purchase_date", T.DateType()),
        _f("amount", MONEY),
        _f("tax_charged", MONEY),
        _f("exemption_applied", T.IntegerType()),
    ]),
}

# Values the source schema fills in when a row omits the column.
DEFAULTS: dict[str, dict[str, object]] = {
    "jurisdictions": {"nexus_sales_threshold": 100000},
    "tax_rates": {"is_taxable": 1},
    "invoices": {"exemption_applied": 0},
    "invoice_lines": {"tax_collected": 0},
    "tax_returns": {"tax_remitted": 0},
}

# Primary key (first column) of every table.
PRIMARY_KEYS: dict[str, str] = {name: SCHEMAS[name].fields[0].name for name in TABLE_NAMES}

# Columns the source schema lets be NULL; every other column is NOT NULL.
NULLABLE: dict[str, tuple[str, ...]] = {
    "jurisdictions": ("locality", "nexus_txn_threshold"),
    "tax_rates": ("effective_to",),
    "products": (),
    "customers": (),
    "exemption_certificates": ("expiry_date",),
    "invoices": (),
    "invoice_lines": (),
    "tax_returns": ("filed_date",),
}

# Unique keys besides the primary key.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "products": (("sku",),),
    "tax_rates": (("jurisdiction_id", "tax_category", "effective_from"),),
    "exemption_certificates": (("certificate_no",),),
    "invoices": (("invoice_no",),),
    "tax_returns": (("jurisdiction_id", "period_year", "period_month"),),
}

# Foreign keys: (child table, column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("tax_rates", "jurisdiction_id", "jurisdictions", "jurisdiction_id"),
    ("exemption_certificates", "customer_id", "customers", "customer_id"),
    ("exemption_certificates", "jurisdiction_id", "jurisdictions", "jurisdiction_id"),
    ("invoices", "customer_id", "customers", "customer_id"),
    ("invoices", "jurisdiction_id", "jurisdictions", "jurisdiction_id"),
    ("invoice_lines", "transaction_id", "invoices", "transaction_id"),
    ("invoice_lines", "product_id", "products", "product_id"),
    ("tax_returns", "jurisdiction_id", "jurisdictions", "jurisdiction_id"),
)

# Tax categories the rate tables know, as written in the source schema.
TAX_CATEGORIES = ("TPP", "SAAS", "SERVICE", "GROCERY", "DIGITAL")
