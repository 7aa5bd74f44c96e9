"""Constraint audit of the conformed dataset: one row per violating row and rule.

Files enforce nothing, so the source schema's constraints are checked here as
distributed scans: NOT NULL columns, primary and unique keys, foreign keys and
value ranges. NULL passes the range and foreign-key rules. ``row_key`` is the
violating row's primary key as decimal text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyaudit.sources.schemas import FOREIGN_KEYS, NULLABLE, PRIMARY_KEYS, SCHEMAS, UNIQUE_KEYS
from levyaudit.sources.tables import AuditTables

def range_rules() -> dict[str, tuple[tuple[str, Column], ...]]:
    """Value-range rules per table: a row violates a rule when its predicate is true (NULL passes)."""
    return {
        "jurisdictions": (("nexus_sales_threshold", F.col("nexus_sales_threshold") < 0),),
        "products": (("unit_price", F.col("unit_price") < 0),),
        "tax_rates": (("combined_rate", F.col("combined_rate") < 0),),
        "invoice_lines": (
            ("quantity", F.col("quantity") <= 0),
            ("unit_price", F.col("unit_price") < 0),
            ("tax_collected", F.col("tax_collected") < 0),
        ),
        "tax_returns": (("period_month", ~F.col("period_month").between(1, 12)),),
    }


def _out(df: DataFrame, table: str, rule: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), rule.alias("rule"), F.col(PRIMARY_KEYS[table]).cast("string").alias("row_key")
    )


def check_rows(t: AuditTables, not_null: bool = True, ranges: bool = True) -> DataFrame:
    """Rules that look at one row, NULLs and value ranges, in one scan per table."""
    parts = []
    for name, df in t.items():
        cols = [f.name for f in SCHEMAS[name].fields if f.name not in NULLABLE[name]] if not_null else []
        flags = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in cols]
        flags += [F.when(bad, F.lit(f"range:{c}")) for c, bad in range_rules().get(name, ())] if ranges else []
        if flags:
            hits = df.select("*", F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("_rule"))
            parts.append(_out(hits, name, F.col("_rule")))
    return _union(parts)


def check_not_null(t: AuditTables) -> DataFrame:
    """NULLs in columns the source declares NOT NULL."""
    return check_rows(t, ranges=False)


def check_unique(t: AuditTables) -> DataFrame:
    """Rows whose primary or unique key value occurs more than once (keys with a NULL part never collide)."""
    parts = []
    for name, df in t.items():
        for key in ((PRIMARY_KEYS[name],), *UNIQUE_KEYS.get(name, ())):
            complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
            dups = complete.groupBy(*key).count().where(F.col("count") > 1).drop("count")
            parts.append(_out(complete.join(dups, list(key), "left_semi"), name, F.lit("unique:" + ",".join(key))))
    return _union(parts)


def check_foreign_keys(t: AuditTables) -> DataFrame:
    """Non-NULL foreign keys with no parent row."""
    tables = dict(t.items())
    parts = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        keys = tables[parent].select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull())
        orphans = tables[child].where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(_out(orphans, child, F.lit(f"fk:{col}")))
    return _union(parts)


def check_ranges(t: AuditTables) -> DataFrame:
    """Thresholds, prices, rates and collected tax below 0; quantity <= 0; month outside 1..12."""
    return check_rows(t, not_null=False)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violations(t: AuditTables) -> DataFrame:
    """All constraint violations of the dataset, ordered by table, rule and row key."""
    rows = _union([check_rows(t), check_unique(t), check_foreign_keys(t)])
    return rows.orderBy("table_name", "rule", F.col("row_key").asc_nulls_first())


def quarantined_lines(t: AuditTables, found: DataFrame) -> DataFrame:
    """Invoice lines that break at least one rule, for a separate quarantine folder."""
    bad = found.where(F.col("table_name") == "invoice_lines").select(F.col("row_key").cast("bigint").alias("line_id"))
    return t.invoice_lines.join(bad.distinct(), "line_id", "left_semi")
