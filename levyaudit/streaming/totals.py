"""Sales and tax of every invoice, laid out so that a micro-batch reads only what it needs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyaudit.functions.money import amount, zero_money
from levyaudit.sources.sinks import fresh_output, save_divided
from levyaudit.sources.tables import load_conformed

BLOCK_SIZE = 1 << 20


def _block() -> F.Column:
    return F.floor(F.col("transaction_id") / BLOCK_SIZE)


def invoice_totals(spark: SparkSession, path: str, output: str | None = None) -> Callable[[DataFrame], DataFrame]:
    """Write the lines' totals per invoice, in blocks of consecutive transaction ids.

    Returns a function that adds ``sales`` and ``tax`` (0 for an invoice without
    lines) to rows with a ``transaction_id``. It reads the blocks that those rows
    fall into and no others. The rows are read twice, so they should come
    from a table.
    """
    output = output or fresh_output(spark, "invoice-totals")
    lines = load_conformed(spark, path).invoice_lines
    totals = lines.groupBy("transaction_id").agg(
        F.sum(amount(F.col("quantity"), F.col("unit_price"))).cast("decimal(18,2)").alias("sales"),
        F.coalesce(F.sum("tax_collected"), F.lit(0)).cast("decimal(18,2)").alias("tax"),
    )
    save_divided(totals.withColumn("id_block", _block()), output, "id_block")
    schema = "transaction_id bigint, sales decimal(18,2), tax decimal(18,2), id_block bigint"

    def with_totals(rows: DataFrame) -> DataFrame:
        blocks = [r[0] for r in rows.select(_block()).distinct().collect()]
        needed = spark.read.schema(schema).parquet(output).where(F.col("id_block").isin(blocks)).drop("id_block")
        return rows.join(needed, "transaction_id", "left").withColumns(
            {"sales": F.coalesce("sales", zero_money()), "tax": F.coalesce("tax", zero_money())}
        )

    return with_totals
