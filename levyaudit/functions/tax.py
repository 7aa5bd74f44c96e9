"""Tax determination expressions over transaction detail rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from levyaudit.functions.money import EXACT_TAX


def statutory_tax(line_amount: str = "line_amount", rate: str = "combined_rate") -> Column:
    """Exact ``line_amount × combined_rate`` as ``decimal(28,8)``."""
    return (F.col(line_amount) * F.col(rate)).cast(EXACT_TAX)


def due_tax() -> Column:
    """Unrounded tax due on a detail row, trusting the invoice's exemption flag.

    0 when the sale is flagged exempt or the category is not taxable, otherwise
    ``line_amount × combined_rate``; NULL when no rate matched and the sale is
    not exempt. A NULL exemption flag counts as not exempt.
    """
    return (
        F.when(F.col("exemption_applied") == 1, F.lit(0).cast(EXACT_TAX))
        .when(F.col("is_taxable") == 0, F.lit(0).cast(EXACT_TAX))
        .otherwise(statutory_tax())
    )


def taxable_not_exempt() -> Column:
    """Rows in the taxable base: taxable category, sale not flagged exempt."""
    return (F.col("is_taxable") == 1) & (F.col("exemption_applied") == 0)


def floored_shortfall() -> Column:
    """Per-row under-collection ``max(statutory − collected, 0)`` on the taxable base.

    Over-collection never offsets; rows outside the base and rows with NULL
    collected tax contribute 0.
    """
    gap = statutory_tax() - F.col("tax_collected")
    return F.when(taxable_not_exempt(), F.coalesce(F.greatest(gap, F.lit(0)), F.lit(0))).otherwise(
        F.lit(0)
    ).cast(EXACT_TAX)
