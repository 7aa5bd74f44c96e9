"""Point-in-time joins against validity intervals.

Rates and exemption certificates are valid over inclusive date windows whose
end may be NULL (open-ended). These helpers express "the version in force on a
date" as an equi-join on the entity keys with a range condition, which Spark
plans as a hash join with a residual filter: broadcast when the interval side
is small enough for ``spark.sql.autoBroadcastJoinThreshold``, sort-merge
otherwise (with AQE splitting skewed keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_window(point: Column, start: Column, end: Column) -> Column:
    """``start <= point <= end`` with a NULL end open-ended."""
    return (start <= point) & (end.isNull() | (point <= end))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[str, str]],
    point: str,
    start: str,
    end: str,
    how: str = "left",
) -> DataFrame:
    """Join ``left`` rows to the ``right`` intervals containing ``left[point]``.

    ``keys`` pairs a left column with a right column that must be equal (NULL
    never matches). ``how`` is any Spark join type; with ``left`` every left
    row is kept once per matching interval, or once with NULLs if none
    matches. Right key columns are dropped from the output.
    """
    l = left.alias("_l")
    r = right.alias("_r")
    cond = [F.col(f"_l.{a}") == F.col(f"_r.{b}") for a, b in keys]
    cond.append(in_window(F.col(f"_l.{point}"), F.col(f"_r.{start}"), F.col(f"_r.{end}")))
    joined = l.join(r, on=cond, how=how)
    if how in ("left_anti", "left_semi", "anti", "semi", "leftanti", "leftsemi"):
        return joined
    right_keys = {b for _, b in keys}
    keep = [F.col(f"_l.{c}") for c in left.columns]
    keep += [F.col(f"_r.{c}") for c in right.columns if c not in right_keys and c not in left.columns]
    return joined.select(*keep)
