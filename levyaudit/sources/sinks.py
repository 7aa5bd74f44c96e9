"""Writing datasets and finding a shared folder for job output."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by the cluster (``spark.checkpoint.dir``)."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a folder the whole cluster can reach"
        )
    return folder.rstrip("/")


def fresh_output(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/levyaudit-{job}-{uuid.uuid4().hex[:12]}"


def save_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier copy, which is deleted first."""
    df.write.mode("overwrite").parquet(path)


def save_divided(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` with one folder for each value of ``column``, replacing any earlier copy.

    Rows are gathered by that column first, so a value has few files; a value with many rows is split over several tasks.
    """
    df.hint("rebalance", F.col(column)).write.mode("overwrite").partitionBy(column).parquet(path)


def save_tables(frames: dict[str, DataFrame], path: str) -> None:
    """Write every DataFrame to ``<path>/<name>.parquet``, replacing earlier output."""
    for name, df in frames.items():
        save_table(df, f"{path.rstrip('/')}/{name}.parquet")


def _csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[",\\r\\n]'), quoted).otherwise(text)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as UTF-8 CSV with a header and CRLF line ends, in the frame's row order.

    Fields are quoted only when needed (quotes doubled), NULL is an empty field,
    white space and line breaks inside fields are kept, dates are
    ``YYYY-MM-DD``. Ordered frames come out as part files in order, each with
    the header; ``single_file`` coalesces small datasets to one file. Without
    rows there is one file with the header. Returns the number of rows written.
    """
    written = Observation()
    out = (df.coalesce(1) if single_file else df).observe(written, F.count(F.lit(1)).alias("rows"))
    line = F.concat_ws(",", *(_csv_field(F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(""))) for c in df.columns))
    header = F.concat_ws(",", *(_csv_field(F.lit(c)) for c in df.columns))
    # the low 33 bits number the rows of a partition, and so of a part file
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    text = out.select(F.when(first, F.concat(header, F.lit("\r\n"), line)).otherwise(line).alias("value"))
    text.write.mode("overwrite").option("lineSep", "\r\n").text(path)
    if not written.get["rows"]:
        df.sparkSession.range(1).coalesce(1).select(header.alias("value")).write.mode("overwrite").option("lineSep", "\r\n").text(path)
    return written.get["rows"]
