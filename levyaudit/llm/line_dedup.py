"""Remove lines that repeat, exactly or nearly, across a corpus.

A line's shingles are all runs of five characters in it. MinHash bands over them
bring similar lines together. Among the lines with one band value, leaders are
compared with all others by the exact Jaccard similarity of the full shingle
sets; lines like none of them become leaders in turn, until none is left over.
One line per connected component stays: the first in order of document and
place. Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyaudit.operators.components import PARTITION_ROWS, connected_components

SHINGLE_CHARS = 5
#: Two lines with similarity 0.8 share one of 16 bands of 6 minima with probability 0.992, at 0.9 with 0.99999.
#: Fewer minima would bring together more unlike lines the larger the corpus is.
BANDS, ROWS = 16, 6
#: Each round takes up to this many times as many leaders for a band value as the one before.
MORE_LEADERS = 32


def line_shingles(line: Column) -> Column:
    """Sorted distinct hashes of all runs of ``SHINGLE_CHARS`` characters; a shorter line is one run."""
    run = rf"(?s)(?=(.{{{SHINGLE_CHARS}}}|^.{{1,{SHINGLE_CHARS - 1}}}\z))."
    return F.sort_array(F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(run), F.lit(1)), lambda s: F.hash(s))))


def _with_bands(lines: DataFrame) -> DataFrame:
    """Add ``bands``: for each of ``BANDS`` marks on the circle of hash values, the next ``ROWS`` shingles, as one number."""
    marks = [k * 2**32 // BANDS - 2**31 for k in range(BANDS)]
    lines = lines.withColumn("_marked", F.sort_array(F.concat("shingles", F.array(*(F.lit(m).cast("int") for m in marks)))))
    circle = F.concat("shingles", F.slice("shingles", 1, ROWS))
    return lines.withColumn("_circle", circle).withColumn("bands", F.array(*(
        # the marks before this one are no shingles
        F.xxhash64(F.slice("_circle", (F.array_position("_marked", F.lit(m).cast("int")) - k).cast("int"), F.lit(ROWS)))
        for k, m in enumerate(marks)
    )))


def numbered_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, line_no, line, line_key)`` of every line that holds a word."""
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("line_key", F.xxhash64("line", F.lit(1)))


def _alike(a: str, b: str, shingles: Callable[[Column], Column], threshold: float) -> Column:
    """Whether two lines' shingle sets are similar; each set is made once."""
    def test(sets: Column) -> Column:
        common = F.size(F.array_intersect(sets["a"], sets["b"]))
        return common >= threshold * (F.size(sets["a"]) + F.size(sets["b"]) - common)

    return F.exists(F.array(F.struct(shingles(F.col(a)).alias("a"), shingles(F.col(b)).alias("b"))), test)


def _kept(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``; what is left of it, if little, is read by few tasks."""
    written = df.checkpoint()
    return written.coalesce(max(1, -(-written.count() // PARTITION_ROWS)))


def _links(members: DataFrame, lines: DataFrame, threshold: float, shingles: Callable[[Column], Column] = line_shingles) -> DataFrame:
    """``(src, dst)`` of similar lines among the ``members`` ``(band, line_key, size)`` of each band value.

    ``size`` is the number of a line's shingles; sets whose sizes differ too much
    can't be similar and are not compared. ``lines`` has each ``line_key`` with its ``line``. Texts travel to the comparison
    and shingles are made there, as a set takes several times the room of its text.
    """
    found, waiting, most = [], members, 1
    while not found or not waiting.isEmpty():
        leaders = waiting.groupBy("band", F.pmod("line_key", F.lit(most)).alias("_part")).agg(
            F.min(F.struct(F.col("line_key").alias("src"), F.col("size").alias("src_size"))).alias("leader")
        ).select("band", "leader.*")
        near = F.least("size", "src_size") >= threshold * F.greatest("size", "src_size")
        met = members.join(leaders, "band").where((F.col("line_key") != F.col("src")) & near).select("band", "src", F.col("line_key").alias("dst"))
        both = met.select("src", "dst").distinct().join(lines.select(F.col("line_key").alias("src"), F.col("line").alias("a")), "src").join(
            lines.select(F.col("line_key").alias("dst"), F.col("line").alias("b")), "dst"
        )
        links = _kept(both.where(_alike("a", "b", shingles, threshold)).select("src", "dst"))
        found.append(links)
        settled = met.join(links, ["src", "dst"], "left_semi").select("band", F.col("dst").alias("line_key")).unionByName(
            leaders.select("band", F.col("src").alias("line_key"))
        )
        waiting, most = _kept(waiting.join(settled, ["band", "line_key"], "left_anti")), most * MORE_LEADERS
    return _kept(reduce(DataFrame.unionByName, found).distinct())


def line_groups(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, line_no, first_doc_id, first_line_no, kept)`` for every line that holds a word.

    ``first_doc_id`` and ``first_line_no`` name the first line of its group and
    ``kept`` marks that line itself. Lines are compared as they stand, by case
    too. Lines without a word belong to no group and are left alone; null and
    empty texts have none. Rows that repeat an id and text share the verdicts
    of one. Other columns are ignored.

    Intermediate tables are checkpointed in the session's checkpoint folder.
    """
    lines = numbered_lines(docs, id_col, text_col)
    # equal lines have one key, and are one node from here on
    signed = _with_bands(lines.withColumn("shingles", line_shingles(F.col("line"))))
    bands = signed.select("line_key", F.size("shingles").alias("size"), F.explode(F.array_distinct("bands")).alias("band"))
    of_band = Window.partitionBy("band")
    shared = bands.withColumn("least", F.min("line_key").over(of_band)).withColumn("most", F.max("line_key").over(of_band)).where("least != most")
    members = _kept(shared.select("band", "line_key", "size").distinct())
    compared = lines.join(members.select("line_key").distinct(), "line_key", "left_semi").dropDuplicates(["line_key"]).select("line_key", "line")
    links = _links(members, compared.checkpoint(), threshold)
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(nodes, links).withColumnRenamed("node", "line_key")
    firsts = lines.groupBy("line_key").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    members = firsts.join(groups, "line_key", "left").withColumn("component", F.coalesce("component", "line_key"))
    group_firsts = members.groupBy("component").agg(F.min("first").alias("group_first"))
    verdicts = members.join(group_firsts, "component").select("line_key", "group_first")
    return lines.select("doc_id", "line_no", "line_key").join(verdicts, "line_key").select(
        "doc_id", "line_no", F.col("group_first.doc_id").alias("first_doc_id"), F.col("group_first.line_no").alias("first_line_no"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("first_doc_id")) & (F.col("line_no") == F.col("first_line_no")))


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every line but the first of each group taken out of its text.

    All rows and columns stay; a text whose lines all repeat earlier ones
    becomes empty, and a null text stays null. Different texts may share an id;
    rows that repeat an id and text are treated alike.
    """
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text"))
    docs = docs.withColumn("_row", row)
    gone = line_groups(docs, threshold, "_row", text_col).where(~F.col("kept")).groupBy(F.col("doc_id").alias("_gone_id")).agg(
        F.collect_set("line_no").alias("_gone")
    )
    rest = F.filter(F.split(F.col(text_col), "\n"), lambda _, at: ~F.array_contains("_gone", at))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.array_join(rest, "\n"))
    joined = docs.join(gone, F.col("_row") == F.col("_gone_id"), "left")
    return joined.withColumn(text_col, text).select(*(c for c in docs.columns if c != "_row"))
