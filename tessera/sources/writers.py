"""Result files: headerless CSV lines, replacing earlier output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import add_rank

_NEEDS_QUOTES = r'["\r\n]|^\s|\s$|'


def csv_field(c: Column | str, sep: str = ",") -> Column:
    """CSV text of one value: quoted, with quotes doubled, when it holds the separator,
    a quote, a line break or edge white space; as is otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(_NEEDS_QUOTES + sep), quoted).otherwise(F.coalesce(text, F.lit("")))


def csv_line(*cols: Column | str, sep: str = ",") -> Column:
    """One CSV line (no line break) from the given columns."""
    return F.concat_ws(sep, *[csv_field(c, sep) for c in cols])


def write_csv(df: DataFrame, path: str, columns: list[str], *, order_by: list[Column | str] | None = None) -> None:
    """Write ``columns`` of ``df`` as headerless CSV lines at ``path``, replacing earlier output.

    With ``order_by`` the rows are range-sorted, so part files follow one
    another in that order and each is sorted; no single task sorts everything.
    """
    out = df.select(csv_line(*columns).alias("value"), *(order_by or []))
    if order_by:
        out = out.orderBy(*order_by)
    out.select("value").write.mode("overwrite").text(path)


def read_back_rows(spark: SparkSession, path: str, schema: str, *, sep: str = ",") -> DataFrame:
    """The rows of a written result with their number, in written order, as (line_no, columns of ``schema``).

    Quoted fields may hold any character, line breaks included, so each part
    file is read by one task.
    """
    raw = spark.read.schema(schema).csv(path, sep=sep, multiLine=True, escape='"', lineSep="\n")
    placed = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_pos"))
    return add_rank(placed, [F.col("_file"), F.col("_pos")], "line_no").select("line_no", *raw.columns)


def read_back_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a written result, in written order, as (line_no, line).

    Part files are ordered by name, the splits of one file by their start
    offset, and lines within a split by their position in its scan, so the
    numbering holds when a large part file is read by several tasks.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    ranked = add_rank(raw, [F.col("_file"), F.col("_start"), F.col("_pos")], "line_no")
    return ranked.select("line_no", "line")
