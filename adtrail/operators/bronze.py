"""Landed text lines to the bronze table.

Input is a DataFrame of lines ``(file_path, line_no, line)`` (one row per
line of a landed file; ``sources.landed`` builds it from files) and the
listing of landed files. The steps:

1. choose the data files: listed paths ending in ``.tsv``, else ``.csv``;
2. check every data file's first line against the raw header (fail fast);
3. split the other lines on tabs and type the 22 fields, setting aside
   empty lines, lines without exactly 22 fields and unparsable numbers;
4. number accepted lines 1, 2, 3, ... in (file_path, line_no) order.

Numbering never sorts a whole file in one task: lines are cut into blocks
of at most ``block_lines`` consecutive line numbers, each block counts its
accepted lines, a running sum over the (small) block table gives each
block's offset, and lines are numbered within their block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

import re

from adtrail.functions.running import running_total
from adtrail.schemas import BRONZE_COLUMNS, RAW_COLUMNS, RAW_FIELDS

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DEFAULT_BLOCK_LINES = 1 << 20


class HeaderError(ValueError):
    """A data file does not start with the expected raw header."""


class NoDataFilesError(FileNotFoundError):
    """No listed file ends in ``.tsv`` or ``.csv``."""


def strip_one_cr(line: Column) -> Column:
    """Remove one trailing carriage return (CRLF-delivered lines)."""
    return F.regexp_replace(line, r"\r\z", "")


def data_file_paths(files: DataFrame) -> DataFrame:
    """Paths of the data files among the listed files.

    ``.tsv`` files when any exist, otherwise ``.csv`` files (still split on
    tabs); raises ``NoDataFilesError`` when there are neither. Decided on
    the file listing only, which is one row per file.
    """
    path = F.col("file_path")
    found = files.agg(
        F.count_if(path.endswith(".tsv")).alias("tsv"), F.count_if(path.endswith(".csv")).alias("csv")
    ).first()
    for ext in (".tsv", ".csv"):
        if found[ext[1:]] > 0:
            return files.where(path.endswith(ext)).select("file_path").distinct()
    raise NoDataFilesError("no landed file ends in '.tsv' or '.csv'")


def header_line(sep: str = "\t") -> str:
    """The header line naming the 22 raw columns, joined by ``sep``."""
    return sep.join(RAW_COLUMNS)


def check_headers(data_lines: DataFrame, sep: str = "\t", files: DataFrame | None = None) -> None:
    """Fail when any data file's first line is not the raw header.

    Only line 1 of each file is compared (a filter the Parquet scan can
    push down). ``files`` lists the data files, so that one without any line
    fails too; without it, the files are those that have lines. Only a handful of offending paths reach the driver, for
    the error message.
    """
    firsts = data_lines.where(F.col("line_no") == 1).select(
        "file_path", (strip_one_cr(F.col("line")) == F.lit(header_line(sep))).alias("ok")
    )
    present = (data_lines if files is None else files).select("file_path").distinct()
    bad = (
        present.join(firsts, "file_path", "left")
        .groupBy("file_path")
        .agg(F.coalesce(F.bool_and("ok"), F.lit(False)).alias("ok"))
        .where(~F.col("ok"))
        .select("file_path")
        .limit(5)
        .collect()
    )
    if bad:
        paths = ", ".join(r["file_path"] for r in bad)
        raise HeaderError(f"data files without the expected header line: {paths}")


def _field_checks(fields: Column) -> tuple[list[Column], Column]:
    """Typed values of the 22 fields and the first parse failure (or NULL)."""
    values, problems = [], []
    for i, (name, dtype) in enumerate(RAW_FIELDS):
        raw = F.get(fields, i)
        empty = raw == ""
        if isinstance(dtype, (LongType, IntegerType)):
            typed = raw.try_cast(dtype)
            ok = empty | (raw.rlike(WHOLE_NUMBER) & typed.isNotNull())
        elif isinstance(dtype, DoubleType):
            typed = raw.try_cast(dtype)
            ok = empty | (raw.rlike(DECIMAL_NUMBER) & typed.isNotNull())
        else:
            typed, ok = raw, F.lit(True)
        values.append(F.when(~empty, typed).alias(name))
        problems.append(F.when(~ok, F.lit(f"unparsable {name}")))
    return values, F.coalesce(*problems)


def parse_lines(data_lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Split on ``sep`` and type every non-header line; adds ``reason`` (NULL
    when accepted).

    Columns: file_path, line_no, reason, then the 22 raw columns.
    """
    text = strip_one_cr(F.col("line"))
    body = data_lines.where(F.col("line_no") != 1).select(
        "file_path", "line_no", text.alias("text")
    )
    fields = F.split(F.col("text"), re.escape(sep), -1)
    split = body.select("file_path", "line_no", "text", fields.alias("f"))
    values, problem = _field_checks(F.col("f"))
    reason = (
        F.when(F.col("text") == "", F.lit("empty line"))
        .when(
            F.size("f") != len(RAW_FIELDS),
            F.concat(F.lit(f"expected {len(RAW_FIELDS)} fields, got "), F.size("f").cast("string")),
        )
        .otherwise(problem)
    )
    # The parsed fields travel as one struct through a generator: a filter
    # on ``reason`` then stays above it instead of being pushed below and
    # re-splitting the line once per field.
    parsed = F.struct(reason.alias("reason"), *values)
    return split.select("file_path", "line_no", F.inline(F.array(parsed)))


def assign_impression_ids(
    accepted: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Prepend ``impression_id`` = 1, 2, 3, ... in (file_path, line_no) order.

    The block table has one row per file and block of ``block_lines`` line
    numbers; its running total is shared out over tasks and stored at once.
    Lines are numbered within their block by a window whose partitions hold
    at most ``block_lines`` rows.
    """
    keyed = accepted.withColumn("_block", F.floor(F.col("line_no") / block_lines))
    blocks = keyed.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_total(blocks, ["file_path", "_block"], "_n", "_offset").drop("_n")
    in_block = Window.partitionBy("file_path", "_block").orderBy("line_no")
    numbered = keyed.withColumn("_pos", F.row_number().over(in_block))
    # Both sides merge block by block; a broadcast could send a small file's lines through the driver.
    return numbered.join(offsets.hint("merge"), ["file_path", "_block"]).withColumn(
        "impression_id", (F.col("_offset") + F.col("_pos")).cast("long")
    ).drop("_block", "_pos", "_offset")


def parsed_data_lines(lines: DataFrame, files: DataFrame, sep: str = "\t") -> DataFrame:
    """The data files' lines, parsed, after the file choice and header check.

    Runs the data-file choice and the header check eagerly (they must stop
    the load); parsing stays lazy. Columns as in ``parse_lines``.
    """
    chosen = data_file_paths(files)
    data_lines = lines.join(chosen, "file_path", "left_semi")
    check_headers(data_lines, sep, chosen)
    return parse_lines(data_lines, sep)


def split_parsed(
    parsed: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES
) -> tuple[DataFrame, DataFrame]:
    """Bronze rows (numbered) and rejected lines from parsed lines."""
    accepted = parsed.where(F.col("reason").isNull()).drop("reason")
    bronze = assign_impression_ids(accepted, block_lines).select(*BRONZE_COLUMNS)
    rejects = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")
    return bronze, rejects


def bronze_from_lines(
    lines: DataFrame,
    files: DataFrame,
    block_lines: int = DEFAULT_BLOCK_LINES,
    sep: str = "\t",
) -> tuple[DataFrame, DataFrame]:
    """Bronze rows and rejected lines from landed lines and the file listing.

    Returns ``(bronze, rejects)``: bronze has the 23 bronze columns, rejects
    has ``file_path, line_no, reason``. ``sep`` is the field delimiter (tab
    for delivered logs; ``","`` reads comma-separated exports).
    """
    return split_parsed(parsed_data_lines(lines, files, sep), block_lines)
