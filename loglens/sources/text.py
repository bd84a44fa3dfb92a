"""Reading access-log text into the eight positional string fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.lines import is_blank, split_fields
from loglens.schema import RAW_FIELDS


def parse_lines(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Split a table of log lines into the raw fields.

    ``keep`` names columns carried through in front of the fields (for
    example ``file_name`` and ``line_no``).  Empty and white-space-only lines
    give no row; every other line gives exactly one, replayed copies included.
    The schema is fixed whatever the first line holds.
    """
    line = F.col(line_col)
    return split_fields(lines.where(~is_blank(line)), line_col, RAW_FIELDS, keep=keep)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table of log lines (``file_name, line_no, line``)."""
    return spark.read.parquet(path)


def scan_access_log(spark: SparkSession, lines_path: str) -> DataFrame:
    """Raw fields of every non-blank line of a stored table of log lines."""
    return parse_lines(read_log_lines(spark, lines_path), keep=("file_name", "line_no"))


def read_log_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw fields of plain or compressed (``.gz``, ``.bz2``) log text files.

    Lines are cut at LF only (a CR before it is dropped by the split rule, a
    CR elsewhere stays in the line).  Plain and ``.bz2`` files are split
    across tasks by Spark's text source; a ``.gz`` file is read by one task,
    so many gzip files parallelise and one huge one does not.
    ``file_name`` comes from the file metadata.  A missing path raises.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    text = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )
    return parse_lines(text, keep=("file_name",))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path, in any store that Spark reads, is a folder."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system.getFileStatus(hadoop_path).isDirectory()
