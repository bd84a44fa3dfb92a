"""ZIP archives of access logs, stored one archive per row.

Spark has no ZIP source, so one small Arrow function unpacks archives inside
the tasks: each task streams the members of its archives in fixed-size
chunks and emits them as blocks of text, cut at line ends.  Everything after
that -- cutting blocks into lines, dropping blank lines and splitting fields --
is done by built-in expressions.  Unpacked blocks are stored, so that every archive is
decompressed once.  One archive cannot be split; archives are spread over the
tasks, and Spark caps its Arrow input batches in bytes, so a task holds at most
a few archives in memory at once.

An archive that is not a complete, readable ZIP file, or that has a member
whose data fails its checksum, is unreadable: it contributes no lines and is
reported by name, and the other archives are read on.
"""

from __future__ import annotations

import hashlib
import io
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.lines import is_blank, split_fields
from loglens.schema import RAW_FIELDS

UNPACKED_SCHEMA = (
    "archive_id string, archive_name string, received_at timestamp_ntz, "
    "member_name string, first_line bigint, text string, error string"
)
UNREADABLE_SCHEMA = "archive_name string, received_at timestamp_ntz, error string"

# The unpacking functions run in Python workers; shipping this module's code
# with them means the workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 4 << 20


def archive_error(content: bytes | memoryview) -> str | None:
    """Why an archive cannot be read back intact, or None when it can."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            broken = archive.testzip()
            if broken is not None:
                return f"bad member {broken}"
    except Exception as exc:  # every failure means "cannot be opened"
        return f"{type(exc).__name__}: {exc}"
    return None


def member_blocks(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[tuple[int, str]]:
    """The text of one member in blocks of whole lines, decoded as UTF-8, each
    with the number of its first line and without its last line end."""
    line_no = 1
    carry = b""
    with archive.open(info) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            block, end, rest = chunk.rpartition(b"\n")
            if not end:
                carry += chunk
                continue
            block = carry + block
            yield line_no, block.decode("utf-8", errors="replace")
            line_no += block.count(b"\n") + 1
            carry = rest
    if carry:
        yield line_no, carry.decode("utf-8", errors="replace")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.string(), pa.timestamp("us"), pa.string(), pa.int64(), pa.string(), pa.string()]
    names = [field.split()[0] for field in UNPACKED_SCHEMA.split(", ")]

    def row(*values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types, strict=True)], names)

    for batch in batches:
        for name, received_at, content in zip(*batch.columns, strict=True):
            about = (name.as_py(), received_at.as_py())
            if not content.is_valid:
                yield row(None, *about, None, None, None, "no content")
                continue
            data = content.as_buffer()
            archive_id = hashlib.sha256(data).hexdigest()
            try:
                with zipfile.ZipFile(io.BytesIO(data)) as archive:
                    for info in archive.infolist():
                        if not info.is_dir():
                            for first_line, text in member_blocks(archive, info):
                                yield row(archive_id, *about, info.filename, first_line, text, None)
            except Exception as exc:  # every failure means "cannot be opened"
                yield row(archive_id, *about, None, None, None, f"{type(exc).__name__}: {exc}")


def _spread(archives: DataFrame, partitions: int | None) -> DataFrame:
    """Spreads archives over tasks by name, as many as other shuffles have
    unless ``partitions`` says otherwise: unpacking costs far more than moving
    the compressed bytes, and a few input splits can hold many archives."""
    count = partitions or int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(count, "archive_name")


def unpack_archives(archives: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Writes the members of all archives to ``path``, as blocks of whole
    lines, and returns that table.  An archive found to be unreadable also has
    a row with its ``error``."""
    source = _spread(archives.select("archive_name", "received_at", "content"), partitions)
    source.mapInArrow(_unpack, UNPACKED_SCHEMA).write.mode("overwrite").parquet(path)
    return archives.sparkSession.read.schema(UNPACKED_SCHEMA).parquet(path)


def archive_lines(unpacked: DataFrame) -> DataFrame:
    """``archive_name, member_name, line_no, line`` for every line of every
    file member of every readable archive (blank lines included)."""
    failed = unpacked.where("error IS NOT NULL").select("archive_id")
    blocks = unpacked.where("error IS NULL").join(failed, "archive_id", "left_anti")
    cut = F.posexplode(F.split("text", "\n")).alias("position", "line")
    return blocks.select("archive_name", "member_name", "first_line", cut).select(
        "archive_name",
        "member_name",
        (F.col("first_line") + F.col("position")).alias("line_no"),
        F.regexp_replace("line", r"\r\z", "").alias("line"),
    )


def scan_zipped_logs(unpacked: DataFrame) -> DataFrame:
    """Every non-blank line of every readable archive, split into the eight
    raw fields, keyed by ``archive_name, member_name, line_no``."""
    line = F.col("line")
    return split_fields(
        archive_lines(unpacked).where(~is_blank(line)), "line", RAW_FIELDS, keep=("archive_name", "member_name", "line_no")
    )


def _find_unreadable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("archive_name", pa.string()), ("received_at", pa.timestamp("us")), ("error", pa.string())]
    )
    for batch in batches:
        names, stamps, contents = batch.column(0), batch.column(1), batch.column(2)
        found = {"archive_name": [], "received_at": [], "error": []}
        for i in range(batch.num_rows):
            error = "no content" if not contents[i].is_valid else archive_error(contents[i].as_buffer())
            if error is not None:
                found["archive_name"].append(names[i].as_py())
                found["received_at"].append(stamps[i].as_py())
                found["error"].append(error)
        yield pa.RecordBatch.from_pydict(found, schema=schema)


def unreadable_archives(archives: DataFrame, partitions: int | None = None) -> DataFrame:
    """``archive_name, received_at, error`` for each archive that cannot be
    opened or read back intact, without storing what the others hold."""
    return _spread(archives.select("archive_name", "received_at", "content"), partitions).mapInArrow(
        _find_unreadable, UNREADABLE_SCHEMA
    )
