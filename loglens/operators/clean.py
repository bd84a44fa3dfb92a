"""From raw positional log fields to the typed request table.

``clean_access_log`` is a single ``select`` of built-in expressions: no row
is removed, nothing is shuffled, and the whole step fuses with the scan in
one whole-stage-codegen span.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.fields import (
    extract_bracketed,
    integer_of_trimmed,
    parse_log_date,
    route_of,
    strict_integer,
    time_of_stamp_pieces,
    weekday_label,
)
from loglens.schema import RAW_FIELDS, STAGED_SCHEMA, UNUSED_RAW_FIELDS, WEEKDAY_LABELS


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def name_log_fields(df: DataFrame) -> DataFrame:
    """Name positional CSV columns (``_c0`` .. ``_c7``) and drop the user and
    offset fields.  Other columns pass through unchanged; missing ones are
    ignored."""
    positional = {f"_c{i}": name for i, name in enumerate(RAW_FIELDS)}
    renames = {old: new for old, new in positional.items() if old in df.columns}
    if renames:
        df = df.withColumnsRenamed(renames)
    return df.drop(*UNUSED_RAW_FIELDS)


def convert_column(
    df: DataFrame, name: str, convert: Callable[[Column], Column], prefix: str = "trat_"
) -> DataFrame:
    """Replace column ``name`` by ``convert(name)`` called ``prefix + base``.

    ``base`` is ``name`` without a leading ``raw_``.  The converted column comes
    last; the raw column, and an earlier column of the new name, are gone.
    """
    if name not in df.columns:
        raise ValueError(f"no column {name!r}")
    base = name[len("raw_"):] if name.startswith("raw_") else name
    out = prefix + base
    return df.select(*[_col(c) for c in df.columns if c not in (name, out)], convert(_col(name)).alias(out))


def cast_response_bytes(df: DataFrame, column: str = "response_bytes", dtype: str = "bigint") -> DataFrame:
    """Make the response size numeric: ``-`` and any non-integer text are NULL."""
    return df.withColumn(column, strict_integer(_col(column), dtype))


def clean_access_log(
    df: DataFrame, labels: Sequence[str] = WEEKDAY_LABELS, keep: Sequence[str] = ()
) -> DataFrame:
    """Typed request table from the raw fields, one output row per input row.

    Input needs ``client_ip, stamp, request, status, response_bytes``; other
    columns are dropped, except ``keep`` (for example a line key), which is
    passed through in front.  The other columns are exactly the staged schema.

    The work is a chain of projections: the request and the stamp are cut
    once, and intermediate values (the target, the date text) are computed
    once and read by the next projection, so conditional expressions never
    evaluate them again.
    """
    carried = [_col(c) for c in keep]
    pieces = df.select(
        *carried,
        _col("client_ip").cast("string").alias("client_ip"),
        F.trim(_col("status")).alias("_status"),
        F.trim(_col("response_bytes")).alias("_size"),
        F.split(_col("request"), " ").alias("_request"),
        F.split(_col("stamp"), ":").alias("_stamp"),
    )
    parts = pieces.select(
        *carried,
        "client_ip",
        integer_of_trimmed(F.col("_status"), "int").alias("status"),
        integer_of_trimmed(F.col("_size"), "bigint").alias("response_bytes"),
        F.get(F.col("_request"), 0).alias("method"),
        F.get(F.col("_request"), 1).alias("_target"),
        extract_bracketed(F.get(F.col("_stamp"), 0)).alias("_date_text"),
        time_of_stamp_pieces(F.col("_stamp")).alias("request_time"),
    )
    dated = parts.select(
        *carried,
        "client_ip",
        "status",
        "response_bytes",
        "method",
        route_of(F.col("_target")).alias("route"),
        parse_log_date(F.col("_date_text")).alias("request_date"),
        "request_time",
    )
    staged = dated.select(
        *carried,
        *[c for c in STAGED_SCHEMA.fieldNames() if c != "weekday"],
        weekday_label(F.col("request_date"), labels).alias("weekday"),
    )
    return staged.select(*carried, *[F.col(f.name).cast(f.dataType) for f in STAGED_SCHEMA.fields])
