"""Column profiles, and dropping of sparse or near-constant columns.

Counting plan.  Exact distinct counts of many columns come from one pass:
every row is unpivoted into ``(column, value)`` pairs, which are counted per
pair (map-side partial counts first, so a value held by a third of the rows
leaves each task as one row), then per column.  That gives rows, NULLs and
distinct values of every column at once and is several times cheaper than
one ``count(DISTINCT c)`` per column, which makes Spark copy every row once
per column.  NULL counts alone, and numeric mean/max/min, come from a plain
single-pass aggregate.  The result is one row per column, so only that small
table is ever brought to the driver (to decide what to drop).

Values are compared through a text key that is exact for each type:
strings as they are, numbers, dates and times by their canonical text
(``-0.0`` taken as ``0.0``, as Spark's grouping does), binary as base64 and
nested values as JSON.

Percentages are ``100 x count / rows``, unrounded, and NULL for a table
with no rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

def _col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns of ``df``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def value_key(df: DataFrame, name: str) -> Column:
    """Text that is equal for two values exactly when Spark groups them
    together."""
    c = _col(name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.FloatType | T.DoubleType):
        return F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c).cast("string")
    if isinstance(dtype, T.BinaryType):
        return F.base64(c)
    if isinstance(dtype, T.ArrayType | T.MapType | T.StructType):
        return F.when(c.isNotNull(), F.to_json(F.array(c)))
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("string")  # text would merge the two passes of a repeated hour
    return c.cast("string")


def _seeds(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One zero-count row per column, so that every column gets a result row
    even when the table is empty."""
    spark = df.sparkSession
    return spark.createDataFrame(
        [(i, None, 0) for i in range(len(names))], "column_index int, value string, n bigint"
    )


def _value_counts(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``column_index, rows, null_count, distinct_count`` from one pass."""
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("column_index"), value_key(df, n).alias("value"))
                    for i, n in enumerate(names)
                ]
            )
        )
    )
    per_value = pairs.groupBy("column_index", "value").agg(F.count(F.lit(1)).alias("n"))
    per_value = per_value.unionByName(_seeds(df, names))
    return per_value.groupBy("column_index").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count(F.when(F.col("n") > 0, F.col("value"))).alias("distinct_count"),
    )


def _plain_stats(df: DataFrame, names: Sequence[str], numeric_names: set[str]) -> DataFrame:
    """``column_index, rows, null_count, mean_value, max_value, min_value``
    from one aggregate with no shuffle of rows."""
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(names):
        c = _col(name)
        aggregates.append(F.count(c).alias(f"nn{i}"))
        if name in numeric_names:
            aggregates += [
                F.avg(c.cast("double")).alias(f"mean{i}"),
                F.max(c).cast("double").alias(f"max{i}"),
                F.min(c).cast("double").alias(f"min{i}"),
            ]
    wide = df.agg(*aggregates)

    def maybe(i: int, prefix: str) -> Column:
        field = f"{prefix}{i}"
        return F.col(field) if field in wide.columns else F.lit(None).cast("double")

    entries = [
        F.struct(
            F.lit(i).alias("column_index"),
            F.col("rows").alias("rows"),
            (F.col("rows") - F.col(f"nn{i}")).alias("null_count"),
            maybe(i, "mean").alias("mean_value"),
            maybe(i, "max").alias("max_value"),
            maybe(i, "min").alias("min_value"),
        )
        for i in range(len(names))
    ]
    return wide.select(F.inline(F.array(*entries)))


def column_statistics(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    distinct: bool = True,
    numeric: bool = True,
) -> DataFrame:
    """One row per column: ``ordinal, column_name, rows, null_count,
    distinct_count, mean_value, max_value, min_value``.

    ``ordinal`` is the 1-based position in ``df``'s schema.  ``distinct_count``
    counts distinct non-NULL values (NULL when ``distinct`` is false); the
    numeric statistics ignore NULLs and are NULL for non-numeric columns or
    when ``numeric`` is false.
    """
    names = list(df.columns) if columns is None else list(columns)
    position = {name: i + 1 for i, name in enumerate(df.columns)}
    numeric_names = set(numeric_columns(df)) & set(names) if numeric else set()
    labels = F.array(*[F.lit(n) for n in names])
    ordinals = F.array(*[F.lit(position[n]) for n in names])

    if distinct:
        counts = _value_counts(df, names)
        if numeric_names:
            numbers = _plain_stats(df, [n for n in names if n in numeric_names], numeric_names)
            index = F.array(*[F.lit(names.index(n)) for n in names if n in numeric_names])
            numbers = numbers.select(
                F.get(index, F.col("column_index")).alias("column_index"), "mean_value", "max_value", "min_value"
            )
        else:
            numbers = None
        stats = counts.select(
            "column_index", "rows", "null_count", "distinct_count",
            *[F.lit(None).cast("double").alias(c) for c in ("mean_value", "max_value", "min_value")],
        )
        if numbers is not None:
            filler = [F.lit(None).cast("bigint").alias(c) for c in ("rows", "null_count", "distinct_count")]
            stats = stats.unionByName(numbers.select("column_index", *filler, "mean_value", "max_value", "min_value"))
            stats = stats.groupBy("column_index").agg(
                *[
                    F.max(c).alias(c)
                    for c in ("rows", "null_count", "distinct_count", "mean_value", "max_value", "min_value")
                ]
            )
    else:
        stats = _plain_stats(df, names, numeric_names).select(
            "column_index", "rows", "null_count", F.lit(None).cast("bigint").alias("distinct_count"),
            "mean_value", "max_value", "min_value",
        )
    return stats.select(
        F.get(ordinals, F.col("column_index")).alias("ordinal"),
        F.get(labels, F.col("column_index")).alias("column_name"),
        "rows",
        "null_count",
        "distinct_count",
        "mean_value",
        "max_value",
        "min_value",
    )


def _pct(count: Column) -> Column:
    return F.try_divide(count.cast("double") * F.lit(100.0), F.col("rows").cast("double"))


def profile_nulls(df: DataFrame) -> DataFrame:
    """``column_name, null_count, null_pct`` for every column."""
    stats = column_statistics(df, distinct=False, numeric=False)
    return stats.select("column_name", "null_count", _pct(F.col("null_count")).alias("null_pct"))


def profile_distinct(df: DataFrame) -> DataFrame:
    """``column_name, distinct_count, distinct_pct`` for every column."""
    stats = column_statistics(df, numeric=False)
    return stats.select("column_name", "distinct_count", _pct(F.col("distinct_count")).alias("distinct_pct"))


def profile_numeric(df: DataFrame) -> DataFrame:
    """``column_name, mean_value, max_value, min_value`` for each numeric column."""
    names = numeric_columns(df)
    stats = column_statistics(df, columns=names, distinct=False)
    return stats.select("column_name", "mean_value", "max_value", "min_value")


def profile_columns(df: DataFrame) -> DataFrame:
    """Full profile: NULLs, distinct values and, for numeric columns, mean,
    maximum and minimum."""
    stats = column_statistics(df)
    return stats.select(
        "column_name",
        "null_count",
        _pct(F.col("null_count")).alias("null_pct"),
        "distinct_count",
        _pct(F.col("distinct_count")).alias("distinct_pct"),
        "mean_value",
        "max_value",
        "min_value",
    )


@dataclass
class ColumnDrop:
    """Result of a column-dropping operator.

    ``table`` is the input without the dropped columns, ``dropped`` their
    names in schema order, and ``decisions`` the per-column statistics with a
    ``dropped`` flag (one row per column).
    """

    table: DataFrame
    dropped: list[str]
    decisions: DataFrame


def _null_pct(row) -> float | None:
    return None if not row.rows else row.null_count * 100.0 / row.rows


def _distinct_pct(row) -> float | None:
    return None if not row.rows else row.distinct_count * 100.0 / row.rows


def _value_count(row) -> int:
    if not row.rows:
        return 0
    return row.distinct_count + (1 if row.null_count > 0 else 0)


def _is_sparse(row, max_null_pct: float, keep: set[str]) -> bool:
    pct = _null_pct(row)
    return row.column_name not in keep and pct is not None and pct > max_null_pct


def _is_low_cardinality(row, min_unique_values: int, keep: set[str]) -> bool:
    return row.column_name not in keep and bool(row.rows) and _value_count(row) <= min_unique_values


def _collect(stats: DataFrame) -> list:
    """The per-column statistics, one small row per column, in schema order."""
    return sorted(stats.collect(), key=lambda r: r.ordinal)


def drop_sparse_columns(df: DataFrame, max_null_pct: float, keep: Iterable[str] = ()) -> ColumnDrop:
    """Drop columns whose NULL percentage (0-100) is strictly above
    ``max_null_pct``; columns in ``keep`` are never dropped.  Only real NULLs
    count.  An empty table drops nothing."""
    keep = set(keep)
    rows = _collect(column_statistics(df, distinct=False, numeric=False))
    decided = [(r.column_name, r.ordinal, _null_pct(r), _is_sparse(r, max_null_pct, keep)) for r in rows]
    decisions = df.sparkSession.createDataFrame(
        decided, "column_name string, ordinal int, null_pct double, dropped boolean"
    )
    dropped = [name for name, _, _, flag in decided if flag]
    return ColumnDrop(df.drop(*dropped), dropped, decisions)


def drop_low_cardinality_columns(df: DataFrame, min_unique_values: int, keep: Iterable[str] = ()) -> ColumnDrop:
    """Drop columns with at most ``min_unique_values`` distinct values, NULL
    counting as one value; columns in ``keep`` are never dropped.  An empty
    table drops nothing."""
    keep = set(keep)
    rows = _collect(column_statistics(df, numeric=False))
    decided = [
        (r.column_name, r.ordinal, _value_count(r), _is_low_cardinality(r, min_unique_values, keep)) for r in rows
    ]
    decisions = df.sparkSession.createDataFrame(
        decided, "column_name string, ordinal int, value_count bigint, dropped boolean"
    )
    dropped = [name for name, _, _, flag in decided if flag]
    return ColumnDrop(df.drop(*dropped), dropped, decisions)


@dataclass
class Screening:
    """Result of :func:`screen_columns`."""

    table: DataFrame
    dropped_sparse: list[str]
    dropped_low_cardinality: list[str]
    profile: DataFrame
    source_columns: list[str]

    @property
    def dropped(self) -> list[str]:
        """All dropped names, in schema order."""
        names = set(self.dropped_sparse) | set(self.dropped_low_cardinality)
        return [c for c in self.source_columns if c in names]


def screen_columns(
    df: DataFrame,
    max_null_pct: float = 0.95,
    min_unique_values: int = 5,
    keep: Iterable[str] = (),
) -> Screening:
    """Drop sparse columns, then near-constant ones, and profile the rest.

    Both rules and the profile come from one pass over ``df``; a column's
    statistics do not depend on which other columns were dropped, so the
    second rule simply looks at the columns the first one left.
    """
    keep = set(keep)
    rows = _collect(column_statistics(df, numeric=False))
    sparse = [r.column_name for r in rows if _is_sparse(r, max_null_pct, keep)]
    low = [
        r.column_name
        for r in rows
        if r.column_name not in sparse and _is_low_cardinality(r, min_unique_values, keep)
    ]
    remaining = [r for r in rows if r.column_name not in set(sparse) | set(low)]
    profile = df.sparkSession.createDataFrame(
        [(r.column_name, r.null_count, _null_pct(r), r.distinct_count, _distinct_pct(r)) for r in remaining],
        "column_name string, null_count bigint, null_pct double, distinct_count bigint, distinct_pct double",
    )
    table = df.select(*[_col(r.column_name) for r in remaining])
    return Screening(table, sparse, low, profile, list(df.columns))
