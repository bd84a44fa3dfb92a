"""The staged request table: written whole, then read back by every metric.

Staging cuts the lineage between cleaning and reporting: metrics read the
stored copy, so a lost executor never forces the cleaning to run again.

Parquet (the default format) has no transaction log, so an overwrite is not
atomic: a reader that runs during the write may see a partial table.  Pass
``fmt="delta"`` where the Delta Lake package is installed to get an atomic
replace of data and schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _location(spark: SparkSession, path: str) -> str:
    """The full address of a path, without ``..``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return system.makeQualified(hadoop_path).toString().rstrip("/")


def _source_paths(df: DataFrame) -> list[str]:
    """The folders and files that the tables behind ``df`` were opened with:
    a few paths, however many files they hold."""
    kind = lambda x: x.getClass().getSimpleName()
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = [leaf.relation() for leaf in map(leaves.apply, range(leaves.size())) if kind(leaf) == "LogicalRelation"]
    roots = [relation.location().rootPaths() for relation in relations if kind(relation) == "HadoopFsRelation"]
    return [_location(df.sparkSession, paths.apply(i).toString()) for paths in roots for i in range(paths.size())]


def _reads_from(df: DataFrame, path: str) -> bool:
    target = _location(df.sparkSession, path)
    return any(f"{source}/".startswith(f"{target}/") or f"{target}/".startswith(f"{source}/") for source in _source_paths(df))


def stage_overwrite(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Write ``df`` as the staged table at ``path``, replacing data and schema.

    Every input split writes its own file (no ``coalesce``), so the write
    scales with the cluster.  ``partition_by`` (for example
    ``["request_date"]``) lays the table out in folders per value, so metrics
    filtered on that column read only matching folders; the partition columns
    then come last when the table is read back.  Refuses a path that ``df``
    itself reads from.
    """
    if _reads_from(df, path):
        raise ValueError(f"staging path {path!r} is also an input of the table being staged")
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)


def stage_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the staged table back, with its stored column names and types."""
    return spark.read.format(fmt).load(path)
