"""Running Python over the texts of a table, and storing tables between steps."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loglens.plans.workspace import run_dir

#: Bytes of a stored table that a task gathers in memory before it writes them.
ROW_GROUP = 32 << 20
_shipped: set[str] = set()


class Remembered(dict):
    """What ``compute`` makes of each key, remembered for up to ``size`` keys.

    In running text most different words occur once.  So when half of the room
    is taken, a key is only kept once it is asked for again.  ``seen`` marks the
    places of keys that came before; where two keys share a place, one of them
    is kept earlier, and nothing else.
    """

    def __init__(self, compute: Callable[[str], bytes], size: int):
        super().__init__()
        self.compute, self.size, self.seen = compute, size, bytearray(1 << 24)

    def __missing__(self, key: str) -> bytes:
        found = self.compute(key)
        if len(key) < 64:
            if len(self) >= self.size:
                self.clear()
                self.seen = bytearray(1 << 24)
            place = hash(key) & 0xFFFFFF
            if 2 * len(self) < self.size or self.seen[place]:
                self[key] = found
            self.seen[place] = 1
        return found


def ship_package(spark: SparkSession) -> None:
    """Sends this package's source to the executors, once per application, so
    that their Python workers need no installed copy."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    if package.is_dir():
        archive = Path(tempfile.mkdtemp(prefix="loglens-source-")) / "loglens_source.zip"
        with zipfile.ZipFile(archive, "w") as stored:
            for file in sorted(package.rglob("*.py")):
                stored.write(file, file.relative_to(package.parent))
        context.addPyFile(str(archive))
    _shipped.add(context.applicationId)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to the shared folder and reads it back: later steps
    start from the files, also when executors are lost."""
    path = f"{run_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(
    docs: DataFrame, text_column: str, keep: list[str], added: str, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """The ``keep`` columns and those that ``compute`` makes of the texts.

    ``compute`` gets the texts of one Arrow batch (bounded in rows and bytes
    by Spark) and returns one array for each column in ``added``.  Rows stay
    in their partitions.
    """
    ship_package(docs.sparkSession)
    source = docs.select(*keep, *([] if text_column in keep else [text_column]))
    at, kept = source.columns.index(text_column), len(keep)
    schema = StructType([*docs.select(*keep).schema.fields, *StructType.fromDDL(added).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [*batch.columns[:kept], *compute(batch.column(at))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return source.mapInArrow(run, schema)
