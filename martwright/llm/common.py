"""What the corpus operators share: stored intermediate tables, shared files, words."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.plans.workspace import run_folder

#: The ASCII white space that separates words.
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh shared folder and read again: computed once, whatever becomes of executors."""
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def utf8(text: str) -> Column:
    """A text column as bytes, null as empty: Python tasks then get it without decoding."""
    return F.coalesce(F.col(text).cast("binary"), F.lit(b""))


def shared_files(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path behind a folder's URI, for tasks that write files of their own format."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return fs.FileSystem.from_uri(folder)


def write_file(folder: str, name: str, parts: Iterable[bytes]) -> str:
    """Write one file under a name no other attempt of the task uses; return that name.

    Readers find files through the table of names the tasks return, so what a
    failed attempt leaves behind is never read.
    """
    files, path = shared_files(folder)
    files.create_dir(path, recursive=True)
    name = f"{name}-{uuid.uuid4().hex[:12]}"
    with files.open_output_stream(f"{path}/{name}") as out:
        for part in parts:
            out.write(part)
    return name


def read_file(folder: str, name: str) -> bytes:
    files, path = shared_files(folder)
    with files.open_input_stream(f"{path}/{name}") as source:
        return source.read()


def rows_of(batches: Iterable[pa.RecordBatch], size: int = 512) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples; only ``size`` rows at a time are held as Python objects beside their batch."""
    for batch in batches:
        for at in range(0, len(batch), size):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, size).columns), strict=True)


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Tuples as Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def most_counted(counts: DataFrame, column: str, rows: int) -> DataFrame:
    """The rows whose count reaches a threshold, chosen so that there are at most ``rows`` of them."""
    level = F.floor(8 * F.log2(column))
    taken, least = 0, None
    for found in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # 8 rows a doubling
        taken += found["count"]
        if taken > rows:
            break
        least = found["level"]
    return counts.filter(level >= least if least is not None else F.lit(False))
