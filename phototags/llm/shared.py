"""Helpers that several of the text operators use."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as ``spark.checkpoint.dir`` names it.

    A local session without that setting (a test, a laptop) gets a new temporary folder; a cluster is refused.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder: a lost executor then costs a re-read, not a re-run."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new folder among the checkpoints; later steps read the columns they need.

    The folder stays, like a checkpoint's, until whoever owns the checkpoint folder clears it.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text whose only white space is blanks, in lists from stretches of about ``size`` bytes."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def salt_of(column: str, salts: int) -> Column:
    """A number from 0 to ``salts`` - 1 by which the rows of one hot key are dealt to several tasks."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(salts)).cast("int")


def string_lists(batches: Iterable[pa.RecordBatch], column: str, rows: int = 256) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Small slices of Arrow batches, each with the texts of one column; a null text reads as empty."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, [text or "" for text in part.column(part.schema.get_field_index(column)).to_pylist()]
