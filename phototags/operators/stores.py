"""Tables written in the format that a caller names, without loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("parquet", "orc", "json", "csv")
#: Quotes are doubled, as other CSV readers expect, so that a backslash is an ordinary character. A null's sign is neither JSON nor Base64.
CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\\N"}


def _checked(fmt: str) -> str:
    if fmt not in FORMATS:
        raise ValueError(f"unknown table format {fmt!r}; choose one of {', '.join(FORMATS)}")
    return fmt


def _one_line_base64(column: str) -> Column:
    return F.translate(F.base64(column), "\r\n", "")


def write_table(df: DataFrame, path: str, fmt: str, options: dict[str, str] | None = None) -> None:
    """Write a flat table, replacing what the folder held.

    CSV can't tell null from empty text or hold every line break. There, a text is written as a JSON list of one
    string, and bytes as Base64. JSON files hold bytes as Base64 too.
    """
    if _checked(fmt) == "csv":
        as_text = {T.StringType(): lambda c: F.to_json(F.array(c), {"ignoreNullFields": "false"}), T.BinaryType(): _one_line_base64}
        df = df.select(*[as_text.get(f.dataType, F.col)(f.name).alias(f.name) for f in df.schema])
        options = CSV_OPTIONS | (options or {})
    df.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)


def read_table(spark: SparkSession, path: str, fmt: str, schema: T.StructType, options: dict[str, str] | None = None) -> DataFrame:
    """The table that ``write_table`` wrote, with its first schema."""
    if _checked(fmt) != "csv":
        return spark.read.format(fmt).options(**(options or {})).schema(schema).load(path)
    texts = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BinaryType) else f.dataType) for f in schema])
    back = {T.StringType(): lambda c: F.get(F.from_json(c, "array<string>"), 0), T.BinaryType(): F.unbase64}
    rows = spark.read.options(**CSV_OPTIONS | (options or {})).schema(texts).csv(path)
    return rows.select(*[back.get(f.dataType, F.col)(f.name).alias(f.name) for f in schema])
