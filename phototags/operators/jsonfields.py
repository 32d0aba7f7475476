"""Which fields JSON records hold, of which types, and where these depart from a declared schema."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE = "path string, type string, records long, first_seen long, last_seen long"
NAMES = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
DECLARED = {T.StringType: "string", T.BooleanType: "boolean", T.IntegerType: "integer", T.LongType: "integer", T.DoubleType: "decimal"}


class _Number(str):
    """A number as written, so that no size or precision is too much."""


class _Integer(_Number):
    pass


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON")


def fields_of(value: bytes | None) -> set[tuple[str, str]]:
    """The (path, type) pairs inside a JSON object; none if ``value`` is anything else."""
    try:
        top = json.loads((value or b"").decode("utf-8"), parse_int=_Integer, parse_float=_Number, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return set()
    found, left = set(), [(None, top)] if isinstance(top, dict) else []
    while left:
        path, holder = left.pop()
        inner = [(f"{path}[]", v) for v in holder] if isinstance(holder, list) else [(k if path is None else f"{path}.{k}", v) for k, v in holder.items()]
        for name, v in inner:
            kind = "integer" if isinstance(v, _Integer) else "decimal" if isinstance(v, _Number) else NAMES[type(v)]
            found.add((name.encode("utf-8", "replace").decode("utf-8"), kind))
            if isinstance(v, (dict, list)):
                left.append((name, v))
    return found


def profile_fields(records: DataFrame) -> DataFrame:
    """Per path and JSON type inside ``value``: how many records hold it, and the first and last ``timestamp``.

    Paths join names by dots, with ``[]`` for each array entered. Records that aren't a UTF-8 JSON object count nowhere;
    nor do those nested too deeply for Python's parser (thousands of levels). Each batch of rows is summed up where it lies.
    """

    def profile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            seen: dict[tuple[str, str], list[int]] = {}
            for value, at in zip(frame["value"], frame["at"]):
                for field in fields_of(value):
                    n, first, last = seen.get(field, (0, at, at))
                    seen[field] = [n + 1, min(first, at), max(last, at)]
            yield pd.DataFrame([(*field, *facts) for field, facts in seen.items()], columns=["path", "type", "records", "first_seen", "last_seen"])

    parts = records.select("value", F.unix_micros("timestamp").alias("at")).mapInPandas(profile, PROFILE)
    return parts.groupBy("path", "type").agg(
        F.sum("records").alias("records"), F.timestamp_micros(F.min("first_seen")).alias("first_seen"), F.timestamp_micros(F.max("last_seen")).alias("last_seen"))


def declared_fields(schema: T.DataType, path: str = "") -> list[tuple[str, str]]:
    """The (path, type) pairs that a schema declares, written as in a profile."""
    if isinstance(schema, T.StructType):
        own = [(path, "object")] if path else []
        return own + [pair for f in schema.fields for pair in declared_fields(f.dataType, f"{path}.{f.name}" if path else f.name)]
    if isinstance(schema, T.ArrayType):
        return [(path, "array"), *declared_fields(schema.elementType, f"{path}[]")]
    return [(path, DECLARED[type(schema)])]


def schema_departures(profile: DataFrame, schema: T.StructType) -> DataFrame:
    """The rows of a profile whose path the schema declares with another type (``declared``). Nulls fit any type."""
    declared = profile.sparkSession.createDataFrame(declared_fields(schema), "path string, declared string")
    return profile.join(F.broadcast(declared), "path").filter((F.col("type") != F.col("declared")) & (F.col("type") != "null"))
