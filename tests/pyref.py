"""A plain-Python reading of the message log, independent of the Spark code."""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _created(text):
    try:
        return dt.datetime.strptime(text[4:], "%b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).replace(tzinfo=None)
    except Exception:
        return None


def parse(record: dict) -> dict:
    """The record with its reject reason and, for valid posts, the fields read."""
    out = {k: record[k] for k in ("topic", "partition", "offset", "timestamp")}
    out["timestamp"] = out["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
    out["error"] = None
    try:
        obj = json.loads(record["value"].decode("utf-8"))
    except Exception:
        out["error"] = "bad_json"
        return out
    if not isinstance(obj, dict):
        out["error"] = "bad_json"
        return out
    ident = obj.get("id")
    if ident is not None and (isinstance(ident, bool) or not isinstance(ident, int) or abs(ident) >= 2**63):
        out["error"] = "bad_json"
        return out
    user = obj.get("user") if isinstance(obj.get("user"), dict) else {}
    if ident is None or obj.get("id_str") is None or "text" not in obj or user.get("screen_name") is None:
        out["error"] = "missing_field"
        return out
    ents = obj.get("entities") if isinstance(obj.get("entities"), dict) else {}
    media = ents.get("media") if isinstance(ents.get("media"), list) else []
    if not media:
        out["error"] = "no_media"
    first = media[0] if media and isinstance(media[0], dict) else {}
    out.update(
        key=str(ident),
        text=obj.get("text"),
        screen_name=user.get("screen_name"),
        user_id=user.get("id"),
        media_url=first.get("media_url"),
        media_count=len(media),
        created_at=_created(obj.get("created_at") or ""),
        lang=obj.get("lang"),
    )
    return out


def records(folder: str) -> list[dict]:
    return [parse(r) for r in load(folder, "post_messages")]


def valid(rows: list[dict]) -> list[dict]:
    return [r for r in rows if r["error"] in (None, "no_media")]


def distinct(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def order(r):
    return (r["timestamp"], r["partition"], r["offset"])
