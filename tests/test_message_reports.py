"""Message-level reports against a plain-Python reading of the same log."""

import collections
import datetime as dt
import ipaddress
import os

import pytest

from phototags.plans import messages
from tests import pyref
from tests.compare import normalized, spark_rows
from tests.conftest import data_root

FOLDERS = ["sf0.001", "odd"]


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root()), name)
    return path


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return _folder(request.param)


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def test_parse_errors_match(spark, folder):
    want = {(r["topic"], r["partition"], r["offset"]): r["error"] for r in pyref.distinct(pyref.records(folder))}
    got = {(r.topic, r.partition, r.offset): r.error for r in messages.parse_post_json(spark, folder).collect()}
    assert got == want


def test_hourly_post_volume_records_and_valid(spark, folder):
    rows = pyref.distinct(pyref.records(folder))
    want = collections.defaultdict(lambda: [0, 0])
    for r in rows:
        want[_hour(r["timestamp"])][0] += 1
        want[_hour(r["timestamp"])][1] += r["error"] in (None, "no_media")
    got = {r.hour: [r.records, r.valid] for r in messages.hourly_post_volume(spark, folder).collect()}
    assert got == dict(want)


def test_latest_post_versions(spark, folder):
    rows = pyref.valid(pyref.records(folder))
    by_key = collections.defaultdict(list)
    for r in rows:
        by_key[r["key"]].append(r)
    want = []
    for key, rs in by_key.items():
        last = max(rs, key=pyref.order)
        versions = len({(r["topic"], r["partition"], r["offset"]) for r in rs})
        want.append((key, last["text"], last["screen_name"], versions, last["timestamp"]))
    assert normalized(spark_rows(messages.latest_post_versions(spark, folder))) == normalized(want)


def test_duplicate_delivery_report(spark, folder):
    raw = pyref.load(folder, "post_messages")
    parsed = [pyref.parse(r) for r in raw]
    by_key = collections.defaultdict(list)
    for r, p in zip(raw, parsed):
        if p["error"] in (None, "no_media"):
            by_key[p["key"]].append((r["topic"], r["partition"], r["offset"], r["value"]))
    want = []
    for key, rs in by_key.items():
        ids = {x[:3] for x in rs}
        if len(ids) >= 2:
            values = {x[3] for x in rs}
            want.append((key, len(ids), len(rs) - len(ids), len(values), len(values) > 1))
    assert normalized(spark_rows(messages.duplicate_delivery_report(spark, folder))) == normalized(want)


def test_account_rename_history(spark, folder):
    rows = sorted(pyref.valid(pyref.records(folder)), key=pyref.order)
    last, want = {}, []
    for r in rows:
        uid = r["user_id"]
        if uid not in last or last[uid] != r["screen_name"]:
            want.append((uid, r["screen_name"], r["timestamp"]))
        last[uid] = r["screen_name"]
    assert normalized(spark_rows(messages.account_rename_history(spark, folder))) == normalized(want)


def test_unsafe_media_urls(spark, folder):
    urls = {r["media_url"] for r in pyref.valid(pyref.records(folder)) if r["media_url"] is not None}
    want = []
    for u in urls:
        host = u.split("://", 1)[1].split("/", 1)[0].split("?")[0].split("#")[0] if "://" in u else ""
        host = host.rsplit("@", 1)[-1].lower()
        if host.rsplit(":", 1)[-1].isdigit():
            host = host.rsplit(":", 1)[0]
        try:
            private = any(ipaddress.ip_address(host) in ipaddress.ip_network(n) for n in
                          ("10.0.0.0/8", "127.0.0.0/8", "169.254.0.0/16", "172.16.0.0/12", "192.168.0.0/16"))
        except ValueError:
            private = False
        if u == "":
            want.append((u, "empty"))
        elif u != u.strip():
            want.append((u, "whitespace"))
        elif not (u.startswith("http://") or u.startswith("https://")):
            want.append((u, "scheme"))
        elif host == "localhost" or private:
            want.append((u, "private_host"))
    assert normalized(spark_rows(messages.unsafe_media_urls(spark, folder))) == normalized(want)


def test_heavy_accounts_exact(spark, folder):
    rows = pyref.distinct(pyref.valid(pyref.records(folder)))
    counts = collections.Counter(r["user_id"] for r in rows)
    total = len(rows)
    want = [(u, n, n / total) for u, n in counts.items() if n / total >= 0.01]
    assert normalized(spark_rows(messages.approx_heavy_accounts(spark, folder))) == normalized(want)


def test_late_arrival_report(spark, folder):
    rows = pyref.distinct(pyref.valid(pyref.records(folder)))
    want = []
    for r in rows:
        if r["created_at"] is None:
            delay = None
        else:
            delay = (r["timestamp"] - r["created_at"]) // dt.timedelta(seconds=1)
        want.append((r["partition"], r["offset"], r["key"], r["created_at"], delay, None if delay is None else delay > 3600))
    assert normalized(spark_rows(messages.late_arrival_report(spark, folder))) == normalized(want)
