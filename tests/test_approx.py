"""Approximate queries stay within their error bounds against exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from phototags.plans import messages
from phototags.plans.inputs import PhotoInputs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def folder(request):
    return os.path.join(data_root(), request.param)


def _within(estimate, exact, rel=0.05):
    return estimate == exact if exact < 100 else abs(estimate - exact) <= rel * exact


def _rank_ok(values, got, p, slack=0.01):
    """``got`` is a member whose rank is within slack*n of ceil(p*n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(1, slack * n)


def test_distinct_media_per_hour(spark, folder):
    inputs = PhotoInputs(spark, folder)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    exact = {r.h: r.n for r in inputs.valid.groupBy(hour.alias("h")).agg(F.count_distinct("media_url").alias("n")).collect()}
    got = {r.hour: r.urls for r in messages.approx_distinct_media_per_hour(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[h], exact[h]) for h in exact)


def test_delay_quantiles(spark, folder):
    from phototags.plans.messages import _delays

    delays = {}
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600)
    for r in _delays(PhotoInputs(spark, folder)).select(hour.alias("h"), "delay_seconds").collect():
        delays.setdefault(r.h, []).append(r.delay_seconds)
    for r in messages.approx_delay_quantiles(spark, folder).collect():
        vals = [d for d in delays[r.hour] if d is not None]
        assert r.records == len(delays[r.hour])
        for p, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(vals, v, p)
