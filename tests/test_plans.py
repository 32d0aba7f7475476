"""Physical plans: where Python runs, how often messages are parsed, map-side limits."""

import os

import pytest

from phototags.plans import pixels, tagging
from tests.conftest import data_root


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_tags_use_one_vectorised_probe_and_no_row_udf(spark, folder):
    plan = _plan(tagging.post_object_tags(spark, folder))
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1
    assert "Generate inline" in plan


def test_photos_are_scored_before_the_result_is_read(spark, folder):
    plan = _plan(pixels.detect_objects_full(spark, folder))
    assert plan.count("MapInArrow") == 0 and plan.count("Generate inline") == 0
