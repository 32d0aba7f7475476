"""Callers' own detectors: accepted when their output fits the class list, refused otherwise."""

import numpy as np
import pytest

from phototags.functions import imagecodec
from phototags.operators import inference as inf


def _constant_model(channels):
    def build(spec):
        return lambda batch: [np.ones((len(batch), spec.input_size // s, spec.input_size // s, 3, channels), np.float32) for s in spec.strides]

    return build


@pytest.fixture
def photos(spark):
    return spark.createDataFrame([("u", imagecodec.encode_png(np.zeros((40, 50, 3), np.uint8)))], "media_url string, body binary")


def test_a_callers_model_scores_every_cell_and_anchor(photos):
    rows = inf.score_images(photos, inf.ModelSpec(kind=_constant_model(5 + 2), num_classes=2, name="own")).collect()
    assert len(rows) == 3 * (2 * 2 + 4 * 4)
    assert {(r.model, r.img_width, r.img_height, tuple(r.class_logits)) for r in rows} == {("own", 50, 40, (1.0, 1.0))}


def test_a_model_of_another_depth_is_refused(photos):
    with pytest.raises(Exception, match="the class list needs"):
        inf.score_images(photos, inf.ModelSpec(kind=_constant_model(5 + 3), num_classes=2)).collect()


def test_an_unknown_kind_is_refused(photos):
    with pytest.raises(ValueError, match="unknown detector kind 'other'"):
        inf.score_images(photos, inf.ModelSpec(kind="other", num_classes=2))
