"""Each query with an SQL statement returns the same rows as that statement run in DuckDB."""

import os

import pytest

from phototags.plans import messages, photos, sql_equivalents, tagging
from tests.compare import duckdb_rows, normalized, spark_rows
from tests.conftest import data_root

QUERIES = {
    "post_object_tags": tagging.post_object_tags,
    "explode_tags": tagging.explode_tags,
    "tags_as_strings": tagging.tags_as_strings,
    "posts_table_rows": tagging.posts_table_rows,
    "inverted_box_report": tagging.inverted_box_report,
    "reject_reason_counts": messages.reject_reason_counts,
    "stream_offset_progress": messages.stream_offset_progress,
    "posts_without_tags": tagging.posts_without_tags,
    "posts_with_all_classes": tagging.posts_with_all_classes,
    "hot_image_reuse": messages.hot_image_reuse,
    "post_records": tagging.post_records,
    "first_media_url": messages.first_media_url,
    "annotation_layout": tagging.annotation_layout,
    "hourly_post_volume": messages.hourly_post_volume,
    "latest_post_versions": messages.latest_post_versions,
    "scored_image_coverage": photos.scored_image_coverage,
    "decode_media_images": photos.decode_media_images,
    "image_size_profile": photos.image_size_profile,
    "letterbox_geometry": photos.letterbox_geometry,
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_statement(spark, name, folder):
    base = os.path.join(data_root(), folder) if folder != "odd" else os.path.join(os.path.dirname(data_root()), "odd")
    if not os.path.isdir(base):
        base = os.path.join(data_root(), folder)
    got = normalized(spark_rows(QUERIES[name](spark, base)))
    want = normalized(duckdb_rows(base, sql_equivalents.BY_QUERY[name]))
    assert len(got) == len(want)
    assert got == want
