"""The streaming service: stream equals batch, restarts, replays, idempotent writes, delivery."""

import os

import pytest
from phototags.operators import posts as po
from phototags.sources import streams as src
from phototags.sources import tables
from phototags.streaming import outputs
from phototags.streaming import service as svc
from tests.compare import normalized, spark_rows
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_retried_batch_changes_nothing(spark, folder, scratch):
    out = svc.ServiceTables(os.path.join(scratch, "retry"))
    side = svc.SideInputs.from_folder(spark, folder)
    parsed = po.parse_posts(tables.read_messages(spark, folder), keep_value=True)
    svc.fan_out(parsed, 0, side, out, live=True)
    first = (normalized(spark_rows(svc.read_tags(spark, out))), normalized(spark_rows(svc.read_posts(spark, out))))
    svc.fan_out(parsed, 0, side, out, live=True)
    second = (normalized(spark_rows(svc.read_tags(spark, out))), normalized(spark_rows(svc.read_posts(spark, out))))
    assert first == second


def test_outputs_written_in_order_and_empty_parts_skipped(spark, folder, scratch):
    out = svc.ServiceTables(os.path.join(scratch, "order"))
    side = svc.SideInputs.from_folder(spark, folder)
    seen = []
    svc.run_to_end(
        src.read_stored_log_as_stream(spark, folder), side, out, live=True, observer=lambda n, b: seen.append(n)
    )
    assert seen == ["tags", "posts", "versions", "rejects", "replies"]
    empty = spark.createDataFrame([], "a int")
    from phototags.operators import sinks

    assert sinks.write_batch_unless_empty(empty, os.path.join(scratch, "never"), 0) is False
    assert not os.path.exists(os.path.join(scratch, "never"))


def test_delivery_sends_each_reply_once(spark, folder, scratch):
    out = svc.ServiceTables(os.path.join(scratch, "deliver"))
    side = svc.SideInputs.from_folder(spark, folder)
    parsed = po.parse_posts(tables.read_messages(spark, folder), keep_value=True)

    def fake_sender(key, status, image):
        # Stands in for the posting client in this test; nothing is sent.
        return "sent", int(key[-6:])

    svc.fan_out(parsed, 0, side, out, live=True, sender=fake_sender)
    svc.fan_out(parsed, 1, side, out, live=True, sender=fake_sender)
    log = spark.read.parquet(out.delivery_log)
    assert log.count() == svc.read_outbox(spark, out).count()
    assert log.groupBy("in_reply_to").count().filter("count > 1").count() == 0


def test_checks_against_an_empty_store_move_no_records(spark, scratch):
    out = svc.ServiceTables(os.path.join(scratch, "new"))
    rows = spark.range(10).selectExpr("string(id) AS key", "id AS user_id")
    left = outputs.without_taken_down(rows, outputs.takedowns(spark, out))
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and left.count() == 10
