"""Tests for the physical plan properties needed to scale on a cluster."""

import inspect
import re

import pytest

from homefeed.operators.messages import decode_listings
from homefeed.operators.offsets import unread_messages
from homefeed.operators.rollups import ROLLUP_INPUTS, window_rollup
from homefeed.plans import catalog, market, rollups, topic
from homefeed.sources.tables import read_table


@pytest.fixture
def explained(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def steps(plan: str, node_name: str) -> int:
    return len(re.findall(rf"(?m)^\(\d+\) {node_name}\b", plan))


def test_minute_rollup_reads_six_columns_and_shuffles_once(
    spark, small_tables, explained
):
    plan = explained(rollups.city_window_rollup(spark, small_tables))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {column.partition(":")[0] for column in read_schema.split(",")} == set(
        ROLLUP_INPUTS
    )
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert steps(plan, "Exchange") == 1
    assert "partial_avg" in plan


def test_rollup_parses_each_message_once(spark, small_tables, explained):
    messages_df = read_table(spark, small_tables, "topic_messages")
    plan = explained(window_rollup(decode_listings(messages_df, ROLLUP_INPUTS)))
    assert plan.count("from_json(StructField(timestamp") == 1
    assert "homeStatus" not in plan


def test_decoding_uses_no_shuffle_or_python_udf(spark, small_tables, explained):
    plan = explained(topic.flatten_listings(spark, small_tables))
    assert not re.search("Exchange|Python", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, small_tables, explained):
    plan = explained(market.broker_market_share(spark, small_tables))
    assert steps(plan, "WindowGroupLimit") == 2


def test_every_plan_is_documented_and_requires_only_spark_and_data_dir(pytestconfig):
    plans_doc = (pytestconfig.rootpath / "PLANS.md").read_text(encoding="utf-8")
    for name, plan in catalog().items():
        parameters = inspect.signature(plan).parameters.values()
        assert [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]
        assert f"`{name}`" in plans_doc
        assert inspect.getdoc(plan).splitlines()[0] in plans_doc


def test_resume_offsets_are_pushed_down_to_scan(spark, small_tables, explained):
    offsets_df = spark.createDataFrame(
        [(0, 1234)], "msg_partition bigint, next_offset bigint"
    )
    plan = explained(
        unread_messages(read_table(spark, small_tables, "topic_messages"), offsets_df)
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(msg_offset,1234\)", plan)
