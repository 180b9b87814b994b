"""Tests for query plan properties that affect scalability on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from leadsmith.errors import LeadsmithError
from leadsmith.functions.sql import aggregate
from leadsmith.operators.counts import count_numeric_values
from leadsmith.operators.joins import LookupTable, join_lookup
from leadsmith.operators.ordering import top_n_per_key, running_totals
from leadsmith.operators.sampling import take_smallest_random_keys
from leadsmith.plans.catalog import location
from leadsmith.runtime import materialize, get_checkpoint_dir, store, new_scratch_path
from leadsmith.sources.tables import read_labelled_leads
from tests.support import override_limits


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that small tables are partitioned like large ones."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def get_partition_sizes(df) -> list[int]:
    return [
        row.n
        for row in aggregate(
            df.selectExpr("spark_partition_id() AS task"), ["task"], "count(1) AS n"
        ).collect()
    ]


def test_count_numeric_values_prunes_columns_and_scans_once(spark, sample_dir, plan_of):
    leads_df = read_labelled_leads(spark, location(sample_dir, "leads"))
    plan = plan_of(
        count_numeric_values(leads_df, ["total_visits", "page_views_per_visit"])
    )
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<total_visits:double,page_views_per_visit:double>"
    ]


def test_lookup_is_broadcast_only_below_size_threshold(spark, plan_of):
    df = spark.range(100)
    lookup_df = spark.range(10).selectExpr(
        "id", "map(1, array(struct(repeat('x', 1000)))) AS load"
    )
    with override_limits(spark, broadcastBytes=20_000):
        assert "BroadcastHashJoin" in plan_of(join_lookup(df, lookup_df, ["id"]))
    with override_limits(spark, broadcastBytes=10_000):
        assert "Broadcast" not in plan_of(join_lookup(df, lookup_df, ["id"]))


@pytest.mark.parametrize("hot_key", ["7L", "NULL"])
def test_skewed_join_key_is_spread_across_partitions(spark, uncoalesced, hot_key):
    skewed_df = spark.range(6000, numPartitions=24).selectExpr(
        f"IF(id % 3 = 0, id, {hot_key}) AS key"
    )
    with override_limits(spark, broadcastBytes=0, rowsPerTask=100):
        joined_df = LookupTable(
            spark.range(6000).selectExpr("id AS key", "-id AS value"), ["key"]
        ).attach(skewed_df)
    sizes = get_partition_sizes(joined_df.where("value <=> -key"))
    assert sum(sizes) == 6000 and max(sizes) < 2000


def test_running_totals_of_large_group_are_distributed_and_exact(spark, uncoalesced):
    with override_limits(spark, rowsPerTask=100):
        totals_df = running_totals(spark.range(1, 3001), [], "id", {"mass": "id"})
    sizes = get_partition_sizes(
        totals_df.where("mass_so_far = id * (id + 1) / 2 AND mass_total = 4501500")
    )
    assert sum(sizes) == 3000 and max(sizes) < 1000


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_n_per_key(
            spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], "id", 3
        )
    )
    assert re.search(r"row_number\(\), 3, Partial", plan)


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(LeadsmithError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


@pytest.mark.parametrize("keep", [materialize, store])
def test_sets_codegen_huge_method_limit_unless_already_configured(spark, keep):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(conf_key)
    keep(session.range(3))
    assert session.conf.get(conf_key) == "8000"
    session.conf.set(conf_key, "20000")
    keep(session.range(3))
    assert session.conf.get(conf_key) == "20000"


def test_take_smallest_random_keys_prefilters_before_sorting(spark, monkeypatch):
    df = spark.range(20_000, numPartitions=20).selectExpr("xxhash64(id) AS draw")
    expected = sorted(df.collect())
    original_order_by = type(df).orderBy
    sort_sizes = []
    monkeypatch.setattr(
        type(df),
        "orderBy",
        lambda self, col: sort_sizes.append(self.count())
        or original_order_by(self, col),
    )
    assert (
        take_smallest_random_keys(df, 1000).collect() == expected[:1000]
        and sort_sizes[0] < 1050
    )
    assert take_smallest_random_keys(df, 30_000).collect() == expected
