"""Tests for the physical plan properties that let the jobs scale."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from townledger.operators.choropleth import count_on_polygons
from townledger.operators.polygons import index_polygons
from townledger.plans.models import MARTS, Models
from townledger.run import Run
from townledger.settings import DEFAULTS
from townledger.sources import landing
from townledger.topics import boundaries

CHOROPLETH_JOBS = {"topic_choropleths", "requests_choropleth"}


@pytest.fixture(scope="module")
def run(spark, small_landing):
    return Run(spark, small_landing, DEFAULTS)


@pytest.fixture(scope="module")
def models(run):
    return Models.landed(run)


@pytest.fixture
def plan(capsys, configure):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("mart", sorted(set(MARTS) - CHOROPLETH_JOBS))
def test_marts_use_only_equi_joins_and_parse_each_document_once(models, plan, mart):
    plan_text = plan(models[mart])
    assert not re.search("Cartesian|Broadcast|Python", plan_text)
    # Only the full-document parse has the `misfit` field; the others recover parts of a malformed document.
    assert len(re.findall(r"from_json\(StructField\(misfit", plan_text)) == (
        "from_json(" in plan_text
    )


def test_repartitions_documents_only_if_scan_is_not_splittable(
    spark, tmp_path, plan, monkeypatch
):
    monkeypatch.setattr(landing, "_SMALLEST_SPLIT", 1)
    cores = spark.sparkContext.defaultParallelism
    pages = pa.table({"page_id": range(2 * cores)})
    for rows_per_group, expect_shuffle in [(1, False), (2 * cores, cores > 1)]:
        pq.write_table(
            pages, tmp_path / "layer_pages.parquet", row_group_size=rows_per_group
        )
        assert (
            "Exchange" in plan(Run(spark, tmp_path, DEFAULTS).feed("layer_pages"))
        ) == expect_shuffle


def test_air_quality_scan_pushes_down_filters_and_prunes_columns(models, plan):
    plan_text = plan(models["air_monthly"])
    pushed_filters = re.search(r"PushedFilters: (.*), ReadSchema", plan_text)[1]
    for name in (
        "state_code",
        "county_code",
        "date_local",
        "parameter_code",
        "sample_duration",
    ):
        assert f"({name}," in pushed_filters
    assert "local_site_name" not in plan_text


def test_crime_marts_prune_unused_columns(models, plan):
    plan_text = plan(models["crime_monthly"])
    assert (
        "ReadSchema: struct<reported_datetime:bigint,category_name:string>" in plan_text
    )
    assert plan_text.count("Exchange") == 1


@pytest.mark.parametrize(
    ("mart", "time"),
    [("crime_by_type", "reported_datetime"), ("graffiti_resolution", "created_at")],
)
def test_future_row_filter_is_pushed_down_without_timezone_conversion(
    models, plan, mart, time
):
    plan_text = plan(models[mart])
    assert f"LessThanOrEqual({time}," in plan_text
    assert "from_utc_timestamp" not in plan_text


@pytest.mark.parametrize(
    "mart",
    [
        "air_monthly",
        "inspections_latest",
        "rentals_load",
        "weather_wettest_days",
        "river_load",
    ],
)
def test_partial_group_limit_reduces_hot_keys_before_every_window_shuffle(
    models, plan, mart
):
    plan_text = plan(models[mart])
    assert (
        len(re.findall(r"WindowGroupLimit .* Partial", plan_text))
        == plan_text.count("Window [")
        > 0
    )


def test_points_are_tagged_once_and_without_a_shuffle(run, models, plan):
    tagged = boundaries.build_neighborhood_index(run).tag(models["crime_load"])
    assert "Exchange" not in plan(tagged)
    layer = count_on_polygons(boundaries.load_neighborhoods(run), tagged)
    assert plan(layer).count("ArrowEvalPython") == 1


def test_join_distributes_null_coordinates_across_partitions(spark, run, configure):
    index = index_polygons(boundaries.load_neighborhoods(run), broadcast_limit=0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    null_coords = dict.fromkeys(["longitude", "latitude"], F.lit(None).cast("double"))
    tagged = index.tag(spark.range(320, numPartitions=32).withColumns(null_coords))
    rows = tagged.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((row.id, row.hood_name) for row in rows) == [
        (i, None) for i in range(320)
    ]
    assert len({row.task for row in rows}) > 4
