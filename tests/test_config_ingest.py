"""Ingests that stored configurations describe: few at a time, and followed at their own pace."""

import json
import os
import time

import pytest
from pyspark.sql import types as T

from shardline.plans import config_ingest
from shardline.streaming.ingest import read_table

BODY = json.dumps({"type": "record", "name": "etlSchemaBody", "fields": [{"name": "body", "type": ["bytes", "null"]}]})
PURCHASE = json.dumps({"type": "record", "name": "purchase", "fields": [
    {"name": n, "type": t} for n, t in (("user", "string"), ("item", "string"), ("count", "int"), ("price", "double"))]})


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def configs(spark, folder):
    """One stored configuration, changed into five made up for the test: two share an ingest, one has no valid interval."""
    table = spark.read.parquet(f"{folder}/source_configs.parquet")
    base = config_ingest.ingest_definitions(table).join(table.select("config_id", "app_name"), "config_id").first()
    row = table.where(table.config_id == base.config_id).first().asDict()
    changes = [{"format": "", "schema": BODY, "duration": "3000"}, {"format": "", "schema": BODY, "duration": "1000"},
               {"format": "", "schema": BODY, "initial_position": "LATEST"}, {"format": "csv", "schema": PURCHASE, "stream_name": "purchases"},
               {"duration": "soon"}]
    rows = [row | {"stream_name": "raw-uploads", "initial_position": "TRIM_HORIZON"} | change | {"config_id": i, "reference_name": f"r{i}", "app_name": f"a{i}"}
            for i, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r[c] for c in table.columns) for r in rows], table.schema)


def test_ingests_wait_for_their_turn(spark, folder, configs, monkeypatch):
    running, start = [], config_ingest.start_ingest

    def counted(*args, **kwargs):
        query = start(*args, **kwargs)
        running.append(len(spark.streams.active))
        return query
    monkeypatch.setattr(config_ingest, "start_ingest", counted)
    found = {r.config_id: r for r in config_ingest.config_driven_ingest(spark, folder, configs, at_once=1).collect()}
    assert len(running) == 3 and max(running) == 1
    assert {i: r.status.split(":")[0] for i, r in found.items()} == dict.fromkeys(range(4), "ingested") | {4: "not run"}
    assert found[0].table == found[1].table and found[0].rows_written > 0 and found[2].rows_written == 0
    assert found[3].rows_written > 0


def test_followed_ingests_save_at_the_shortest_interval(spark, folder, configs, monkeypatch, tmp_path):
    asked, start = [], config_ingest.start_ingest
    monkeypatch.setattr(config_ingest, "start_ingest", lambda *a, interval_ms: asked.append(interval_ms) or start(*a, interval_ms=interval_ms))
    queries = config_ingest.follow_configs(spark, folder, configs.where("config_id in (0, 1, 4)"), str(tmp_path))
    try:
        assert asked == [1000] and set(queries) == {0, 1} and queries[0].id == queries[1].id
        queries[0].processAllAvailable()
        time.sleep(1)
        assert queries[0].isActive
        (table,) = tmp_path.glob("*/table")
        assert read_table(spark, str(table), T.StructType([])).count() > 0
    finally:
        queries[0].stop()
