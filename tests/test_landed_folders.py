"""Tables that are folders of files, deep shard histories, and schemas with renamed fields."""

import json
from datetime import datetime

from shardline.operators.decode import decode_avro
from shardline.operators.decode.logs import grok_regex
from shardline.operators.schema import normalize_schema
from shardline.operators.streams_audit import shard_ancestry_closure
from shardline.sources.landed import ENVELOPE, read_landed, stream_scan


def drained(stream, name):
    stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
    return stream.sparkSession.table(name)


def test_streams_read_folders_named_like_files(spark, tmp_path):
    rows = [(str(i), f"k{i}", datetime(2024, 3, 1), b"x", f"shardId-{i % 3}") for i in range(90)]
    folder = str(tmp_path / "purchase_records.parquet")
    spark.createDataFrame(rows, ENVELOPE).repartition(5).write.parquet(folder)
    assert drained(stream_scan(spark, folder), "from_folder").count() == 90
    single = next((tmp_path / "purchase_records.parquet").glob("part-*.parquet"))
    assert drained(stream_scan(spark, str(single)), "from_file").count() == read_landed(spark, str(single)).count()


def test_ancestors_at_any_depth(spark):
    chain = [("s", str(i), str(i - 1) if i else None, None) for i in range(8)]
    shards = spark.createDataFrame(chain, "stream_name string, shard_id string, parent_shard_id string, adjacent_parent_shard_id string")
    depths = {(r.shard_id, r.ancestor_shard_id): r.depth for r in shard_ancestry_closure(shards).collect()}
    assert depths == {(str(a), str(b)): a - b for a in range(8) for b in range(a)}


def test_renamed_avro_fields_keep_their_values(spark):
    record = {"type": "record", "name": "r", "fields": [{"name": "dev-id", "type": "long"}]}
    rows = spark.createDataFrame([("1", "k", datetime(2024, 3, 1), b"\x0e", "s")], ENVELOPE)
    assert decode_avro(rows, normalize_schema(json.dumps(record))).first()["dev_id"] == 7


def test_grok_definitions_nest_to_any_depth():
    deep = {f"D{i}": f"%{{D{i + 1}}}" for i in range(20)} | {"D20": "a+"}
    assert grok_regex("%{D0:x}", deep)[1] == ["x"]
