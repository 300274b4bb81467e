"""The series store: merges in any order or split give the same points; the
stream survives a stop and a restart. Bodies are made up for the tests."""

import os
import tempfile

from statpanel.session import run_folder
from statpanel.plans import jobs
from statpanel.sources import responses as R
from statpanel.streaming import latest_series as ST
from tests.rows import endpoints, responses, ts


def _body(*pairs):
    items = ",".join(f'{{"date":"{y}","value":{v}}}' for y, v in pairs)
    return f'[{{"page":1}},[{items}]]'


ROWS = [
    (1, "core", "A", "C", 0, 200, ts(1), _body((2019, 1), (2020, 2))),
    (2, "core", "A", "C", 0, 200, ts(3), _body((2020, 5))),
    (3, "core", "A", "C", 0, 200, ts(2), _body((2018, 9))),
    (4, "core", "B", "C", 0, 200, ts(1), _body((2019, 1))),
    (5, "core", "B", "C", 0, 200, ts(4), '[{"page":0},null]'),
    (6, "core", "B", "D", 0, 503, ts(5), None),
    (7, "core", "B", "D", 1, 200, ts(6), _body((2001, 3))),
    (7, "core", "B", "D", 1, 200, ts(6), _body((2001, 3))),
]
EXPECTED = [("A", "C", 2020, 5.0, 2), ("B", "D", 2001, 3.0, 7)]


def _points(df):
    return sorted((r.area_code, r.code, r.year, r.value, r.response_id) for r in df.collect())


def test_store_matches_one_shot_and_any_batching(spark):
    ep = endpoints(spark)
    assert _points(R.latest_series(responses(spark, ROWS), ep)) == EXPECTED
    orders = [ROWS, ROWS[::-1], ROWS[3:] + ROWS[:3]]
    for order in orders:
        root = tempfile.mkdtemp(prefix="store-")
        for i in range(0, len(order), 3):
            ST.upsert_latest_series(spark, root, responses(spark, order[i : i + 3]), ep)
        assert _points(ST.read_store(spark, root)) == EXPECTED
        ST.upsert_latest_series(spark, root, responses(spark, order[:4]), ep)
        assert _points(ST.read_store(spark, root)) == EXPECTED
    ST.merge_batches(spark, root, f"{root}-merged")
    assert _points(ST.read_store(spark, f"{root}-merged")) == EXPECTED


def test_a_named_batch_replaces_itself(spark):
    ep, root = endpoints(spark), run_folder(spark, "named")
    assert _points(ST.read_store(spark, root)) == []
    ST.upsert_latest_series(spark, root, responses(spark, ROWS[:1]), ep, "first")
    assert _points(ST.upsert_latest_series(spark, root, responses(spark, ROWS[5:6]), ep, "first")) == []


def test_stream_restart_equals_uninterrupted_run(spark):
    ep = endpoints(spark)
    land = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    schema = R.RESPONSE_SCHEMA

    def land_file(i, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(land, f"part-{i}"))

    land_file(0, ROWS[:4])
    first = ST.stream_latest_series(spark, os.path.join(land, "*"), ep, f"{work}/store", f"{work}/ck")
    assert _points(first) == [("A", "C", 2020, 5.0, 2), ("B", "C", 2019, 1.0, 4)]
    land_file(1, ROWS[4:])
    land_file(2, ROWS[:2])
    again = ST.stream_latest_series(spark, os.path.join(land, "*"), ep, f"{work}/store", f"{work}/ck")
    assert _points(again) == EXPECTED


def test_stream_job_reads_a_table_stored_as_a_folder(spark, sf001):
    root = run_folder(spark, "landed")
    landed = spark.read.parquet(f"{sf001}/api_responses.parquet").where("dataset = 'core'")
    landed.repartition(3).write.parquet(f"{root}/api_responses.parquet")
    spark.read.parquet(f"{sf001}/source_endpoints.parquet").write.parquet(f"{root}/source_endpoints.parquet")
    got = jobs.stream_latest_series(spark, root).count()
    assert got == jobs.upsert_latest_series(spark, root).count() > 0
