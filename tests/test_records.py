"""Record readers and the reports over them, on small hand-written records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import same_rows

from yarnlens.operators import apps, sequences, timings
from yarnlens.sources import timings as timing_sources
from yarnlens.sources.app_stats import quarantined_app_stats, read_app_stats
from yarnlens.sources.block_events import (quarantined_event_lines, read_block_events,
                                           read_stored_block_events, write_block_events)

EVENT_PATH = "/b/2024-03-06/dxg/storage2/part-00000"
# Invented records in the extractor's pipe format: a new row, an old row with
# a one-digit year and unpadded job date, and an old 20-field row.
EVENT_LINES = [
    "DXG|1001|501|7|2024-03-04|1700000000000|0001|1700000000000_0001_01_000001|8041|n1|24/03/05|"
    "10:00:01|Added|rdd_3_5|n1.example.test|4001||1.5|MB|2.0|GB|5",
    "ScRef|1004|||2019-3-7|1500000000000|0004|1500000000000_0004_01_000001|8041|n1|9/03/05|"
    "10:00:00|Block|rdd_3_5|||values|1.5|MB|2.0|GB|4\r",
    "DXG|1001|501|7|2019-03-04|1500000000000|0001||9/03/05|09:59:59|Added|rdd_1_0|"
    "n1.example.test|4001||512.0|B|2.0|GB|1",
    "",
    "too|few",
]


def _lines(spark):
    return spark.createDataFrame([(EVENT_PATH, i + 1, line) for i, line in enumerate(EVENT_LINES)],
                                 "path string, line_no long, line string")


def test_read_block_events_repairs_old_rows(spark):
    rows = {r.line_no: r for r in read_block_events(_lines(spark)).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1].load_date, rows[1].family, rows[1].kind, rows[1].port, rows[1].seq) == \
        (dt.date(2024, 3, 6), "dxg", "storage", 4001, 5)
    assert rows[2].log_date == "19/03/05" and rows[2].job_date == dt.date(2019, 3, 7)
    assert rows[2].dma_code is None and rows[2].sscm is None and rows[2].seq == 4
    old = rows[3]
    assert (old.container_id, old.container_port, old.container_host) == (None, None, None)
    assert (old.log_date, old.log_clock, old.action, old.node, old.size_unit, old.seq) == \
        ("19/03/05", "09:59:59", "Added", "n1.example.test", "B", 1)
    bad = {r.line_no: r.reason for r in quarantined_event_lines(_lines(spark)).collect()}
    assert bad == {4: "empty", 5: "field_count:2"}


def test_stored_events_round_trip_and_partition_rewrite(spark, scratch):
    events = read_block_events(_lines(spark))
    write_block_events(events, scratch)
    back = read_stored_block_events(spark, scratch)
    assert same_rows(back, events)
    assert back.schema == events.schema
    other = events.withColumn("load_date", F.lit("2024-03-07").cast("date"))
    write_block_events(other.limit(1), scratch)
    write_block_events(events.where("line_no = 1"), scratch)
    again = read_stored_block_events(spark, scratch)
    assert again.where("load_date = '2024-03-06'").count() == 1
    assert again.where("load_date = '2024-03-07'").count() == 1
    plan = again.where("load_date = '2024-03-07'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_date" in plan


# Invented YARN reports: finished, long, still running and partial records.
APP_RECORDS = [
    '{"name":"short","id":"application_1700000000000_0001","finalStatus":"SUCCEEDED",'
    '"startedTime":1700000000000,"finishedTime":1700000125999,"memorySeconds":4096,"vcoreSeconds":12}',
    '{"name":"long","id":"application_1700000000000_0002","finalStatus":"FAILED",'
    '"startedTime":1700000000000,"finishedTime":1700003661000,"memorySeconds":8192,"vcoreSeconds":40}',
    '{"name":"running","id":"application_1700000000000_0003","finalStatus":"UNDEFINED",'
    '"startedTime":1700000000000,"finishedTime":0,"memorySeconds":1,"vcoreSeconds":1}',
    '{"name":"partial","id":"application_1700000000000_0004","finalStatus":"KILLED",'
    '"startedTime":1700000000000}',
    '{"name":"odd","id":5,"startedTime":1}',
    'not json',
    '{"name":"N\\u00e9e","id":"application_1700000000000_0005","startedTime":"12","finishedTime":1.5}',
]


def _reports(spark, day="2024-03-06"):
    path = f"/s/{day}/appstats_p001_eod_{day}.json"
    return spark.createDataFrame([(path, r) for r in APP_RECORDS], "path string, record string")


def test_app_summary_labels(spark):
    typed = read_app_stats(_reports(spark))
    assert typed.count() == 5
    summary = {r.name: r.duration for r in apps.app_summary(apps.app_durations(typed)).collect()}
    assert summary["short"] == "2 mins 5 sec"
    assert summary["long"] == "61 mins 1 sec"
    assert summary["running"] == "-28333333 mins -20 sec"
    assert summary["partial"] is None
    odd = typed.where(F.col("id").endswith("0005")).first()
    assert odd.name == "Née" and odd.started_time is None and odd.finished_time is None
    reasons = sorted(r.reason for r in quarantined_app_stats(_reports(spark)).collect())
    assert reasons == ["invalid_json", "no_text_id"]


def test_latest_state_is_order_free(spark):
    day1 = read_app_stats(_reports(spark, "2024-03-06"))
    running_then_done = read_app_stats(spark.createDataFrame([(
        "/s/2024-03-07/x.json",
        '{"name":"running","id":"application_1700000000000_0003","finalStatus":"SUCCEEDED",'
        '"startedTime":1700000000000,"finishedTime":1700000600000,"memorySeconds":5,"vcoreSeconds":2}')],
        "path string, record string"))
    whole = apps.latest_app_state(day1.unionByName(running_then_done))
    stepwise = apps.merge_app_state(apps.latest_app_state(running_then_done), day1)
    assert same_rows(whole, stepwise)
    row = whole.where(F.col("id").endswith("0003")).first()
    assert (row.final_status, row.reports) == ("SUCCEEDED", 2)


EXTRACTION = ["c,North,99,2024-03-04,10:00,10:01,60", "c,South,100,2024-03-04,10:00,10:02,120",
              "c,South,100,2024-03-05,10:00,10:03,180", "c,West,101,2024-03-04,10:00,10:01,60",
              "coll,DMAtext,DMACode,MeterCollDate,StartTime,EndTime,timeTaken", "",
              'c,"East, Upper",102,2024-03-04,10:00,10:01, 12\r', "c,bad,103"]
MARKET = ["c,North,99,2024-03-04,11:00,11:01,30", "c,South,100,2024-03-04,11:00,11:01,40"]
STATIONS = ["c,North,99,2024-03-04,AAA,12:00,12:01,5", "c,North,99,2024-03-04,AAA,12:01,12:02,oops",
            "c,South,100,2024-03-04,BBB,12:00,12:01,7", "c,West,101,2024-03-04,CCC,12:00,12:01,9"]


def _csv(spark, lines):
    return spark.createDataFrame([("/t/2024-03-05/x.csv", line) for line in lines],
                                 "path string, line string")


def test_stage_timings_follow_the_join_rules(spark):
    extraction = timing_sources.read_extraction_times(_csv(spark, EXTRACTION))
    east = extraction.where("market_code = '102'").first()
    assert (east.market_name, east.time_taken) == ("East, Upper", 12)
    assert [r.line for r in timing_sources.quarantined_run_times(
        _csv(spark, EXTRACTION), timing_sources.MARKET_FIELDS).collect()] == ["c,bad,103"]
    market = timing_sources.read_market_times(_csv(spark, MARKET))
    stations = timing_sources.read_station_times(_csv(spark, STATIONS))
    rows = [tuple(r)[1:] for r in timings.stage_timings(extraction, market, stations).collect()]
    assert rows[:2] in ([("100", 120, 40, 1, 7), ("100", 180, 40, 1, 7)],
                        [("100", 180, 40, 1, 7), ("100", 120, 40, 1, 7)])
    assert rows[2:] == [("99", 60, 30, 2, 5)]


def test_sequence_operators(spark):
    df = spark.createDataFrame([("k", 1, 3, "x"), ("k", 2, 1, "x"), ("k", 3, -2, "y"),
                                ("k", 4, 4, "x")], "key string, pos long, value int, label string")
    keys, order = ["key"], ["pos"]
    split = {r.value: r.side for r in sequences.split_rows(df, F.col("value") > 0).collect()}
    assert split == {3: "match", 1: "match", 4: "match", -2: "rest"}
    span = {r.value: r.in_span for r in
            sequences.leading_span(df, F.col("value") > 0, keys, order).collect()}
    assert span == {3: True, 1: True, -2: False, 4: False}
    runs = sequences.label_runs(df, "label", keys, order).orderBy("pos")
    assert [r.run_id for r in runs.collect()] == [1, 1, 2, 3]
    lengths = sequences.run_lengths(runs, "label", keys, order).orderBy("run_id").collect()
    assert [(r.label, r.length, r.first_pos, r.last_pos) for r in lengths] == [
        ("x", 2, 1, 2), ("y", 1, 3, 3), ("x", 1, 4, 4)]
    fold = sequences.fold_by_key(df, F.col("value"), 4, keys).first()
    assert (fold.total, fold.product, fold.has_probe) == (6, -24.0, True)
    text = sequences.ordered_concat(df, F.col("label"), keys, order, chunk=2).first()
    assert (text.forward, text.backward) == ("xxyx", "xyxx")
    vectors = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, []), (3, None)],
                                    "vec_id long, embedding array<double>")
    scores = {r.vec_id: r.score for r in sequences.dot_scores(
        vectors, F.array(F.lit(4.0), F.lit(5.0))).collect()}
    assert scores == {1: 14.0, 2: 0.0, 3: None}


def test_pipe_records_round_trip(spark, scratch):
    from yarnlens.sources.block_events import write_event_records
    from yarnlens.sources.text import read_line_records
    events = read_block_events(_lines(spark))
    write_event_records(events, scratch)
    back = read_block_events(read_line_records(spark, scratch, recursive=True))
    cols = [c for c in events.columns if c not in ("path", "line_no")]
    assert same_rows(back.select(*cols), events.select(*cols))


def test_daily_logs_skip_missing_family_folders(spark, scratch):
    import os
    from yarnlens.sources.text import read_daily_logs
    folder = os.path.join(scratch, "2024-03-07", "dxg")
    os.makedirs(folder)
    with open(os.path.join(folder, "DXG_1_2_3_2024-03-06_application_1_2.log"), "w") as f:
        f.write("made-up log line\n")
    files = read_daily_logs(spark, scratch, "2024-03-07")
    assert [r.content for r in files.collect()] == ["made-up log line\n"]
    assert read_daily_logs(spark, scratch, "2024-03-08").count() == 0
