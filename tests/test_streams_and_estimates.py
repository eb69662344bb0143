"""Streams against their batch equivalents (including restarts), sketches against
exact counts, and the predictive reports against brute force and a baseline."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from compare import data_dir, same_rows
from yarnlens.operators import apps, approx, extract, memory, models
from yarnlens.sources.app_stats import read_app_stats
from yarnlens.sources.block_events import read_block_events
from yarnlens.sources.text import read_table
from yarnlens.streaming import jobs as stream_jobs
from yarnlens.streaming.tables import latest, stream_files


def _land(df, folder, part, column, values):
    """Write the rows whose ``column`` is in ``values`` as one more landed file."""
    df.where(F.col(column).isin(values)).coalesce(1).write.parquet(f"{folder}/part-{part}")


def _split_values(df, column, pieces):
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    return [values[i::pieces] for i in range(pieces)]


def test_log_ingest_survives_restart(spark, scratch):
    files = read_table(spark, data_dir("sf0.01"), "log_files")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    groups = _split_values(files, "path", 3)
    _land(files, landing, 0, "path", groups[0])
    stream = stream_jobs.log_file_stream(spark, landing, fmt="parquet", recursive=True)
    stream_jobs.incremental_log_ingest(stream, out)
    for i, group in enumerate(groups[1:], start=1):
        _land(files, landing, i, "path", group)
    stream_jobs.incremental_log_ingest(stream_jobs.log_file_stream(spark, landing, fmt="parquet", recursive=True), out)
    got = stream_jobs.ingested_events(spark, out)
    want = extract.block_events(files)
    assert same_rows(got, want)
    rejects = spark.read.parquet(f"{out}/rejects").count()
    assert rejects == 5


def test_app_state_stream_any_order_with_restart(spark, scratch):
    records = read_table(spark, data_dir("sf0.01"), "app_stats")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    groups = list(reversed(_split_values(records, "path", 4)))
    schema = records.schema
    _land(records, landing, 0, "path", groups[0])
    _land(records, landing, 1, "path", groups[1])
    stream_jobs.streaming_app_state(stream_files(spark, landing, schema, max_files_per_trigger=1,
                                                  recursiveFileLookup="true"), out)
    _land(records, landing, 2, "path", groups[2])
    _land(records, landing, 3, "path", groups[3])
    stream_jobs.streaming_app_state(stream_files(spark, landing, schema, max_files_per_trigger=1,
                                                  recursiveFileLookup="true"), out)
    got = latest(spark, f"{out}/state", ["id"]).select(*apps.STATE_COLUMNS)
    want = apps.latest_app_state(read_app_stats(records))
    assert same_rows(got, want)


def test_event_windows_stream_matches_batch(spark, scratch):
    lines = read_table(spark, data_dir("sf0.01"), "event_lines")
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    groups = _split_values(lines, "path", 2)
    _land(lines, landing, 0, "path", groups[0])
    stream_jobs.storage_event_windows(stream_files(spark, landing, lines.schema, recursiveFileLookup="true"), out, "36500 days")
    _land(lines, landing, 1, "path", groups[1])
    stream_jobs.storage_event_windows(stream_files(spark, landing, lines.schema, recursiveFileLookup="true"), out, "36500 days")
    got = latest(spark, f"{out}/windows", ["window_start", "job_type"])
    storage = memory.of_kind(memory.enrich_events(read_block_events(lines)))
    want = (storage.where(F.col("log_ts").isNotNull())
            .groupBy(F.window("log_ts", "10 minutes").start.alias("window_start"), "job_type")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("size_in_bytes").alias("size_bytes")))

    assert same_rows(got, want)


def _storage(spark, scale="sf0.1"):
    return memory.of_kind(memory.enrich_events(
        read_block_events(read_table(spark, data_dir(scale), "event_lines"))))


def test_approx_endpoints_close_to_exact(spark):
    storage = _storage(spark)
    keys = ["job_type", "sscm", "dma_code"]
    exact = memory.endpoints_per_job(storage)
    est = approx.approx_endpoints_per_job(storage)
    joined = exact.join(est, [exact[k].eqNullSafe(est[k]) for k in keys], "full_outer").collect()
    assert len(joined) == exact.count() == est.count()
    close = 0
    for r in joined:
        assert r.endpoints is not None and r.endpoints_approx is not None
        if r.endpoints == 0:
            assert r.endpoints_approx == 0
            close += 1
            continue
        assert 0.5 * r.endpoints <= r.endpoints_approx <= 2 * r.endpoints
        close += abs(r.endpoints_approx - r.endpoints) <= 0.05 * r.endpoints
    assert close >= 0.95 * len(joined)


def test_approx_quantiles_within_rank_error(spark):
    storage = _storage(spark).where(F.col("size_in_bytes").isNotNull())
    est = {r.job_type: r for r in approx.approx_block_size_quantiles(storage).collect()}
    groups = storage.select("job_type", "size_in_bytes").toPandas().groupby("job_type", dropna=False)
    assert len(est) == groups.ngroups
    for job_type, g in groups:
        values = sorted(g["size_in_bytes"])
        n = len(values)
        key = None if isinstance(job_type, float) and math.isnan(job_type) else job_type
        row = est[key]
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in values
            lo = values.index(got)
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_runtime_model_beats_the_mean_on_held_out_apps(spark):
    root = data_dir("sf0.1")
    enriched = memory.enrich_events(read_block_events(read_table(spark, root, "event_lines")))
    state = apps.latest_app_state(read_app_stats(read_table(spark, root, "app_stats")))
    scored = models.app_runtime_model(models.app_runtime_features(enriched, state)).toPandas()
    train, test = scored[scored.split == "train"], scored[scored.split == "test"]
    assert len(test) > 10
    err = ((test.elapsed_ms.map(math.log1p) - test.predicted_ms.map(math.log1p)) ** 2).mean()
    base = ((test.elapsed_ms.map(math.log1p) - train.elapsed_ms.map(math.log1p).mean()) ** 2).mean()
    assert err < base


def test_forecast_matches_brute_force(spark):
    rows = [("/t/2024-01-0%d/x.csv" % d, f"c,M,{m},2024-01-01,a,b,{t}")
            for m, series in (("7", [10, 20, 30]), ("8", [5]))
            for d, t in enumerate(series, start=1)]
    from yarnlens.sources.timings import read_extraction_times
    extraction = read_extraction_times(spark.createDataFrame(rows, "path string, line string"))
    got = {r.market_code: r for r in models.stage_time_forecast(extraction).collect()}
    frame = pd.DataFrame({"x": [-2.0, -1.0, 0.0], "y": [10.0, 20.0, 30.0]})
    slope = ((frame.x - frame.x.mean()) * (frame.y - frame.y.mean())).sum() / \
        ((frame.x - frame.x.mean()) ** 2).sum()
    assert math.isclose(got["7"].forecast_time, frame.y.mean() + slope * (1 - frame.x.mean()))
    assert got["8"].forecast_time == 5.0
    assert str(got["7"].forecast_date) == "2024-01-04"


def test_host_groups_match_union_find(spark):
    storage = _storage(spark, "sf0.01")
    from yarnlens.operators.hosts import host_groups
    got = {r.node: r.group_id for r in host_groups(storage).collect()}
    pairs = (storage.where("node is not null and cluster_id is not null and app_id is not null")
             .select("node", "cluster_id", "app_id").distinct().toPandas())
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for _, g in pairs.groupby(["cluster_id", "app_id"]):
        nodes = list(g.node)
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = {}
    for node in pairs.node.unique():
        want[node] = min(n for n in pairs.node.unique() if find(n) == find(node))
    assert got == want
    assert os.environ["TEST_DATA_DIR"]


def test_app_state_keeps_unusual_ids_of_a_table_stored_as_a_folder(spark, scratch):
    from yarnlens.plans import catalog
    # Application reports made up for the test, one file and so possibly one batch each.
    for name in ("job-a", "job-b", "application_1_7"):
        record = f'{{"id": "{name}", "state": "RUNNING"}}'
        spark.createDataFrame([("/x/2024-01-01/a.json", record)], "path string, record string") \
            .write.mode("append").parquet(f"{scratch}/in/app_stats.parquet")
    state = catalog.streaming_app_state(spark, f"{scratch}/in")
    assert sorted(r.id for r in state.collect()) == ["application_1_7", "job-a", "job-b"]
    spark.createDataFrame([("/x/a.json", "no report")], "path string, record string") \
        .write.parquet(f"{scratch}/none/app_stats.parquet")
    assert catalog.streaming_app_state(spark, f"{scratch}/none").count() == 0


def test_unusual_ids_of_later_batches_leave_earlier_rows(spark, scratch):
    from yarnlens.streaming.jobs import app_bucket
    from yarnlens.streaming.tables import KeyedTable
    table = KeyedTable(spark, scratch, ["id"], app_bucket())
    for batch, name in enumerate(["job-a", "job-b", "application_1_x"]):
        table.replace_rows(spark.createDataFrame([(name,)], "id string"), batch)
    assert table.read().count() == 3


def test_a_long_chain_of_hosts_is_one_pool(spark):
    from yarnlens.operators.hosts import host_groups
    rows = [(f"h{i + j:03d}", "1", str(i)) for i in range(60) for j in (0, 1)] + [("z", "1", "z"), (None, "1", "3")]
    found = {r.node: r.group_id for r in host_groups(spark.createDataFrame(rows, "node string, cluster_id string, app_id string")).collect()}
    assert found == {**{f"h{i:03d}": "h000" for i in range(61)}, "z": "z"}


def test_run_time_features_broadcast_no_table_of_applications(spark):
    """One made-up application; its tables are small enough to be broadcast by default."""
    events = spark.sql("""select 'storage' as kind, string(17 + id) as cluster_id, '0001' as app_id, timestamp'2024-01-01 00:00:00' as log_ts,
                          'n' as node, 1 as port, 'Added' as action, 5.0D as size_in_bytes from range(1)""")
    state = spark.sql("""select concat('application_', 17 + id, '_0001') as id, 'SC_x_m' as name, 10L as started_time, 30L as finished_time
                         from range(1)""")
    features = models.app_runtime_features(events, state)
    row = features.first()
    assert (row.executors, row.early_events, row.early_bytes, row.elapsed_ms) == (1, 1, 5.0, 20)
    assert "Broadcast" not in features._jdf.queryExecution().executedPlan().toString()
