"""Predictive reports: application run times and next-day stage times.

* :func:`app_runtime_features` / :func:`app_runtime_model` learn an
  application's run time from its job family, market, how many executor
  endpoints it used and how much block memory it moved early in its life.
  Training is Spark ML (distributed least squares); applications are split
  into training and held-out sets by a hash of their id, so the split is
  stable across runs and the held-out error is an honest accuracy figure.
* :func:`stage_time_forecast` fits a least-squares trend to each market's
  recent daily extraction times and extrapolates one day.  The fit is a
  handful of per-market sums, so it is one partial aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yarnlens.operators.apps import application_id
from yarnlens.functions.ordering import join_back
from yarnlens.session import shared_dir


def app_runtime_features(enriched: DataFrame, state: DataFrame,
                         early_minutes: int = 10) -> DataFrame:
    """One row per finished application with its run time and predictive features.

    ``executors`` counts distinct endpoints in its storage events; the early
    features are its storage events and bytes added in the first
    ``early_minutes`` after its first logged event.  Both joins are merge joins,
    so no table of applications is gathered on the driver to be broadcast.
    """
    storage = enriched.where((F.col("kind") == "storage") & F.col("cluster_id").isNotNull()
                             & F.col("app_id").isNotNull())
    storage = storage.withColumn("id", application_id())
    first = storage.groupBy("id").agg(F.min("log_ts").alias("_first_ts"))
    timed = join_back(storage, first.hint("merge"), ["id"])
    early = (F.col("log_ts").isNotNull()
             & (F.col("log_ts") < F.col("_first_ts") + F.expr(f"INTERVAL {int(early_minutes)} MINUTES")))
    activity = timed.groupBy("id").agg(
        F.count_distinct("node", "port").alias("executors"),
        F.count(F.when(early, F.lit(1))).alias("early_events"),
        F.coalesce(F.sum(F.when(early & (F.col("action") == "Added"), F.col("size_in_bytes"))),
                   F.lit(0.0)).alias("early_bytes"))
    finished = state.where((F.col("finished_time") > 0)
                           & (F.col("finished_time") > F.col("started_time")))
    parts = F.split("name", "_", -1)
    family = F.coalesce(F.try_element_at(parts, F.lit(1)), F.lit("unknown"))
    market = F.coalesce(F.when(family.isin("DXG", "SC"), F.try_element_at(parts, F.lit(3))),
                        F.lit("none"))
    apps = finished.select("id", family.alias("family"), market.alias("market"),
                           (F.col("finished_time") - F.col("started_time")).alias("elapsed_ms"))
    joined = apps.join(activity.hint("merge"), "id", "left").fillna(
        {"executors": 0, "early_events": 0, "early_bytes": 0.0})
    held_out = (F.abs(F.xxhash64("id")) % 5) == 0
    return joined.withColumn("split", F.when(held_out, F.lit("test")).otherwise(F.lit("train")))


def app_runtime_model(features: DataFrame, reg_param: float = 0.1) -> DataFrame:
    """Predicted run time of every application from a model fitted on the training split.

    The model is a regularised linear regression on log run time, with job
    family and market one-hot encoded and executors and early activity as
    log-scaled numbers.  Returns ``id, split, elapsed_ms, predicted_ms``
    with the features, which are checkpointed, as fitting reads them several times.
    """
    shared_dir(features.sparkSession)
    features = features.checkpoint()
    prepared = features.withColumns({
        "label": F.log1p(F.col("elapsed_ms").cast("double")),
        "log_executors": F.log1p(F.col("executors").cast("double")),
        "log_early_events": F.log1p(F.col("early_events").cast("double")),
        "log_early_bytes": F.log1p(F.col("early_bytes")),
    })
    stages = [
        StringIndexer(inputCols=["family", "market"], outputCols=["family_ix", "market_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["family_ix", "market_ix"], outputCols=["family_vec", "market_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["family_vec", "market_vec", "log_executors", "log_early_events",
                                   "log_early_bytes"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                         elasticNetParam=0.0),
    ]
    columns = ["id", "split", "family", "market", "executors", "early_events", "early_bytes",
               "elapsed_ms"]
    train = prepared.where(F.col("split") == "train")
    if train.isEmpty():
        return prepared.select(*columns, F.lit(None).cast("double").alias("predicted_ms"))
    scored = Pipeline(stages=stages).fit(train).transform(prepared)
    return scored.select(*columns, F.expm1("prediction").alias("predicted_ms"))


def stage_time_forecast(extraction: DataFrame, history_days: int | None = None) -> DataFrame:
    """Each market's extraction time forecast for the day after its last run date.

    Daily mean times of each market (over the last ``history_days`` days, if given) are
    fitted with a least-squares line (time against day number) and the line
    is extrapolated one day; with one day of history the forecast is that
    day's mean.
    """
    daily = (extraction.where(F.col("market_code").isNotNull() & F.col("time_taken").isNotNull()
                              & F.col("run_date").isNotNull())
             .groupBy("market_code", "run_date").agg(F.avg("time_taken").alias("y")))
    last = daily.groupBy("market_code").agg(F.max("run_date").alias("last_run_date"))
    recent = join_back(daily, last, ["market_code"]).withColumn(
        "x", F.datediff("run_date", "last_run_date").cast("double"))
    if history_days is not None:
        recent = recent.where(F.col("x") > -history_days)
    fit = recent.groupBy("market_code", "last_run_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n")
    return fit.select("market_code", "last_run_date",
                      F.date_add("last_run_date", 1).alias("forecast_date"),
                      (intercept + slope).alias("forecast_time"),
                      F.col("n").alias("history_days"))
