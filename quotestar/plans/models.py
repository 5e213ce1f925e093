"""Models over the daily price history: risk/return clusters, a next-day
direction classifier and a seven-day market-cap forecast.

Features are built with DataFrame aggregations and windows; the models are
Spark ML estimators, trained on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotestar.functions.selection import current_rows, daily_rows
from quotestar.operators import series
from quotestar.sources.tables import asset_dim, quotes, snapshot_fact


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    return daily_rows(current_rows(quotes(spark, folder)))


def return_profiles(daily: DataFrame, min_returns: int = 10) -> DataFrame:
    """Per coin: mean and standard deviation of daily log returns, worst day,
    mean log market cap and number of returns. ``enough`` tells whether there
    are at least ``min_returns``, as clustering needs."""
    rets = series.log_returns(daily)
    caps = daily.where(F.col("market_cap_usd") > 0).groupBy("coin_id").agg(
        F.avg(F.log10("market_cap_usd")).alias("log_cap"))
    prof = rets.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("returns"), F.avg("ret").alias("mean_return"),
        F.stddev_samp("ret").alias("volatility"), F.min("ret").alias("worst_return"))
    return (daily.select("coin_id").distinct().join(prof, "coin_id", "left").join(caps, "coin_id", "left")
            .fillna(0, ["returns"]).fillna(0.0, ["log_cap"]).withColumn("enough", F.col("returns") >= min_returns))


def _without_cluster(prof: DataFrame) -> DataFrame:
    return prof.select("coin_id", F.lit(None).cast("int").alias("cluster"), "returns", "mean_return", "volatility",
                       "worst_return", "log_cap", F.lit(None).cast("double").alias("silhouette"))


def asset_return_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster coins by mean return, volatility, worst day and size (k-means on
    standardised features), with the clustering's silhouette score.

    Coins with too few returns to compare are listed without a cluster.
    """
    # Iterative training reads the features many times: keep them in memory.
    everyone = return_profiles(_daily(spark, folder)).cache()
    prof = everyone.where("enough").drop("enough")
    rest = everyone.where("not enough")
    feats = ["mean_return", "volatility", "worst_return", "log_cap"]
    n = prof.count()
    if n == 0:
        return _without_cluster(rest)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster")])
    model = pipe.fit(prof)
    assigned = model.transform(prof)
    # Silhouette of the clustering (1 best, 0 overlapping), the same on every row.
    score = None
    if assigned.select("cluster").distinct().count() > 1:
        score = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(assigned)
    return assigned.select(
        "coin_id", F.col("cluster").cast("int"), "returns", "mean_return", "volatility",
        "worst_return", "log_cap", F.lit(score).cast("double").alias("silhouette")).unionByName(_without_cluster(rest))


def direction_features(daily: DataFrame) -> DataFrame:
    """Per coin and day: recent returns, volume and rank, and whether the next
    calendar day's price is higher (the label)."""
    pos = daily.where(F.col("price_usd") > 0)
    rets = series.log_returns(pos)
    w3 = series.trailing_window(3)
    w7 = series.trailing_window(7)
    f = (pos.join(rets, ["coin_id", "snapshot_date"])
         .withColumn("ret_3d", F.sum("ret").over(w3))
         .withColumn("ret_7d", F.sum("ret").over(w7))
         .withColumn("vol_7d", F.coalesce(F.stddev_samp("ret").over(w7), F.lit(0.0))))
    nxt = pos.select("coin_id", F.date_sub("snapshot_date", 1).alias("snapshot_date"),
                     F.col("price_usd").alias("next_price"))
    f = f.join(nxt, ["coin_id", "snapshot_date"])
    return f.select(
        "coin_id", "snapshot_date", "ret", "ret_3d", "ret_7d", "vol_7d",
        F.log1p(F.coalesce("volume_24h_usd", F.lit(0.0))).alias("log_volume"),
        F.coalesce("market_cap_rank", F.lit(1000)).cast("double").alias("rank"),
        (F.col("next_price") > F.col("price_usd")).cast("double").alias("label"))


def next_day_direction_model(spark: SparkSession, folder: str, train_share: float = 0.8) -> DataFrame:
    """Train a logistic regression on the earlier dates and evaluate it on the
    later ones; one row of metrics per split."""
    data = direction_features(_daily(spark, folder)).cache()
    cut = data.select(F.unix_date("snapshot_date").cast("double").alias("d")).approxQuantile("d", [train_share], 0.001)
    schema = "split string, rows bigint, positives bigint, accuracy double, auc double, base_rate double"
    if not cut:
        return spark.createDataFrame([], schema)
    is_train = F.unix_date("snapshot_date") <= F.lit(int(cut[0]))
    train, test = data.where(is_train), data.where(~is_train)
    feats = ["ret", "ret_3d", "ret_7d", "vol_7d", "log_volume", "rank"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=feats, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    rows = []
    for name, part in (("train", train), ("test", test)):
        pred = model.transform(part)
        m = pred.agg(F.count(F.lit(1)).alias("rows"), F.sum("label").alias("pos"),
                     F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
        score = auc.evaluate(pred) if m["rows"] and 0 < (m["pos"] or 0) < m["rows"] else None
        rows.append((name, int(m["rows"]), int(m["pos"] or 0), m["acc"], score,
                     (m["pos"] or 0) / m["rows"] if m["rows"] else None))
    return spark.createDataFrame(rows, schema)


def trend_forecast(hist: DataFrame, as_of, half_life: int, horizon: int) -> DataFrame:
    """Per coin: log-linear trend of all days up to ``as_of``, extrapolated
    ``horizon`` days ahead. A day's weight halves every ``half_life`` days back."""
    t = F.datediff("snapshot_date", F.lit(as_of)).cast("double")
    rows = hist.where(F.col("snapshot_date") <= F.lit(as_of)).select(
        "coin_id", "snapshot_date", "market_cap_usd", t.alias("t"), F.log("market_cap_usd").alias("y"),
        F.pow(F.lit(2.0), t / half_life).alias("w"))
    sums = rows.groupBy("coin_id").agg(
        F.sum("w").alias("w"), F.sum(F.expr("w * t")).alias("wt"), F.sum(F.expr("w * y")).alias("wy"),
        F.sum(F.expr("w * t * t")).alias("wtt"), F.sum(F.expr("w * t * y")).alias("wty"),
        F.count(F.lit(1)).alias("days_used"),
        F.max(F.struct("snapshot_date", "market_cap_usd"))["market_cap_usd"].alias("last_market_cap"))
    slope = F.when(F.col("days_used") > 1, F.expr("try_divide(w * wty - wt * wy, w * wtt - wt * wt)"))
    fit = sums.where("w > 0").withColumn("slope", F.coalesce(slope, F.lit(0.0)))
    level = F.expr("(wy - slope * wt) / w")
    return fit.select("coin_id", "last_market_cap", F.exp(level + F.col("slope") * horizon).alias("forecast"),
                      (F.exp("slope") - 1).alias("daily_growth"), "days_used")


def cap_forecast_7d(spark: SparkSession, folder: str, n: int = 10, half_life: int = 15,
                    horizon: int = 7) -> DataFrame:
    """Forecast each current top-``n`` coin's market cap ``horizon`` days after
    the last snapshot date, from a log-linear trend over its whole history (raw
    zone, plus the existing fact for older days) in which recent days weigh most.

    ``backtest_error`` scores the method on held-out data: the same forecast
    made ``horizon`` days before the last date, as a relative error against
    the coin's market cap on the last date (null without both).
    """
    daily = _daily(spark, folder).where(F.col("market_cap_usd") > 0).select(
        "coin_id", "snapshot_date", "market_cap_usd", "market_cap_rank")
    last_day = daily.agg(F.max("snapshot_date").alias("d")).first()["d"]
    schema = ("coin_id string, last_date date, forecast_date date, last_market_cap double, "
              "forecast_market_cap double, daily_growth double, days_used bigint, backtest_error double")
    if last_day is None:
        return spark.createDataFrame([], schema)
    w = Window.partitionBy("snapshot_date").orderBy(F.col("market_cap_usd").desc(), "coin_id")
    top = (daily.where(F.col("snapshot_date") == F.lit(last_day))
           .withColumn("_p", F.row_number().over(w)).where(F.col("_p") <= n).select("coin_id"))
    keys = asset_dim(spark, folder).select("asset_key", "coin_id")
    older = (snapshot_fact(spark, folder).where(F.col("market_cap_usd") > 0).join(keys, "asset_key")
             .groupBy("coin_id", "snapshot_date").agg(F.max("market_cap_usd").alias("market_cap_usd")))
    hist = (daily.select("coin_id", "snapshot_date", "market_cap_usd")
            .unionByName(older.join(daily.select("coin_id", "snapshot_date"),
                                    ["coin_id", "snapshot_date"], "left_anti"))
            .join(F.broadcast(top), "coin_id"))
    now = trend_forecast(hist, last_day, half_life, horizon)
    past = trend_forecast(hist, F.date_sub(F.lit(last_day), horizon), half_life, horizon).select(
        "coin_id", F.col("forecast").alias("_past"))
    actual = hist.where(F.col("snapshot_date") == F.lit(last_day)).select(
        "coin_id", F.col("market_cap_usd").alias("_actual"))
    out = now.join(past, "coin_id", "left").join(actual, "coin_id", "left")
    return out.select(
        "coin_id", F.lit(last_day).cast("date").alias("last_date"),
        F.date_add(F.lit(last_day), horizon).alias("forecast_date"), "last_market_cap",
        F.col("forecast").alias("forecast_market_cap"), "daily_growth", "days_used",
        (F.abs(F.col("_past") - F.col("_actual")) / F.col("_actual")).alias("backtest_error"))
