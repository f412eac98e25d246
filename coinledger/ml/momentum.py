"""Models over clean daily facts: next-week direction and volatility regimes.

Both are MLlib estimators fitted on distributed DataFrames; features are
built with window functions over the calendar (per coin, bounded by the
number of days), never collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinledger.functions import pct_return
from coinledger.operators.analytics import rolling_volatility, volatility_consistency
from coinledger.operators.facts import calendar_returns
from coinledger.session import materialize

FEATURES = ["r1", "r7", "r30", "vol"]


def momentum_features(clean: DataFrame, horizon: int = 7) -> DataFrame:
    """Per coin and day: trailing 1/7/30-day returns, 30-day volatility and the next ``horizon``-day return.

    ``label`` is 1.0 when the next return is positive, 0.0 otherwise; rows
    lacking any feature or the future price are left out.
    """
    p = clean.select("id", "date", "current_price")
    r = calendar_returns(p, None, (1, 7, 30), names=("r1", "r7", "r30"))
    vol = rolling_volatility(p, 30).select("id", "date", "vol")
    w = Window.partitionBy("id").orderBy(F.unix_date("date")).rangeBetween(horizon, horizon)
    fwd = r.withColumn("forward", pct_return(F.max("current_price").over(w), F.col("current_price")))
    rows = fwd.join(vol, ["id", "date"])
    ready = rows.dropna(subset=[*FEATURES, "forward"])
    return ready.withColumn("label", (F.col("forward") > 0).cast("double"))


def momentum_sign_classifier(clean: DataFrame, train_fraction: float = 0.7, horizon: int = 7) -> DataFrame:
    """Fit a logistic regression of next-week direction on trailing returns and volatility.

    The split is by time: days up to the ``train_fraction`` quantile of the
    feature days train the model, later days test it, so no future leaks into
    training. Returns every feature row with its ``split``, the predicted
    ``prediction`` and the probability ``p_up`` of a rise.
    """
    # the fit passes over its input many times: compute the features once
    data = materialize(momentum_features(clean, horizon).withColumn("_day", F.unix_date("date")))
    # one scalar (the cut-off day) comes back to the driver; the rows stay distributed
    cutoff = data.agg(F.percentile_approx("_day", train_fraction, 10_000)).first()[0]
    if cutoff is None:  # no coin has enough prices: nothing to learn from, and no rows to predict
        nothing = {name: F.lit(None).cast(kind) for name, kind in (("split", "string"), ("prediction", "double"), ("p_up", "double"))}
        return data.withColumns(nothing).select("id", "date", *FEATURES, "forward", "label", *nothing)
    tagged = data.withColumn(
        "split", F.when(F.col("_day") <= F.lit(cutoff), F.lit("train")).otherwise(F.lit("test"))
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    ).fit(tagged.where(F.col("split") == "train"))
    scored = model.transform(tagged)
    return scored.select(
        "id",
        "date",
        *FEATURES,
        "forward",
        "label",
        "split",
        "prediction",
        vector_to_array("probability")[1].alias("p_up"),
    )


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy of the test rows against the share of the majority class among them."""
    t = scored.where(F.col("split") == "test")
    return t.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg("label"), 1 - F.avg("label")).alias("majority_rate"),
    )


def volatility_clusters(clean: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """Group coins into ``k`` volatility regimes by k-means on their standardized volatility profile.

    The profile is the mean and maximum of each coin's rolling 30-day
    volatility, taken as ``log1p``; its coefficient of variation is reported
    beside the regime. Clusters are renumbered by ascending mean
    volatility, so ``regime`` 0 is always the calmest.
    """
    vol = rolling_volatility(clean.select("id", "date", "current_price"), 30)
    prof = volatility_consistency(vol).join(
        vol.groupBy("id").agg(F.max("vol").alias("vol_max")), "id"
    ).withColumn("vol_cv", F.coalesce(F.col("vol_cv"), F.lit(0.0)))
    # volatility levels spread over orders of magnitude: cluster on their logarithms
    prof = materialize(
        prof.withColumn("_lmean", F.log1p("vol_mean")).withColumn("_lmax", F.log1p("vol_max"))
    )
    cols = ["vol_mean", "vol_cv", "vol_max"]
    if prof.isEmpty():
        return prof.select("id", F.lit(None).cast("int").alias("regime"), "n", *cols)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_lmean", "_lmax"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_cluster"),
        ]
    ).fit(prof)
    assigned = model.transform(prof)
    order = assigned.groupBy("_cluster").agg(F.avg("vol_mean").alias("_m"))
    ranked = order.withColumn("regime", F.row_number().over(Window.orderBy("_m", "_cluster")).cast("int") - 1)
    return assigned.join(F.broadcast(ranked.select("_cluster", "regime")), "_cluster").select(
        "id", "regime", "n", *cols
    )
