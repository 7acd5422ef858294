"""Next-day forecast of each sector's equal-weight return from its recent returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.prices import member_returns, sector_means
from ledgerline.operators.upsert import VersionedTable
from ledgerline.session import scratch_path
from ledgerline.sources.landed import Landed


def lagged_sector_returns(means: DataFrame, lags: int = 5) -> DataFrame:
    """Per sector and date: the last ``lags`` mean returns as features and the next one as label."""
    w = Window.partitionBy("sector").orderBy("date")
    out = means.select("sector", "date", "mean_ret", F.lead("mean_ret").over(w).alias("next_ret"),
                       F.lead("date").over(w).alias("next_date"),
                       *[F.lag("mean_ret", i).over(w).alias(f"lag{i}") for i in range(1, lags)])
    return out.withColumnRenamed("mean_ret", "lag0")


def forecast(means: DataFrame, lags: int = 5, train_share: float = 0.8, model_path: str | None = None) -> DataFrame:
    """Fit a linear model on the earlier dates and forecast the later ones (held out by time).

    The split date is the ``train_share`` quantile of all dates, computed by
    Spark; only that one date reaches the driver.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = lagged_sector_returns(means, lags).dropna()
    rows = rows.withColumn("_day", F.datediff("date", F.lit("1970-01-01")).cast("double"))
    cut = rows.approxQuantile("_day", [train_share], 0.001)
    cut_day = cut[0] if cut else 0.0
    train, test = rows.where(F.col("_day") <= cut_day), rows.where(F.col("_day") > cut_day)
    features = [f"lag{i}" for i in range(lags)]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="sector", outputCol="_sector_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol="_sector_idx", outputCol="_sector_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=features + ["_sector_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="next_ret", predictionCol="predicted_ret",
                         regParam=0.01, elasticNetParam=0.0),
    ])
    model = pipeline.fit(train)
    if model_path is not None:
        model.save(VersionedTable(means.sparkSession, model_path).next_path())
    return model.transform(test).select("sector", "date", "next_date", F.col("next_ret").alias("actual_ret"),
                                        "predicted_ret")


def sector_return_forecast(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Forecast each sector's next-day equal-weight return on held-out later dates."""
    means = sector_means(member_returns(Landed(spark, root)))
    return forecast(means, model_path=model_path or scratch_path(spark, "sector_return_model"))
