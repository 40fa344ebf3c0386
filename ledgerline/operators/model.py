"""A fraud-likelihood model for customer-hours, trained on analyst verdicts with Spark MLlib."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import hour_label, parse_number

FEATURES = ["no_of_txn", "amount_sum", "amount_max", "overdrafts", "cross_border_share", "trailing_max"]


def hour_features(timed: DataFrame, trailing_max: DataFrame | None = None) -> DataFrame:
    """Per customer-hour: count, amount moved, largest amount, overdrafts, cross-border share,
    and (when given) the highest trailing one-hour count of its rows."""
    amount = parse_number("amount")
    flag = F.trim("isUnauthorizedOverdraft")
    overdraft = (flag == "1") | (F.lower(flag) == "true")
    orig, dest = F.upper(F.trim("countryOrig")), F.upper(F.trim("countryDest"))
    cross = orig.isNotNull() & dest.isNotNull() & (orig != dest)
    feats = timed.groupBy("customer_id", hour_label("event_time").alias("event_hour")).agg(
        F.count(F.lit(1)).cast("double").alias("no_of_txn"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount_sum"),
        F.coalesce(F.max(amount), F.lit(0.0)).alias("amount_max"),
        F.count_if(F.coalesce(overdraft, F.lit(False))).cast("double").alias("overdrafts"),
        F.avg(F.coalesce(cross, F.lit(False)).cast("double")).alias("cross_border_share"),
    )
    if trailing_max is None:
        return feats.withColumn("trailing_max", F.col("no_of_txn"))
    return feats.join(trailing_max, ["customer_id", "event_hour"], "left").withColumn(
        "trailing_max", F.coalesce(F.col("trailing_max").cast("double"), F.col("no_of_txn"))
    )


def fit_fraud_model(train: DataFrame, features: list[str] = FEATURES) -> PipelineModel:
    """Logistic regression on standardised features; ``train`` carries ``label`` (1.0 fraud, 0.0 legit)."""
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    return pipeline.fit(train)


def score(model: PipelineModel, hours: DataFrame) -> DataFrame:
    """Add ``fraud_score``: the model's probability that the hour is fraud."""
    scored = model.transform(hours)
    return scored.withColumn("fraud_score", vector_to_array("probability")[1]).drop(
        "_raw", "_features", "rawPrediction", "probability", "prediction"
    )
