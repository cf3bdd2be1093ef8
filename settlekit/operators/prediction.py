"""Learned probability that a trade fails to settle, from what is known at booking."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.operators.rules import flag_near_holiday

FEATURES = ["counterparty_age", "near_holiday", "risk_rating", "region"]


def booking_features(trades: DataFrame, counterparties: DataFrame, cal: DataFrame) -> DataFrame:
    """Trades with the text features the model learns from; an unknown counterparty has its own values."""
    dim = counterparties.select("counterparty_id", "onboard_date", "risk_rating")
    age = F.datediff("trade_date", "onboard_date")
    known = flag_near_holiday(trades, cal).join(dim, "counterparty_id", "left")
    return known.select(
        "transaction_id", "trade_date", F.coalesce(F.col("status") == "Failed", F.lit(False)).cast("int").alias("is_failed"),
        F.when(age.isNull(), "unknown").when(age < 90, "new").when(age < 365, "first year").otherwise("older").alias("counterparty_age"),
        F.col("near_holiday").cast("string").alias("near_holiday"),
        F.coalesce("risk_rating", F.lit("unknown")).alias("risk_rating"), F.coalesce("region", F.lit("unknown")).alias("region"))


def predict_settlement_failures(trades: DataFrame, counterparties: DataFrame, cal: DataFrame, cutoff: dt.date) -> DataFrame:
    """Failure probability of every trade dated ``cutoff`` or later, by a logistic regression
    over all earlier ones.

    Trades with the same features and outcome are counted first, so the regression runs over
    as many weighted rows as there are combinations. Where the past holds no trades, or only
    one outcome, every trade gets the smoothed share of failures.
    """
    rows = booking_features(trades, counterparties, cal)
    past = rows.where(F.col("trade_date") < F.lit(cutoff)).groupBy(*FEATURES, "is_failed").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    past = past.checkpoint()
    scored = rows.where(F.col("trade_date") >= F.lit(cutoff))
    total = past.agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("n"), F.coalesce(F.sum(F.col("is_failed") * F.col("weight")), F.lit(0.0)).alias("failed")).first()
    out = ["transaction_id", "trade_date", "is_failed"]
    if total["failed"] in (0, total["n"]):
        return scored.select(*out, F.lit((total["failed"] + 1) / (total["n"] + 2)).alias("failure_probability"))
    model = Pipeline(stages=[
        StringIndexer(inputCols=FEATURES, outputCols=[f"{c}_level" for c in FEATURES], stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_level" for c in FEATURES], outputCols=[f"{c}_flags" for c in FEATURES], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_flags" for c in FEATURES], outputCol="features"),
        LogisticRegression(labelCol="is_failed", weightCol="weight", regParam=1e-4),
    ]).fit(past)
    return model.transform(scored).select(*out, vector_to_array("probability")[1].alias("failure_probability"))
