"""Churn scoring: features per account, an unregularised logistic
regression fitted with Spark ML, and risk tiers.

Features are built with joins and aggregates over the staged tables; the fit
is Spark ML's distributed L-BFGS, so no account data is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.exprs import as_datetime, date_lit
from meterline.operators.joins import current_customers

FEATURES = ("days_since_last_activity", "monthly_revenue", "support_tickets")
CHURN_SCORES = (
    "account_id string, days_since_last_activity int, monthly_revenue double, "
    "support_tickets bigint, is_churned int, churn_probability double")

NO_ACTIVITY_DAYS = 999


def churn_features(raw_customers: DataFrame, requests: DataFrame, monthly: DataFrame,
                   tickets: DataFrame, as_of) -> DataFrame:
    """One row per account of the current customer rows.

    ``requests`` are staged requests (both logs); ``monthly`` the monthly
    customer revenue mart; ``tickets`` one row per support ticket with an
    ``account_id``.
    """
    run = as_datetime(as_of)
    accounts = current_customers(raw_customers).select(
        "account_id", F.when(F.col("is_active").eqNullSafe(False), 1).otherwise(0)
        .alias("is_churned"))
    last_seen = requests.groupBy("account_id").agg(F.max("event_date").alias("_last"))
    year = run.year
    revenue = (monthly.where((F.col("month_start_date") >= date_lit(dt.date(year, 1, 1)))
                             & (F.col("month_start_date") < date_lit(dt.date(year + 1, 1, 1))))
               .groupBy("account_id")
               .agg(F.avg(F.col("total_net_revenue").cast("double")).alias("_rev")))
    ticket_counts = tickets.groupBy("account_id").agg(F.count(F.lit(1)).alias("_tickets"))
    return (accounts.join(last_seen, "account_id", "left")
            .join(revenue, "account_id", "left")
            .join(ticket_counts, "account_id", "left")
            .select(
                "account_id",
                F.coalesce(F.datediff(date_lit(run), F.col("_last")),
                           F.lit(NO_ACTIVITY_DAYS)).cast("int").alias("days_since_last_activity"),
                F.coalesce(F.col("_rev"), F.lit(0.0)).alias("monthly_revenue"),
                F.coalesce(F.col("_tickets"), F.lit(0)).cast("bigint").alias("support_tickets"),
                "is_churned"))


def fit_churn_model(features: DataFrame, max_iter: int = 200) -> PipelineModel:
    """Unregularised maximum-likelihood logistic regression with intercept."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, maxIter=max_iter,
                            tol=1e-10, standardization=True)
    data = features.withColumn("label", F.col("is_churned").cast("double"))
    return Pipeline(stages=[assembler, lr]).fit(data)


def score_churn(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "account_id", *FEATURES, "is_churned",
        vector_to_array("probability")[1].alias("churn_probability"))


def churn_scores(features: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on all accounts, store the fitted model when a path is given, and
    score every account."""
    model = fit_churn_model(features)
    if model_path:
        model.write().overwrite().save(model_path)
    return score_churn(model, features)


def risk_tiers(scores: DataFrame, threshold: float = 0.7) -> DataFrame:
    """'high' when the churn probability exceeds ``threshold``, else 'low'."""
    return scores.select(
        "account_id", "churn_probability",
        F.when(F.col("churn_probability") > threshold, F.lit("high")).otherwise(F.lit("low"))
        .alias("risk_tier"))
