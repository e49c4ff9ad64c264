"""Customer activity segments: k-means clusters of customers by transaction behaviour.

Features per customer come from the fact table in one aggregation (map-side combined, so a very
active customer costs one partial row per partition): transaction count, total and mean absolute
amount, active days, share of inflows, distinct transaction types. Heavy-tailed features are
log-scaled and all are standardised; MLlib's distributed k-means (k-means|| initialisation, fixed
seed) assigns each customer a segment. Only the k centres ever reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.numbers import REPORT_MONEY, money_sum
from starledger.sources.tables import materialise

DEFAULT_SEGMENTS = 4
DEFAULT_SEED = 42
FEATURES = ("log_txn_count", "log_abs_amount", "log_mean_abs_amount", "log_active_days", "inflow_share", "type_count")


def activity_features(fact: DataFrame, dim_cust: DataFrame) -> DataFrame:
    amount = F.col("amount").cast("double")
    per_customer = (
        fact.where(F.col("dim_customer_id").isNotNull())
        .groupBy("dim_customer_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            money_sum("amount").alias("amount_total"),
            F.sum(F.abs(amount)).alias("abs_amount"),
            F.countDistinct("transaction_date").alias("active_days"),
            F.avg(F.when(amount > 0, 1.0).otherwise(0.0)).alias("inflow_share"),
            F.countDistinct("dim_transaction_type_id").alias("type_count"),
        )
    )
    ids = dim_cust.where(F.col("customer_id").isNotNull()).select("dim_customer_id", "customer_id")
    return per_customer.join(ids, "dim_customer_id").select(
        "customer_id",
        "txn_count",
        "amount_total",
        "active_days",
        F.log1p("txn_count").alias("log_txn_count"),
        F.log1p("abs_amount").alias("log_abs_amount"),
        F.log1p(F.col("abs_amount") / F.col("txn_count")).alias("log_mean_abs_amount"),
        F.log1p("active_days").alias("log_active_days"),
        "inflow_share",
        F.col("type_count").cast("double").alias("type_count"),
    )


def fit_segments(features: DataFrame, k: int = DEFAULT_SEGMENTS, seed: int = DEFAULT_SEED):
    """Standardise the activity features and fit k-means; returns the fitted pipeline model."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30),
        ]
    )
    return pipeline.fit(features)


def customer_activity_segments(
    fact: DataFrame, dim_cust: DataFrame, k: int = DEFAULT_SEGMENTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """One row per customer with transactions: its segment (0..k-1) and headline features."""
    # Fitting reads the features several times; each would work out the whole fact again.
    features = materialise(activity_features(fact, dim_cust))
    model = fit_segments(features, k, seed)
    return model.transform(features).select(
        "customer_id",
        F.col("segment").cast("int").alias("segment"),
        "txn_count",
        F.col("amount_total").cast(REPORT_MONEY).alias("amount_total"),
        "active_days",
    )
