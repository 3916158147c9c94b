"""Segment guests by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
)

from innledger.functions.money import coalesce_zero
from innledger.plans.reports.totals import aggregate_payments
from innledger.sources.tables import Source, Tables, open_tables
from innledger.sources.workspace import materialize

_RFM_COLUMNS = ["recency_days", "reservation_count", "paid_amount"]


def _build_customer_profiles(db: Tables) -> DataFrame:
    as_of_date = db["reservations"].agg(F.max("reservation_date")).scalar()
    return (
        db["reservations"]
        .groupBy("customer_id")
        .agg(
            F.max("reservation_date").alias("latest"),
            count("*").alias("reservation_count"),
        )
        .join(db["customers"].select("customer_id"), "customer_id")
        .join(aggregate_payments(db["payments"], "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            datediff(as_of_date, "latest").alias("recency_days"),
            "reservation_count",
            coalesce_zero("total_amount").alias("paid_amount"),
        )
    )


def segment_customers(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster guests with at least one reservation by recency, frequency and spend.

    K-means runs on the log-transformed, standardised features. Segments are numbered from 0 in
    ascending order of centroid spend, so labels keep their meaning across runs.
    """
    profiles = materialize(_build_customer_profiles(open_tables(spark, source)))
    log_features = array(
        *[log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _RFM_COLUMNS]
    )
    if not profiles.agg(F.min(log_features) < F.max(log_features)).first()[0]:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("logs", array_to_vector(log_features))
    stages = [
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=segments, seed=1, maxIter=30, tol=0.01),
    ]
    model = Pipeline(stages=stages).fit(features_df)
    centroid_spend = [centroid[-1] for centroid in model.stages[-1].clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = (array_position(lit(clusters_by_spend), col("prediction")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(
        *profiles.columns, segment.alias("segment")
    )
