"""Predict the risk that a reservation is never paid."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, greatest, least, lit, log1p

from innledger.functions.dates import TimestampLike, timestamp_literal
from innledger.operators.skew import join_aggregate
from innledger.sources.tables import Source, open_tables
from innledger.sources.workspace import materialize

_CATEGORICAL_COLUMNS = ["room_type", "service_id"]
_FEATURE_COLUMNS = ["lead_weeks", "nights", *_CATEGORICAL_COLUMNS]


def _clip(value: Column, upper_bound: int) -> Column:
    """Clip ``value`` to ``[0, upper_bound]`` so that a mistyped date cannot distort the fit."""
    return least(greatest(value, lit(0)), lit(upper_bound))


def _with_features(bookings: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=[*_FEATURE_COLUMNS, "log_lead"],
        categoricalCols=_CATEGORICAL_COLUMNS,
        numFeatures=1 << 12,
        outputCol="features",
    )
    return hasher.transform(bookings.withColumn("log_lead", log1p("lead_weeks")))


def predict_unpaid(
    spark: SparkSession,
    source: Source,
    train_before: TimestampLike = "2025-01-01",
    max_lead_weeks: int = 52,
    max_nights: int = 14,
) -> DataFrame:
    """Return non-payment risk and actual outcome for reservations made on or after ``train_before``.

    A logistic regression is trained on all earlier reservations, using only features known at
    booking time: lead time in weeks, nights, room type and service. Reservations with identical
    features form one weighted example and share one score, so model cost depends on the number of
    distinct feature combinations. Lead time and stay length are capped at ``max_lead_weeks`` and
    ``max_nights``.
    """
    db = open_tables(spark, source)
    paid = db["payments"].select("reservation_id", lit(True).alias("paid")).distinct()
    lead_weeks = floor(datediff("checkin_date", "reservation_date") / 7)
    bookings = materialize(
        db["reservations"]
        .join(db["rooms"], "room_id", "left")
        .join(paid, "reservation_id", "left")
        .select(
            "reservation_id",
            col("paid").isNull().alias("unpaid"),
            (col("reservation_date") < timestamp_literal(train_before)).alias("trains"),
            _clip(lead_weeks, max_lead_weeks).alias("lead_weeks"),
            _clip(col("number_of_stay"), max_nights).alias("nights"),
            *_CATEGORICAL_COLUMNS,
        )
    )
    label = col("unpaid").cast("double").alias("label")
    training_df = materialize(
        bookings.filter("trains").groupBy(*_FEATURE_COLUMNS, label).count()
    )
    scoring_df = bookings.filter(~col("trains"))
    distinct_features = scoring_df.select(_FEATURE_COLUMNS).distinct()
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        risk = lit(0.5 if min_label is None else min_label)
    else:
        regression = LogisticRegression(
            weightCol="count", regParam=0.001, maxIter=25, tol=1e-4
        )
        distinct_features = regression.fit(_with_features(training_df)).transform(
            _with_features(distinct_features)
        )
        risk = vector_to_array("probability")[1]
    risk_scores = materialize(
        distinct_features.select(*_FEATURE_COLUMNS, F.round(risk, 6).alias("risk"))
    )
    return join_aggregate(scoring_df, risk_scores, _FEATURE_COLUMNS).select(
        "reservation_id", "unpaid", "risk"
    )
