"""Predict ratings from review text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    try_divide,
    upper,
)

from innledger.functions.money import coalesce_zero
from innledger.sources.tables import Source, open_tables
from innledger.sources.workspace import materialize

WORST, BEST = 1.0, 5.0
# Pseudo-count of average-rated reviews per term, which shrinks rare terms' scores towards zero.
_SMOOTHING_REVIEW_COUNT = 2
# Term scores are integer thousandths of a rating point, so their sums do not depend on row order.
_SCALE = 1_000


def _extract_terms(reviews: DataFrame) -> DataFrame:
    """Return one row per unigram or bigram ``term``. Bigrams distinguish "not bad" from "bad".

    Comments without words are retained with a null term.
    """
    # Uppercasing first also case-folds letters such as U+00DF (sharp s), which uppercases to "SS".
    words = regexp_extract_all(lower(upper("comments")), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    bigram = concat("word", lit(" "), get("words", col("position") + 1))
    return (
        reviews.withColumn("words", words)
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select("review_id", "rating", explode(array("word", bigram)).alias("term"))
    )


def predict_review_rating(
    spark: SparkSession, source: Source, hold_out_every: int = 5
) -> DataFrame:
    """Predict ratings from comments, for reviews without a valid rating and for a holdout set.

    One pass over the reviews rated 1 to 5 computes each term's score (``lean``): how far its
    reviews' ratings deviate from the mean. The prediction is the mean plus the average score of the
    comment's terms, weighted by squared score so that informative terms outweigh neutral ones.
    Reviews whose id is a multiple of ``hold_out_every`` are excluded from training, so the result
    can also be used to measure model error.
    """
    reviews = open_tables(spark, source)["reviews"].select(
        "review_id", "rating", "comments"
    )
    reviews = reviews.dropna(subset=["comments"])
    is_eligible = col("rating").between(WORST, BEST) & (
        col("review_id") % hold_out_every != 0
    )
    is_training = coalesce(is_eligible, lit(False))
    training_df = reviews.filter(is_training)
    scoring_df = reviews.filter(~is_training)

    ratings = training_df.select("review_id", "rating").distinct()
    mean_rating = ratings.agg(avg("rating")).first()[0] or (WORST + BEST) / 2
    smoothed_deviation = (F.sum("rating") - count("*") * mean_rating) / (
        count("*") + _SMOOTHING_REVIEW_COUNT
    )
    term_scores = materialize(
        _extract_terms(training_df.distinct())
        .groupBy("term")
        .agg(F.round(smoothed_deviation * _SCALE).cast("long").alias("lean"))
    )

    score = col("lean")
    weighted_score = (
        coalesce_zero(try_divide(F.sum(score * score * score), F.sum(score * score)))
        / _SCALE
    )
    clipped_rating = least(
        greatest(weighted_score + mean_rating, lit(WORST)), lit(BEST)
    )
    return (
        _extract_terms(scoring_df.distinct())
        .join(term_scores, "term", "left")
        .groupBy("review_id", "rating")
        .agg(clipped_rating.alias("predicted_rating"))
    )
