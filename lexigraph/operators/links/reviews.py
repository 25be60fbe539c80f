"""Per-page verdicts from ``(review_id, page, spam)`` reviews, which may conflict."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_trusted_pages(reviews: DataFrame) -> DataFrame:
    """Return each ``page`` with at least one clean verdict and no spam verdicts."""
    return _aggregate_spam_flags(reviews).filter(~F.col("spam")).select("page")


def get_reported_pages(reviews: DataFrame) -> DataFrame:
    """Return each ``page`` with at least one spam verdict."""
    return _aggregate_spam_flags(reviews).filter(F.col("spam")).select("page")


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``(page, review_id, spam)`` for each page's latest review with a non-null verdict."""
    return (
        _filter_valid_verdicts(reviews)
        .groupBy("page")
        .agg(
            F.max("review_id").alias("review_id"),
            F.max_by("spam", "review_id").alias("spam"),
        )
    )


def _aggregate_spam_flags(reviews: DataFrame) -> DataFrame:
    return (
        _filter_valid_verdicts(reviews)
        .groupBy("page")
        .agg(F.bool_or("spam").alias("spam"))
    )


def _filter_valid_verdicts(reviews: DataFrame) -> DataFrame:
    return reviews.dropna(subset=["page", "spam"])
