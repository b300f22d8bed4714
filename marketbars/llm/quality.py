"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules apply first: a document needs at least 20 words, with at most 30% of them in repeated n-grams.
The statistics of all passing documents are transformed to be roughly normal, and a robust mean and covariance
are estimated per language and source. A document is an outlier if its Mahalanobis distance would be
extremely unlikely under a normal distribution.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    stage_python_pass,
    exclude_doc_ids,
)
from marketbars.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from marketbars.llm.text_statistics import STATISTIC_COLUMNS, compute_text_statistics
from marketbars.sources.workspace import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Ratio features as (numerator, denominator, minimum standard deviation after the arcsine transform).
# The floor prevents a single phone number from being an outlier in a source that has no other digits.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_punctuation", "word_chars", 0.05),
    ("n_capitals", "word_chars", 0.07),
    ("n_digits", "word_chars", 0.15),
    ("n_dup_lines", "n_lines", 0.2),
    ("n_repeat_words", "n_words", 0.2),
    ("n_stutters", "n_words", 0.1),
)
_MIN_LOG_WORD_LENGTH_SPREAD = 0.1
_DIMENSIONS = len(_RATIO_FEATURES) + 1


@dataclass(frozen=True)
class QualitySettings:
    """``support`` is the assumed inlier fraction of a group, and ``false_alarm_rate`` is the normal tail
    probability beyond the distance threshold. Fitting a group requires ``min_group_size`` distinct documents.
    """

    support: float = 0.75
    false_alarm_rate: float = 1e-6
    min_group_size: int = 50

    def __post_init__(self) -> None:
        if not (0.5 <= self.support < 1 and 0 < self.false_alarm_rate < 1):
            raise ValueError(
                f"The support must lie in [0.5, 1) and the false alarm rate in (0, 1): {self}"
            )


def fails_base_rules() -> Column:
    """Return a predicate on the ``compute_text_statistics`` columns: the text is too short or too repetitive."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > n_words * MAX_REPEAT_PERCENT
    )


def evaluate_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, statistics, ``base_failed``, scoring ``model``, ``distance`` and ``kept``.

    A language and source pair with too few documents falls back to the language model, then to the corpus-wide
    model. If the corpus is also too small, ``distance`` is null and only the base rules apply.
    A null language or source is treated as a regular value. Null or empty text fails the base rules, and
    long text is not truncated. Duplicate rows get the same result, and other columns are ignored.
    """
    stats_df = stage_python_pass(
        compute_text_statistics(select_id_and_text(documents, "lang", "source")),
        "text-statistics",
    )
    features_df = stats_df.withColumns(
        {"base_failed": fails_base_rules(), "groups": _group_fallback_keys()}
    )
    features_df = features_df.withColumn(
        "vector", F.when(~F.col("base_failed"), _variance_stabilized_features())
    )
    points = features_df.filter("NOT base_failed").select("groups", "vector")
    models = fit_robust_covariance(
        points, _DIMENSIONS, settings.support, settings.min_group_size
    )
    candidate_groups = (
        points.select("groups")
        .distinct()
        .select("groups", F.posexplode("groups").alias("width", "group"))
    )
    most_specific_fit = F.min_by(
        F.struct("group", "centre", "whitening"), "width"
    ).alias("fit")
    selected_models = stage(
        candidate_groups.join(models, "group").groupBy("groups").agg(most_specific_fit),
        "models",
    )
    squared_distance = squared_mahalanobis_distance(
        F.col("vector"), F.col("fit.centre"), F.col("fit.whitening"), _DIMENSIONS
    )
    scored_df = features_df.join(
        broadcast_if_small(selected_models), "groups", "left"
    ).select(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        F.col("fit.group").alias("model"),
        F.sqrt(squared_distance).alias("distance"),
    )
    max_distance = (
        chi_square_quantile(1 - settings.false_alarm_rate, _DIMENSIONS) ** 0.5
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed")
        & F.coalesce(F.col("distance") <= max_distance, F.lit(True)),
    )


def drop_low_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Drop all rows that share a ``doc_id`` with a row rejected by ``evaluate_quality``, preserving all columns."""
    return exclude_doc_ids(
        documents, evaluate_quality(documents, settings).filter("NOT kept")
    )


def _group_fallback_keys() -> Column:
    def group_key(*columns: str) -> Column:
        return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

    return F.array(group_key("lang", "source"), group_key("lang"), F.lit("{}"))


def _variance_stabilized_features() -> Column:
    """Apply log and arcsine square root transforms so the variance is roughly independent of the mean."""
    word_length = (
        F.log(F.greatest("word_chars", "n_words") / F.col("n_words"))
        / _MIN_LOG_WORD_LENGTH_SPREAD
    )
    return F.array(
        word_length,
        *[
            F.asin(F.sqrt(F.col(numerator) / F.col(denominator))) / min_std
            for numerator, denominator, min_std in _RATIO_FEATURES
        ],
    )
