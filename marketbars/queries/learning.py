"""Queries that train a model on the stored history, save it and use it for scoring.

Models are saved to ``model_path`` if provided, or to a new subdirectory of the shared work folder otherwise.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.learning import anomalies, direction, jumps, regimes, segments, volume
from marketbars.learning.models import save_model, train_test_split_by_date
from marketbars.operators.indicators import enrich
from marketbars.operators.keyed import join_by_date
from marketbars.operators.signals import compute_signal_forward_returns
from marketbars.queries.defaults import TRAINING_CUTOFF
from marketbars.sources.inputs import DataFolder
from marketbars.sources.table import VersionedTable
from marketbars.sources.workspace import stage, new_work_folder


def predict_next_direction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability of a higher next close for bars on or after the cutoff, training on earlier bars."""
    examples = stage(
        direction.direction_examples(DataFolder(spark, data_dir).daily_bars()),
        "direction-examples",
    )
    train_df, test_df = train_test_split_by_date(
        examples.filter(F.isnotnull("next_date")), cutoff, "next_date"
    )
    model = direction.train_direction_model(train_df)
    save_model(spark, model, model_path or new_work_folder(spark, "direction-model"))
    return direction.score_direction(model, test_df)


def forecast_volume(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Forecast the next bar's volume for bars on or after the cutoff, training on earlier bars."""
    examples = stage(
        volume.volume_examples(DataFolder(spark, data_dir).daily_bars()),
        "volume-examples",
    )
    train_df, test_df = train_test_split_by_date(
        examples.filter(F.isnotnull("next_date")), cutoff, "next_date"
    )
    model = volume.train_volume_model(train_df)
    save_model(spark, model, model_path or new_work_folder(spark, "volume-model"))
    return volume.score_volume(model, test_df)


def classify_jumps(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the probability that each price jump on or after the cutoff is a split, training on earlier jumps."""
    inputs = DataFolder(spark, data_dir)
    examples = stage(
        jumps.build_jump_examples(inputs.daily_bars(), inputs.corporate_actions()),
        "jump-examples",
    )
    train_df, test_df = train_test_split_by_date(examples, cutoff, "date")
    model = jumps.train_jump_model(train_df)
    save_model(spark, model, model_path or new_work_folder(spark, "jump-model"))
    return jumps.score_jumps(model, test_df)


def cluster_tickers(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster tickers into four segments by price movement and liquidity."""
    profiles = stage(
        segments.build_ticker_profiles(DataFolder(spark, data_dir).daily_bars()),
        "ticker-profiles",
    )
    centroid_table = VersionedTable(
        spark, model_path or new_work_folder(spark, "segment-centres")
    )
    centroid_table.replace(
        segments.fit_centroids(
            profiles, segments.PROFILE_FEATURES, segments.NUM_SEGMENTS
        )
    )
    return profiles.withColumn(
        "segment", segments.nearest_segment(centroid_table.read())
    )


def bar_anomaly_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each bar's anomaly score, the reason for it and a flag for manual review."""
    features = stage(
        anomalies.compute_anomaly_features(DataFolder(spark, data_dir).daily_bars()),
        "bar-measures",
    )
    model_table = VersionedTable(
        spark, model_path or new_work_folder(spark, "anomaly-model")
    )
    model_table.replace(anomalies.train_anomaly_model(features))
    return anomalies.score_anomalies(model_table.read(), features)


def market_regimes(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each day's market regime (calm or turbulent) with the underlying features."""
    features = stage(
        regimes.compute_regime_features(
            enrich(DataFolder(spark, data_dir).daily_bars())
        ),
        "market-mood",
    )
    centroid_table = VersionedTable(
        spark, model_path or new_work_folder(spark, "regime-centres")
    )
    centroid_table.replace(regimes.train_regime_model(features))
    return regimes.label_regimes(centroid_table.read(), features)


def signal_returns_by_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns for each signal type, grouped by market regime."""
    regime_labels = market_regimes(spark, data_dir).select("date", "regime")
    return compute_signal_forward_returns(
        join_by_date(enrich(DataFolder(spark, data_dir).daily_bars()), regime_labels),
        by=["regime"],
    )
