"""Test the models on held-out bars, injected patterns and degenerate training data."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.clustering import KMeansSummary
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.learning import anomalies, direction, jumps, regimes, segments, volume
from marketbars.learning.models import load_model, save_model, train_test_split_by_date
from marketbars.operators.indicators import enrich
from marketbars.queries import learning, learning_sql
from marketbars.queries.signals_sql import SIGNAL_FORWARD_RETURNS
from marketbars.sources.inputs import DataFolder
from marketbars.sources.workspace import stage
from tests.building import bar_rows, bars, closes_from, day, make_df
from tests.comparing import assert_same_rows, assert_same_table, run_sql


def to_pandas(df):
    return df.toArrow().to_pandas()


def compute_roc_auc(labels, scores):
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


@pytest.mark.parametrize(
    ("query", "sql", "learned", "highest"),
    [
        (
            learning.predict_next_direction,
            learning_sql.NEXT_DIRECTION_LABELS,
            "p_up",
            1,
        ),
        (learning.forecast_volume, learning_sql.NEXT_VOLUME_LABELS, "forecast", 2**63),
        (learning.classify_jumps, learning_sql.LABELLED_JUMPS, "p_split", 1),
        (learning.cluster_tickers, learning_sql.TICKER_PROFILES, "segment", 3),
        (learning.bar_anomaly_scores, learning_sql.SCORED_BARS, "score", 1e9),
    ],
    ids=["direction", "volume", "jumps", "segments", "anomalies"],
)
def test_every_expected_row_has_prediction_in_range(
    spark, awkward_dir, query, sql, learned, highest
):
    result = query(spark, awkward_dir).toArrow()
    expected = run_sql(awkward_dir, sql)
    assert_same_table(result.select(expected.column_names), expected)
    assert result[learned].to_pandas().between(0, highest).all()


def test_direction_model_beats_chance_on_holdout(spark, sample_dir):
    scored_pdf = to_pandas(learning.predict_next_direction(spark, sample_dir))
    assert (
        scored_pdf.date.min() >= date(2022, 10, 1)
        and scored_pdf.p_up.between(0, 1).all()
    )
    assert compute_roc_auc(scored_pdf.went_up, scored_pdf.p_up) > 0.55


def test_volume_forecast_beats_moving_average_on_holdout(spark, sample_dir):
    scored_pdf = to_pandas(learning.forecast_volume(spark, sample_dir))
    log_volumes = np.log1p(
        scored_pdf[["next_volume", "forecast", "volume_sma_20"]].clip(lower=0)
    )
    mae = log_volumes.sub(log_volumes.next_volume, axis=0).abs().mean()
    assert np.isfinite(scored_pdf.forecast).all() and (scored_pdf.forecast >= 0).all()
    assert mae.forecast < 0.9 * mae.volume_sma_20


@pytest.mark.parametrize(
    "examples", [direction.direction_examples, volume.volume_examples]
)
def test_features_are_finite_and_have_no_lookahead(spark, awkward_dir, examples):
    bars_df = DataFolder(spark, awkward_dir).daily_bars()
    cutoff_filter = F.col("date") <= date(2022, 8, 15)
    point_in_time_df = examples(bars_df.where(cutoff_filter))
    full_history_df = examples(bars_df).where(cutoff_filter)
    assert_same_rows(
        *[
            df.select("ticker", "date", "features")
            for df in (point_in_time_df, full_history_df)
        ]
    )
    assert np.isfinite(np.stack(to_pandas(full_history_df).features)).all()


@pytest.fixture(scope="module")
def planted_jumps(spark):
    """Build jump examples with one injected event per ticker: a split, a bad tick or a high-volume crash."""
    rng = np.random.default_rng(11)
    rows, corporate_actions = [], []
    for i in range(150):
        ticker = f"T{i}"
        jump_day = int(rng.integers(10, 50))
        closes = closes_from(rng.normal(0, 1.5, 60))
        volumes = rng.lognormal(10, 0.4, 60)
        if i % 3 == 0:
            ratio = rng.choice([3, 4, 10, 0.2])
            closes[jump_day:], volumes[jump_day:] = (
                closes[jump_day:] / ratio,
                volumes[jump_day:] * ratio,
            )
            corporate_actions.append((ticker, day(jump_day), "split", None))
        elif i % 3 == 1:
            closes[jump_day] *= rng.choice([0, 0.1, 10])
        else:
            closes[jump_day:], volumes[jump_day] = (
                closes[jump_day:] * rng.uniform(0.2, 0.45),
                volumes[jump_day] * 8,
            )
        rows += bar_rows(ticker, closes, volumes)
    return stage(
        jumps.build_jump_examples(
            bars(spark, rows),
            make_df(spark, corporate_actions * 2, schemas.CORPORATE_ACTIONS),
        ),
        "jumps",
    )


def test_saved_jump_model_classifies_splits_on_holdout(spark, planted_jumps, tmp_path):
    train_df, test_df = train_test_split_by_date(planted_jumps, day(32), "date")
    save_model(spark, jumps.train_jump_model(train_df), str(tmp_path))
    scored_pdf = to_pandas(
        jumps.score_jumps(
            load_model(spark, LogisticRegressionModel, str(tmp_path)), test_df
        )
    )
    assert not scored_pdf.duplicated(["ticker", "date"]).any()
    assert compute_roc_auc(scored_pdf.is_split, scored_pdf.p_split) > 0.95


@pytest.mark.parametrize("training", ["is_split", "NOT is_split", "false"])
def test_jumps_are_scored_when_training_set_lacks_a_class(planted_jumps, training):
    scored_pdf = to_pandas(
        jumps.score_jumps(
            jumps.train_jump_model(planted_jumps.where(training)), planted_jumps
        )
    )
    assert scored_pdf.p_split.between(0, 1).all()


def test_tickers_are_assigned_to_nearest_centroid(spark, sample_dir):
    tickers_pdf = to_pandas(learning.cluster_tickers(spark, sample_dir))
    features = tickers_pdf[list(segments.PROFILE_FEATURES)]
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(tickers_pdf.segment).mean()
    nearest = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (nearest == tickers_pdf.segment).mean() >= 0.98
    )


@pytest.mark.parametrize("distinct", [[], [1.0], [1.0, 2.0], [1.0, 1.001, 1.002, 1e6]])
def test_segment_count_matches_distinct_point_count(spark, distinct):
    rows = [(value, 7.0) for value in distinct + distinct[:1] * 30]
    points_df = make_df(spark, rows, "typical_move double, liquidity double")
    centroids = segments.fit_centroids(
        points_df, segments.PROFILE_FEATURES, segments.NUM_SEGMENTS
    )
    assert {
        row[0]
        for row in points_df.select(segments.nearest_segment(centroids)).collect()
    } == set(range(len(distinct)))


def test_fit_centroids_raises_on_empty_cluster(spark, monkeypatch):
    monkeypatch.setattr(KMeansSummary, "clusterSizes", [2, 0])
    with pytest.raises(ArithmeticError, match="empty"):
        segments.fit_centroids(make_df(spark, [(1.0,), (2.0,)], "x double"), ["x"], 2)


def test_injected_anomalies_below_jump_threshold_score_highest(spark):
    rng = np.random.default_rng(12)
    closes = [closes_from(rng.normal(0, 1 + i / 10, 100)) for i in range(20)]
    volumes = rng.lognormal(10, 0.3, (20, 100))
    closes[0][40] *= 1.2
    volumes[1][50] *= 1_000
    volumes[2][60] *= -1
    rows = [row for i in range(20) for row in bar_rows(f"T{i}", closes[i], volumes[i])]
    invalid_open_row = (
        "T3",
        day(100),
        closes[3][-1] * 1.1,
        *[closes[3][-1]] * 3,
        20_000,
    )
    bars_df = bars(
        spark,
        rows,
        [invalid_open_row],
        bar_rows("HALTED", [5] * 30, [0] * 30),
        bar_rows("LONE", [0]),
    )

    features_df = stage(anomalies.compute_anomaly_features(bars_df), "measures")
    scored_pdf = to_pandas(
        anomalies.score_anomalies(
            anomalies.train_anomaly_model(features_df), features_df
        )
    )
    reasons = scored_pdf[scored_pdf.review].set_index(["ticker", "date"]).reason
    assert (
        len(scored_pdf) == bars_df.count()
        and np.isfinite(scored_pdf.score).all()
        and not scored_pdf.is_jump.any()
    )
    assert len(reasons) <= 11
    assert [
        reasons[f"T{i}", day(anomaly_day)]
        for i, anomaly_day in enumerate([40, 50, 60, 100])
    ] == [*("close_spike", "volume_level", "volume_level", "outside_range")]


@pytest.mark.parametrize("share", [0, 0.001, 0.02])
def test_flagged_bars_scale_with_anomaly_rate(spark, share):
    rng = np.random.default_rng(14)
    anomaly_mask = rng.random((40, 250)) < share
    volumes = rng.lognormal(10, 0.3, (40, 250))
    closes = [
        closes_from(rng.normal(0, 1.5, 250)) * np.where(ticker_mask, 1.3, 1)
        for ticker_mask in anomaly_mask
    ]
    bars_df = bars(spark, *map(bar_rows, map(str, range(40)), closes, volumes))
    features_df = stage(anomalies.compute_anomaly_features(bars_df), "measures")
    flagged_rows = (
        anomalies.score_anomalies(
            anomalies.train_anomaly_model(features_df), features_df
        )
        .where("review")
        .collect()
    )
    flagged_keys = {(row.ticker, row.date) for row in flagged_rows}
    injected_keys = {
        (str(ticker), day(day_index)) for ticker, day_index in np.argwhere(anomaly_mask)
    }
    assert len(flagged_keys & injected_keys) >= 0.95 * len(injected_keys)
    assert len(flagged_keys - injected_keys) <= 1 + 0.05 * len(injected_keys)


@pytest.mark.parametrize(
    ("seed", "common"), [(0, 0.0), (1, 0.6), (2, 0.6), (3, 2.5), (4, 2.5)]
)
def test_constant_volatility_market_is_always_labelled_calm(spark, seed, common):
    rng = np.random.default_rng(seed)
    returns = rng.normal(0, common, 400) + rng.normal(0, 1, (12, 400))
    series = map(
        bar_rows,
        map(str, range(12)),
        map(closes_from, returns),
        rng.lognormal(10, 0.3, returns.shape),
    )
    features_df = stage(
        regimes.compute_regime_features(enrich(bars(spark, *series))), "mood"
    )
    assert set(
        to_pandas(
            regimes.label_regimes(regimes.train_regime_model(features_df), features_df)
        ).regime
    ) == {"calm"}


def test_detects_injected_turbulent_regime(spark):
    rng = np.random.default_rng(13)
    is_turbulent = (np.arange(300) >= 120) & (np.arange(300) < 190)
    market_returns = rng.normal(0, np.where(is_turbulent, 2.5, 0.6))
    series = [
        bar_rows(
            f"T{i}",
            closes_from(market_returns + rng.normal(0, 1, 300)),
            rng.lognormal(10 + abs(market_returns) / 4, 0.3),
        )
        for i in range(20)
    ]
    features_df = stage(
        regimes.compute_regime_features(
            enrich(bars(spark, *series, bar_rows("BAD_TICK", [1, 1, 900, 1])))
        ),
        "mood",
    )
    regimes_pdf = to_pandas(
        regimes.label_regimes(regimes.train_regime_model(features_df), features_df)
    ).sort_values("date")
    assert ((regimes_pdf.regime == "turbulent") == is_turbulent).mean() > 0.93
    assert regimes_pdf.phase_start.nunique() <= 5


def test_per_regime_signal_totals_match_overall_totals(spark, awkward_dir):
    by_regime_pdf = to_pandas(learning.signal_returns_by_regime(spark, awkward_dir))
    overall_pdf = run_sql(awkward_dir, SIGNAL_FORWARD_RETURNS).to_pandas()
    regime_totals, overall_totals = (
        pdf.assign(total=pdf.events * pdf.mean_return)
        .groupby(["signal", "horizon"])[["events", "total"]]
        .sum()
        for pdf in (by_regime_pdf, overall_pdf)
    )
    assert set(by_regime_pdf.regime) == {"calm", "turbulent"}
    assert regime_totals.to_numpy() == pytest.approx(overall_totals.to_numpy())
