"""Validate sketches against exact results and models against held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import avg, expr

from tailback.analytics import sketches
from tailback.analytics.corridors import CorridorTraffic
from tailback.models import (
    duplicates,
    duration,
    forecast,
    go_live,
    map_matching,
    rhythms,
)
from tailback.operators.revisions import get_latest_occurrences
from tailback.plans import learning, reports, settings
from tailback.schemas import HOUR_COLUMNS, CORRIDORS, SEGMENT_GEOMETRY
from tailback.sources.dataset import Dataset
from tailback.storage.scratch import materialize
from tests import builders, plain
from tests.builders import occurrence
from tests.compare import assert_same_rows


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    periods = defaultdict(list)
    for row in plain.read_table(data_dir, "occurrences"):
        if start := plain.parse_timestamp(row["start_date"]):
            day = start.astimezone(plain.EASTERN).date()
            periods["day", day].append(row)
            periods["month", day.replace(day=1)].append(row)
            periods["year", date(day.year, 1, 1)].append(row)
    estimates = reports.approx_distinct_occurrences(spark, data_dir).collect()
    assert {row[:2]: row.rows_seen for row in estimates} == {
        k: len(v) for k, v in periods.items()
    }
    for row in estimates:
        for estimate, column in (
            (row.approx_ids, "id"),
            (row.approx_segments, "xd_seg_id"),
        ):
            exact = len({record[column] for record in periods[row[:2]]} - {None})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_quantiles_are_within_tolerance(spark, data_dir):
    impacts = defaultdict(list)
    for row in plain.read_table(data_dir, "wide_facts"):
        if None not in (row["start_hour_et"], row["total_impact_factor"]):
            impacts[row["start_hour_et"]].append(row["total_impact_factor"])
    estimates = reports.approx_impact_quantiles(spark, data_dir).collect()
    assert dict(row[:2] for row in estimates) == {
        hour: len(v) for hour, v in impacts.items()
    }
    for hour, n, *quantiles in estimates:
        values = np.array(impacts[hour])
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert (values < value).sum() <= (q + 0.005) * n + 1
            assert (values <= value).sum() >= (q - 0.005) * n - 1


def assert_frequency_estimates(estimates_df, counts):
    total = counts.total()
    estimates = dict(estimates_df.collect())
    assert {
        name for name in counts if counts[name] >= 0.002 * total
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert counts[name] >= 0.001 * total >= abs(estimate - counts[name])


def test_finds_frequent_locations(spark, data_dir):
    names = [
        row["to_intersection_name"] for row in plain.read_table(data_dir, "occurrences")
    ]
    counts = Counter(name for name in names if name is not None)
    assert_frequency_estimates(
        reports.approx_frequent_locations(spark, data_dir), counts
    )


def test_finds_frequent_locations_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "string(if(id % 3 = 0, int(sqrt(id / 9)), -id)) AS to_intersection_name"
    df = spark.range(0, 300_000, 1, 6).selectExpr(name_expr)
    assert_frequency_estimates(
        sketches.find_frequent_locations(df), Counter(df.toArrow()[0].to_pylist())
    )


def test_rejects_share_too_small_for_error_bound(spark):
    with pytest.raises(ValueError, match="error bound"):
        sketches.find_frequent_locations(builders.occurrences(spark), share=1e-6)


def test_duplicate_classifier_meets_holdout_auc_threshold(spark, sample_dir):
    scored = learning.learn_duplicate_labels(spark, sample_dir)
    pdf = scored.toPandas()
    ids = {row["id"] for row in plain.read_table(sample_dir, "occurrences")} - {None}
    assert sorted(pdf.id) == sorted(ids) and pdf.score.between(0, 1).all()
    holdout = pdf[pdf.held_out].dropna().groupby("known_duplicate").score
    margins = (
        holdout.get_group(True).to_numpy()[:, None]
        - holdout.get_group(False).to_numpy()
    )
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.88
    reported_auc = duplicates.compute_auc(scored).where("held_out").first().auc
    assert reported_auc == pytest.approx(auc, abs=0.001)


def test_scores_are_unaffected_by_holdout_labels_and_model_reload(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    features = duplicates.describe_reports(data.occurrences)
    labelled = materialize(
        duplicates.label_reports(
            features, data.occurrence_labels, settings.LABELS_HELD_OUT_FROM
        )
    )
    flipped = labelled.withColumn(
        "known_duplicate", expr("known_duplicate != held_out")
    )
    duplicates.train(flipped).save(f"{tmp_path}/model")
    models = duplicates.train(labelled), LogisticRegressionModel.load(
        f"{tmp_path}/model"
    )
    assert_same_rows(
        *[duplicates.score(model, labelled).select("id", "score") for model in models]
    )


def test_duration_model_beats_median_baseline(spark, sample_dir):
    queues = duration.get_queue_durations(
        Dataset(spark, sample_dir).occurrences
    ).toPandas()
    is_train = queues.begins < settings.DURATIONS_HELD_OUT_FROM.timestamp()
    pdf = learning.predict_duration(spark, sample_dir).toPandas()
    assert sorted(pdf.id) == sorted(queues.id[~is_train])
    baseline = np.abs(
        np.log(queues.actual_minutes[is_train].median() / pdf.actual_minutes)
    ).mean()
    assert (
        np.abs(np.log(pdf.predicted_minutes / pdf.actual_minutes)).mean()
        <= 0.92 * baseline
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, sample_dir):
    series = forecast.build_hourly_series(
        Dataset(spark, sample_dir).wide_facts, settings.FORECAST_PERIOD
    )
    mean = series.where("date_et < '2023-12-04'").agg(avg("actual_impact")).first()[0]
    predicted = learning.forecast_hourly_impact(spark, sample_dir)
    pdf = predicted.toPandas()
    mae = (pdf.forecast_impact - pdf.actual_impact).abs().mean()
    assert len(pdf) == 28 * 24 and mae <= 0.9 * (pdf.actual_impact - mean).abs().mean()

    history = Dataset(spark, sample_dir).wide_facts.where(
        "date(start_date_et) < '2023-12-04'"
    )
    history_only_forecast = forecast.forecast(
        forecast.build_hourly_series(history, settings.FORECAST_PERIOD),
        settings.FORECAST_FROM,
    )
    assert_same_rows(
        history_only_forecast.drop("actual_impact"), predicted.drop("actual_impact")
    )


def test_clusters_meet_explained_variance_threshold(spark, sample_dir):
    profiles = rhythms.build_location_profiles(Dataset(spark, sample_dir).wide_facts)
    clustered = learning.cluster_location_profiles(spark, sample_dir).join(
        profiles, profiles.columns[:-1]
    )
    pdf = clustered.toPandas()
    points = np.stack(pdf.profile)
    centroids = (
        rhythms.summarize_clusters(clustered)
        .toPandas()
        .set_index("cluster_no")[HOUR_COLUMNS]
    )
    inertia = ((points - centroids.loc[pdf.cluster_no].to_numpy()) ** 2).sum()
    assert sorted(centroids.index) == [0, 1, 2, 3] and len(pdf) == profiles.count()
    assert inertia <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    assert (points.argmax(axis=1) == pdf.busiest_hour).all()


def test_go_live_separates_simulated_lane_effect_from_common_trend(spark):
    rng = random.Random(4)
    go_live_date = date(2024, 5, 1)
    rows = []
    for day in range(-70, 70):
        start = datetime(2024, 5, 1, 12) + timedelta(day)
        for seg_id, lane_factor in enumerate([0.6, 1, 1, 1]):
            scale = 1.5 * lane_factor if day >= 0 else 1
            miles = [scale * rng.uniform(0.5, 1.5) for _ in range(8)]
            rows += [
                occurrence(start=start, xd_seg_id=seg_id, max_length_miles=m)
                for m in miles
            ]
    dates = [go_live_date, go_live_date, None, date(2028, 1, 1), go_live_date]
    corridor_rows = [
        builders.corridor(n, nlfid=str(n), go_live_date=day)
        for n, day in enumerate(dates)
    ]
    corridors = builders.make_df(spark, corridor_rows, CORRIDORS)
    segments = builders.segment_map(
        spark, *[builders.segment(n, nlfid=str(n)) for n in range(4)]
    )
    traffic = CorridorTraffic.of(
        builders.occurrences(spark, *rows), builders.labels(spark), segments, corridors
    )
    improved, unchanged, future, no_baseline = sorted(
        go_live.estimate_go_live_effect(
            traffic, corridors, settings.FEED_PERIOD
        ).collect()
    )
    assert improved.relative_effect == pytest.approx(-0.4, abs=0.05)
    assert improved.relative_effect_low < -0.4 < improved.relative_effect_high < 0
    assert unchanged.relative_effect_low < 0 < unchanged.relative_effect_high
    assert (future.status, no_baseline.status) == ("outside_data", "no_baseline")


def test_go_live_counts_long_queues_in_full_and_gives_interval_for_zero_impact(spark):
    go_live_date = date(2024, 1, 18)
    corridor_rows = [
        builders.corridor(0, nlfid="0", go_live_date=go_live_date),
        builders.corridor(nlfid="1"),
    ]
    corridors = builders.make_df(spark, corridor_rows, CORRIDORS)
    segments = builders.segment_map(
        spark, *[builders.segment(n, nlfid=str(n)) for n in range(2)]
    )
    rows = [occurrence(minutes=3000, xd_seg_id=0)] * 10
    rows += [
        occurrence(start=f"{day} 12:00")
        for day in ("1999-01-01", "2024-01-10", "2024-01-20")
    ]
    traffic = CorridorTraffic.of(
        builders.occurrences(spark, *rows), builders.labels(spark), segments, corridors
    )
    assert_same_rows(
        go_live.estimate_go_live_effect(traffic, corridors, settings.FEED_PERIOD),
        [
            (
                0,
                go_live_date,
                "estimated",
                14,
                60_000.0,
                0.0,
                1.0,
                60_000.0,
                60_000.0,
                -1.0,
                -1.0,
                -0.7,
            )
        ],
    )


def test_matches_holdout_queue_heads_to_correct_segments(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    queues = materialize(
        get_latest_occurrences(data.occurrences).where("xd_seg_id IS NOT NULL")
    )
    train_df, test_df = queues.randomSplit([4.0, 1.0], 6)
    landmarks = map_matching.learn_landmarks(train_df, data.segment_map)
    records = test_df.drop("xd_seg_id")
    matched = map_matching.match_queues(records, ["id"], landmarks, data.segment_map)
    correct_matches = matched.where("is_head").join(
        test_df, ["id", "xd_seg_id"], "left_semi"
    )
    assert correct_matches.count() >= 0.85 * test_df.count()


def test_map_matching_extends_upstream_from_head_and_keeps_unmatched_records(spark):
    segments = builders.segment_map(
        spark, *[builders.segment(n, str(31 + n), str(30 + n)) for n in range(5)]
    )
    train_df = builders.occurrences(spark, occurrence(end_segment_offset_miles=0.25))
    records = builders.occurrences(
        spark,
        occurrence("near", to_point_lat=39.261),
        occurrence("opposite", direction="Southbound"),
        occurrence("nowhere", to_point_lat=None),
        occurrence("early", "2020-01-01 12:00"),
    )
    landmarks = map_matching.learn_landmarks(train_df, segments)
    matched = map_matching.match_queues(records, ["id"], landmarks, segments)
    assert_same_rows(
        matched.select("id", "status", "xd_seg_id", "is_head", "overlap_miles"),
        [
            ("near", "matched", 1, True, 0.75),
            ("near", "matched", 2, False, 1.0),
            ("near", "matched", 3, False, 0.25),
            ("opposite", "no_landmark", None, None, None),
            ("nowhere", "no_point", None, None, None),
            ("early", "no_map", None, None, None),
        ],
    )


def test_matches_segments_without_queue_history_using_geometry(spark):
    segments = builders.segment_map(
        spark, builders.segment(1), builders.segment(2, "32", "31")
    )
    line = dict(
        map_version=24.1,
        direction="north",
        beg_lon=-84.35,
        end_lon=-84.35,
        end_lat=39.26,
    )
    lines = [
        line | dict(xd_seg_id=1, beg_lat=39.246),
        line | dict(xd_seg_id=2, beg_lat=45.0),
    ]
    landmarks = map_matching.interpolate_landmarks(
        builders.make_df(spark, lines, SEGMENT_GEOMETRY), segments
    )
    records = builders.occurrences(
        spark, occurrence(), occurrence("misdrawn", to_point_lat=42.0)
    )
    matched = map_matching.match_queues(records, ["id"], landmarks, segments)
    assert_same_rows(
        matched.select("id", "xd_seg_id", "is_head", "overlap_miles"),
        [("a", 1, True, 0.95), ("a", 2, False, 1.0), ("misdrawn", None, None, None)],
    )


@pytest.mark.parametrize(
    "plan",
    [
        learning.predict_duration,
        learning.forecast_hourly_impact,
        learning.cluster_location_profiles,
        learning.estimate_go_live_effect,
        learning.match_queues_to_segments,
    ],
)
def test_models_return_finite_values_on_edge_case_data(spark, awkward_dir, plan):
    values = [value for row in plan(spark, awkward_dir).collect() for value in row]
    assert values and all(
        np.isfinite(value) for value in values if isinstance(value, float)
    )
