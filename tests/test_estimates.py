"""Validate sketches and models against exact counts and held-out rows, since their results are approximate."""

import math
from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from nearpass import DayRange
from nearpass.models.clusters import ClusterModel, fit_clusters
from nearpass.models.diameters import impute_diameters
from nearpass.models.forecast import forecast_counts
from nearpass.models.hazard import HazardModel, fit_hazard_model, report_metrics
from nearpass.models.outliers import score_points
from nearpass.models.points import to_points
from nearpass.queries import dataset, models, reports, sql
from nearpass.reports.sketches import ObjectSketches
from nearpass.schemas import DATE, KEY, MONTH, SIZE_SPEED_DISTANCE
from tests.compare import assert_matches_sql, run_duckdb_query
from tests.rows import (
    DAY,
    day,
    make_df,
    feed_object,
    raw,
    response,
    run,
    history_row,
    collect_sorted_tuples,
    write_parquet_file,
)

PARAMETRIZE_TABLES = pytest.mark.parametrize(
    "tables", ["medium_tables", "awkward_tables"]
)


def query_reference(relation, data_dir):
    return run_duckdb_query(
        f"SELECT *, {sql.MONTH} AS {MONTH} FROM {relation}", data_dir
    ).to_pandas()


def with_measures(result_df, data_dir):
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(
            query_reference(sql.CURRENT_WITH_MEASURES, data_dir),
            on=list(KEY),
            validate="one_to_one",
        )
    )


def make_points(spark, measures, flag=0):
    rows = [
        history_row(str(n), flag=flag, **dict(zip(SIZE_SPEED_DISTANCE, values)))
        for n, values in enumerate(measures)
    ]
    return to_points(make_df(spark, rows))


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@PARAMETRIZE_TABLES
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    history_pdf = query_reference("approach_history", data_dir)
    estimates = collect_sorted_tuples(reports.approx_distinct_objects(spark, data_dir))
    assert [month for month, _, _ in estimates] == sorted(set(history_pdf[MONTH]))
    for month, monthly_count, cumulative_count in estimates:
        for estimate, mask in (
            (monthly_count, history_pdf[MONTH] == month),
            (cumulative_count, history_pdf[MONTH] <= month),
        ):
            assert estimate == pytest.approx(
                len(set(history_pdf.neo_id[mask]) - {""}), rel=0.05, abs=2
            )


def test_stored_sketches_support_incremental_updates_and_range_queries(spark, tmp_path):
    def make_objects_df(start_id, end_id, approach_date):
        return spark.range(start_id, end_id).select(
            col("id").cast("string").alias("neo_id"), lit(approach_date).alias(DATE)
        )

    sketches = ObjectSketches(spark, str(tmp_path))
    sketches.add(
        make_objects_df(0, 200_000, date(2025, 12, 31)).union(
            make_objects_df(150_000, 250_000, DAY)
        )
    )
    sketches.add(
        make_objects_df(200_000, 300_000, DAY).union(
            make_df(spark, [history_row("", day(30))]).select(*KEY)
        )
    )
    assert sketches.estimate(202608, 202608) == pytest.approx(150_000, rel=0.03)
    assert sketches.estimate(202512, 202609) == pytest.approx(300_000, rel=0.03)
    assert sketches.estimate(202609, 202609) == sketches.estimate(203001, 203012) == 0


@PARAMETRIZE_TABLES
def test_approx_percentiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values = {
        (month, measure): np.sort(valid_values)
        for month, month_pdf in query_reference(sql.CURRENT, data_dir).groupby(MONTH)
        for measure in SIZE_SPEED_DISTANCE
        if len(
            valid_values := month_pdf[measure][
                np.isfinite(month_pdf[measure]) & (month_pdf[measure] > 0)
            ]
        )
    }
    estimates = collect_sorted_tuples(reports.approx_measure_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (*group, pct) for group in sorted(values) for pct in (5, 25, 50, 75, 95)
    ]
    for month, measure, pct, n_values, estimate in estimates:
        ranks = np.flatnonzero(values[month, measure] == estimate) + 1
        assert n_values == len(values[month, measure])
        assert np.abs(ranks - n_values * pct / 100).min() <= 0.005 * n_values + 1


@PARAMETRIZE_TABLES
def test_clusters_converge_and_beat_size_quintile_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clustered_pdf = with_measures(models.cluster_approaches(spark, data_dir), data_dir)
    assert len(clustered_pdf) == len(
        query_reference(sql.CURRENT_WITH_MEASURES, data_dir)
    )
    log_features = np.log10(clustered_pdf[list(SIZE_SPEED_DISTANCE)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(clustered_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    nearest_cluster = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest_cluster == clustered_pdf.cluster_id).mean() >= 0.98
    assert compute_inertia(clustered_pdf.cluster_id) <= compute_inertia(
        (clustered_pdf.diameter_max_km.rank(method="first") - 1)
        * 5
        // len(clustered_pdf)
    )


def test_five_distinct_points_form_five_clusters_even_when_close(spark, tmp_path):
    points_df = make_points(
        spark, [(size, 7.0, 7.0) for size in (1.0, 1.001, 1.002, 1.003, 900.0)] * 4
    )
    fit_clusters(points_df).save(spark, str(tmp_path / "model"))
    clustered_df = ClusterModel.load(spark, str(tmp_path / "model")).assign(points_df)
    assert collect_sorted_tuples(clustered_df.groupBy("cluster_id").count()) == [
        (cluster, 4) for cluster in range(5)
    ]


def test_identical_points_share_one_cluster(spark):
    points_df = make_points(spark, [(0.3, 0.7, 1.1)] * 23)
    assert collect_sorted_tuples(
        fit_clusters(points_df).assign(points_df).select("cluster_id").distinct()
    ) == [(0,)]


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_hazard_model_meets_baselines_on_holdout_set(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored_df = models.predict_hazard_flag(spark, data_dir)
    holdout_pdf = with_measures(scored_df, data_dir)
    measured_pdf = query_reference(sql.CURRENT_WITH_MEASURES, data_dir)
    train_pdf = measured_pdf[measured_pdf[DATE] < models.FIRST_SCORED_DAY]
    assert (
        len(train_pdf) + len(holdout_pdf) == len(measured_pdf)
        and holdout_pdf.probability.between(0, 1).all()
    )
    roc_auc = compute_roc_auc(holdout_pdf.probability, holdout_pdf.hazardous)
    brier_score = ((holdout_pdf.probability - holdout_pdf.hazardous) ** 2).mean()
    assert (
        roc_auc
        >= compute_roc_auc(holdout_pdf.diameter_max_km, holdout_pdf.hazardous) - 0.05
    )
    assert (
        brier_score
        < (
            (train_pdf.is_potentially_hazardous.mean() - holdout_pdf.hazardous) ** 2
        ).mean()
    )
    assert report_metrics(scored_df) == pytest.approx(
        (len(holdout_pdf), roc_auc, brier_score), abs=0.01
    )


def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path):
    def predict_probabilities(holdout_label):
        train_rows = [
            history_row(str(n), day(-99), flag=int(n > 14), diameter_max_km=n / 100)
            for n in range(1, 30)
        ]
        holdout_rows = [
            history_row(str(n), flag=holdout_label, diameter_max_km=n / 100)
            for n in (2, 25)
        ]
        write_parquet_file(
            tmp_path / f"{holdout_label}/{dataset.HISTORY}.parquet",
            train_rows + holdout_rows,
        )
        scored_df = models.predict_hazard_flag(
            spark, str(tmp_path / str(holdout_label))
        )
        return [
            probability
            for _, probability in collect_sorted_tuples(
                scored_df, "neo_id", "probability"
            )
        ]

    small_object_prob, large_object_prob = predict_probabilities(0)
    assert small_object_prob < 0.5 < large_object_prob and predict_probabilities(
        1
    ) == pytest.approx([small_object_prob, large_object_prob])


@pytest.mark.parametrize("flag", [0, 1])
def test_saved_single_class_hazard_model_predicts_training_class(spark, tmp_path, flag):
    points_df = make_points(spark, [(0.1, 2.0, 3.0), (0.4, 5.0, 6.0)], flag)
    fit_hazard_model(points_df).save(spark, str(tmp_path / "model"))
    scored_df = HazardModel.load(spark, str(tmp_path / "model")).score(points_df)
    assert [
        probability
        for (probability,) in collect_sorted_tuples(scored_df, "probability")
    ] == pytest.approx([flag] * 2, abs=0.05)


@pytest.mark.parametrize("tables", ["small_tables", "medium_tables"])
def test_forecast_beats_historical_mean_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    counts = query_reference(sql.DAY_COUNTS, data_dir).set_index(DATE).n
    forecast = collect_sorted_tuples(models.forecast_daily_counts(spark, data_dir))
    assert [row[:2] for row in forecast] == [
        (forecast_date, counts.get(forecast_date, 0))
        for forecast_date in models.FORECAST_DAYS
    ]
    historical_mean = counts[counts.index < models.FORECAST_DAYS.start].mean()
    errors = np.array(
        [
            (abs(predicted - actual), abs(historical_mean - actual))
            for _, actual, predicted in forecast
            if actual
        ]
    )
    assert errors[:, 0].sum() <= errors[:, 1].sum()


def test_forecast_training_excludes_outages_and_forecast_window(spark):
    history = [
        history_row(str(n), day(-offset))
        for offset in range(1, 200, 2)
        for n in range(3)
    ]
    history += [history_row(str(n)) for n in range(50)]
    forecast = collect_sorted_tuples(
        forecast_counts(make_df(spark, history), DayRange(DAY, day(1)))
    )
    assert forecast == [(DAY, 50, pytest.approx(3)), (day(1), 0, pytest.approx(3))]


def test_outlier_scores_average_three_and_are_scale_invariant(spark):
    rng = Random(7)
    measures = [[rng.lognormvariate(0, 1) for _ in range(3)] for _ in range(60)]
    rescaled_measures = [
        (size, speed, 1000 * distance) for size, speed, distance in measures
    ]
    scores, rescaled_scores = (
        [
            score
            for _, score in collect_sorted_tuples(
                score_points(make_points(spark, rows)), "neo_id", "score"
            )
        ]
        for rows in (measures, rescaled_measures)
    )
    assert np.mean(scores) == pytest.approx(3) and rescaled_scores == pytest.approx(
        scores
    )


@pytest.mark.parametrize(
    "distance", [lambda size: 0.7, lambda size: size**2], ids=["constant", "dependent"]
)
def test_outlier_score_is_null_for_coplanar_points(spark, distance):
    measures = [
        (float(size), 2 + math.sin(size), float(distance(size)))
        for size in range(1, 50)
    ]
    assert set(
        collect_sorted_tuples(
            score_points(make_points(spark, measures)), "score", "is_unusual"
        )
    ) == {(None, None)}


def test_outlier_score_is_null_for_single_point(spark, tmp_path):
    for table, row in zip(
        dataset.TABLES,
        (response(), raw(), history_row(), run(DAY, "load", None)),
        strict=True,
    ):
        write_parquet_file(tmp_path / f"{table}.parquet", [row])
    scored_df = models.score_unusual_approaches(spark, str(tmp_path))
    assert collect_sorted_tuples(scored_df, "score", "is_unusual") == [(None, None)]
    assert_matches_sql(scored_df, models.SCORE_UNUSUAL_APPROACHES_SQL, str(tmp_path))


@pytest.mark.parametrize(
    ("magnitudes", "estimate"), [([15, 20], pytest.approx(0.01)), ([20.1] * 23, None)]
)
def test_imputes_diameters_only_when_regression_is_defined(spark, magnitudes, estimate):
    def make_object(magnitude, diameter_km):
        return feed_object(
            absolute_magnitude_h=magnitude,
            estimated_diameter={"kilometers": {"estimated_diameter_max": diameter_km}},
        )

    objects = [
        make_object(25, 0),
        make_object("25", 0),
        *(make_object(h, 10 ** (3 - h / 5)) for h in magnitudes),
    ]
    imputed_df = impute_diameters(make_df(spark, [response(objects)]))
    assert collect_sorted_tuples(imputed_df, "pos", "est_diameter_max_km") == [
        (0, estimate)
    ]


def test_oldest_day_affects_forecast(spark):
    history = [
        history_row(str(n), day(-offset))
        for offset in range(1, 500)
        for n in range(6 - offset // 100 + offset % 3)
    ]
    forecasts = [
        collect_sorted_tuples(
            forecast_counts(
                make_df(spark, history + oldest_rows), DayRange(DAY, day(9))
            ),
            "expected",
        )
        for oldest_rows in (
            [history_row(on=day(-500))],
            [history_row(str(n), day(-500)) for n in range(9)],
        )
    ]
    assert forecasts[0] != forecasts[1]


def test_fit_reports_non_convergence_at_iteration_limit(spark, small_tables, caplog):
    points_df = to_points(dataset.approaches(spark, small_tables))
    assert (
        fit_clusters(points_df).settled
        and fit_hazard_model(points_df, cells_per_decade=None).settled
    )
    assert "not settled" not in caplog.text
    assert (
        not fit_clusters(points_df, max_passes=1).settled
        and not fit_hazard_model(points_df, max_iterations=1).settled
    )
    assert caplog.text.count("not settled") == 2
