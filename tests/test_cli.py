"""End-to-end CLI tests on synthetic raw files."""

import json
from unittest import mock

import pyarrow.parquet as pq
import pytest

from spokeline.cli import main
from spokeline.jobs import training
from spokeline.learning.boosting import BoostingParams
from spokeline.learning.duration_model import DurationModel
from spokeline.learning.encoding import CategoryCodes
from spokeline.schemas import FEATURE_SCHEMA, FEATURE_TABLE, POINT_REQUEST_SCHEMA
from spokeline.sources.landed import LANDED_TABLES
from spokeline.storage.store import Store
from tests.support import (
    make_trip_archive,
    make_arrow_table,
    assert_same_rows,
    parse_timestamp,
    data_dir,
    expected_rows,
    trip,
    values,
    make_weather_document,
)

TRAINING_ARGS = (
    "--learn-rate",
    "0.5",
    "--max-tree-depth",
    "2",
    "--max-trees",
    "4",
    "--no-early-stop",
)


def run_cli(store: Store, *args: str) -> None:
    main([*args, "--store", store.root.path])


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    """Return a store containing the model ``quick``, trained with saved zone codes and no hyperparameter tuning."""
    store = Store(spark, str(tmp_path_factory.mktemp("by_hand")))
    features = expected_rows("build_trip_features", data_dir("sf0.001"))
    store.table(FEATURE_TABLE).overwrite(
        spark.createDataFrame(features, FEATURE_SCHEMA)
    )
    run_cli(store, "encode-zones")
    with mock.patch.object(training, "tune", None), mock.patch.object(
        CategoryCodes, "learn", None
    ):
        run_cli(store, "train", "--model", "quick", "--saved-codes", *TRAINING_ARGS)
    return store


def test_builds_feature_table_from_raw_files(spark, tmp_path, caplog):
    stations = [
        {"short_name": "1.10", "lat": 40.689167, "lon": -74.044444},
        {"short_name": "2.20", "lat": 40.7, "lon": -74},
    ]
    (tmp_path / "202507-rides.zip").write_bytes(
        make_trip_archive(trip("A", "2025-07-04 08:10"))
    )
    (tmp_path / "stations.json").write_text(
        json.dumps({"data": {"stations": stations}})
    )
    (tmp_path / "weather.json").write_text(
        make_weather_document("harbour", ["2025-07-04T08:00"], [0.4])
    )

    def run(*args: str) -> None:
        main([*args, "--store", str(tmp_path / "store"), "--database", "from_files"])

    run("ingest-trips", "--files", f"{tmp_path}/*.zip")
    run("refresh-stations", "--files", f"{tmp_path}/stations.json")
    run("refresh-weather", "--files", f"{tmp_path}/weather.json")
    with pytest.raises(SystemExit, match="made by refresh-holidays"):
        run("backfill-features", "--grid", "world")
    run("refresh-holidays", "--years", "2024")
    run("backfill-features")
    assert "no day of 2025-07 counts as a holiday; run refresh-holidays" in caplog.text
    run("refresh-holidays", "--years", "2025")
    run("backfill-features")
    with pytest.raises(
        SystemExit, match="2025-08 does not exist; it is made by ingest-trips"
    ):
        run("backfill-features", "--first-month", "2025-07", "--last-month", "2025-08")
    with pytest.raises(SystemExit, match="this store uses the world grid"):
        run("backfill-features", "--grid", "city")

    features = spark.sql(
        "SELECT ride_id, is_holiday, is_raining, origin_h3_r9, month_label FROM from_files.features"
    )
    assert features.collect() == [("A", True, True, "892a1072b5bffff", "2025-07")]

    (tmp_path / "202507-late.zip").write_bytes(
        make_trip_archive(trip("B", "2025-07-04 08:20"))
    )
    (tmp_path / "202508-late.zip").write_bytes(
        make_trip_archive(trip("C", "2025-08-04 08:20"))
    )
    run("update-features", "--files", f"{tmp_path}/*-late.zip")
    with pytest.raises(
        SystemExit,
        match="the weather of 2025-08 does not exist; it is made by refresh-weather",
    ):
        run("backfill-features")
    run("compact")
    assert values(spark.table("from_files.features_base"), "ride_id") == ["A", "B"]
    run("revise-weather")
    revision = spark.table("from_files.weather_revision")
    assert values(revision, "status", "rows_after") == [("rebuilt", 2), ("stopped", 0)]


def test_saved_model_keeps_params_and_is_evaluated_without_retraining(spark, trained):
    model = training.load_saved_model(trained, "quick")
    assert model.params == BoostingParams(
        learn_rate=0.5, max_tree_depth=2, max_trees=4, min_progress=None
    )
    assert_same_rows(model.codes.table, training.load_zone_codes(trained).table)
    with mock.patch.object(DurationModel, "fit", None):
        run_cli(trained, "evaluate", "--model", "quick")
        with pytest.raises(
            SystemExit, match="other does not exist; it is made by train"
        ):
            run_cli(trained, "evaluate", "--model", "other")

    new_session = Store.open(spark.newSession(), trained.root.path, "next_day").spark
    (test_metrics,) = (
        new_session.table("next_day.quick_evaluation")
        .filter("split = 'test'")
        .collect()
    )
    assert new_session.table(
        "next_day.quick_log_metrics"
    ).first().mean_absolute_error == pytest.approx(test_metrics.mae)
    assert new_session.table(
        "next_day.quick_original_scale_metrics"
    ).first().rmse_log == pytest.approx(test_metrics.rmse)
    assert (
        sum(
            values(
                new_session.table("next_day.quick_errors_by_trip_length"), "num_trips"
            )
        )
        == test_metrics.scored_rows
    )


def test_published_views_can_be_queried_by_a_later_command(trained, capsys):
    run_cli(trained, "publish-views")
    run_cli(
        trained,
        "sql",
        "SELECT max(year(started_at)) FROM train",
        "--database",
        "by_command",
    )
    assert "|2025 " in capsys.readouterr().out


def test_scoring_reports_dates_outside_the_holiday_calendar(trained):
    for job_args in (
        ["refresh-stations"],
        ["refresh-holidays", "--years", "2025"],
        ["score", "--model", "quick"],
    ):
        run_cli(trained, *job_args, "--data", data_dir("sf0.001"))
    assert set(
        values(
            trained.report("months_without_holidays", "score"), "left(month_label, 4)"
        )
    ) == {"2026"}


def test_score_points_supports_any_year_without_station_data(trained, tmp_path):
    origin = (40.7, -74.0)
    destination = (40.8, -73.9)
    christmas = parse_timestamp("2031-12-25 08:30")
    requests = [
        *[(1, *origin, *destination, christmas, True, None, 7)] * 2,
        # 1 January 2028 is a Saturday, so the holiday is observed on 31 December 2027.
        (2, *origin, *origin, parse_timestamp("2027-12-31 08:00"), True, True, None),
        (3, *origin, -33.9, 151.2, parse_timestamp("2031-12-26 07:00"), True, True, 7),
        (4, None, -74.0, *destination, christmas, True, True, 7),
        (5, *origin, 1e300, 0.0, christmas, True, True, 7),
        (6, *origin, *destination, None, True, True, 7),
    ]
    forecasts = [
        (7, christmas, make_weather_document(None, ["2031-12-25T08:00"], [0])),
        (8, christmas, "cut off"),
    ]
    pq.write_table(
        make_arrow_table(requests, POINT_REQUEST_SCHEMA), tmp_path / "requests"
    )
    pq.write_table(
        make_arrow_table(forecasts, LANDED_TABLES["weather_forecasts"][0]),
        tmp_path / "weather_forecasts.parquet",
    )
    run_cli(
        trained,
        "score-points",
        "--model",
        "quick",
        "--requests",
        f"{tmp_path}/requests",
        "--data",
        str(tmp_path),
    )

    scored = trained.report("point_answers", "score-points")
    predictions = values(scored, "request_id", "is_holiday", "predicted_seconds > 0")
    assert predictions == [(1, True, True), (2, True, None), (3, False, True)]
    reasons = values(trained.rejected("point_requests"), "request_id", "reason")
    assert reasons == [(4, "missing_start"), (5, "not_a_position"), (6, "missing_time")]


def test_named_query_result_is_saved_as_report(store):
    main(
        [
            "query",
            "station_directory",
            "--store",
            store.root.path,
            "--data",
            data_dir("sf0.001"),
        ]
    )
    expected = expected_rows("station_directory", data_dir("sf0.001"))
    assert_same_rows(store.report("query_station_directory", made_by="query"), expected)


def test_job_reports_missing_input_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="ingest-trips needs --data or --files"):
        main(["ingest-trips", "--store", str(tmp_path)])
