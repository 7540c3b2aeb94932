"""Tests for stream restarts with late, duplicate and updated rows. Each input batch is a separate query run."""

import pytest
from pyspark.errors import StreamingQueryException
from airshed.models.bundle import SavedModels
from airshed.sources.keyed_table import KeyedTable
from airshed.streaming import readings as streams
from airshed.streaming.recent import track_latest_readings, thin_out
from airshed.streaming.runner import read_stream, replay, start
from tests.support import (
    at,
    to_pandas_frame,
    hourly,
    readings,
    records,
    run_sql,
    values,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends rows to an input table and returns a stream over the whole table."""

    def append_rows(table_name, df):
        df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{table_name}.parquet")
        return read_stream(spark, str(tmp_path), table_name)

    return append_rows


def test_replay_emits_all_rows_in_multiple_batches(spark, workspace, small_tables):
    batch_sizes = []
    stream = replay(spark, small_tables, "readings")
    start(
        workspace,
        "sizes",
        stream,
        lambda batch: batch_sizes.append(batch.count()),
        None,
    ).awaitTermination()
    assert len(batch_sizes) == 3
    assert sum(batch_sizes) == len(run_sql("FROM readings", small_tables))


def test_replay_reads_directory_without_copying_files(spark, workspace, land, tmp_path):
    for hour in range(6):
        land("readings", readings(spark, [{"hour": hour}]))
    batches = []
    stream = replay(spark, str(tmp_path), "readings").select("_metadata.file_path")
    start(
        workspace, "files", stream, lambda batch: batches.append(records(batch)), None
    ).awaitTermination()
    assert [len(batch) for batch in batches] == [2, 2, 2]
    assert all(str(tmp_path) in row["file_path"] for batch in batches for row in batch)


def test_hourly_means_recover_from_failed_batch_and_recompute_past_hours(
    spark, workspace, land, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    initial_df = readings(
        spark,
        [{"hour": 0.1, "aqi": 1.0}, {"hour": 0.2, "aqi": 2.0}, {"hour": 900}],
        first_id=10,
    )
    streams.maintain_hourly_means(
        workspace, land("readings", initial_df)
    ).awaitTermination()

    land("readings", readings(spark, [{"hour": 0.1, "aqi": 5.0}]))
    stream = land(
        "readings",
        readings(
            spark, [{"hour": 0.2, "aqi": 4.0}, {"hour": 900, "aqi": 0.0}], first_id=20
        ),
    )
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "overwrite_periods", fail_write)
        with pytest.raises(StreamingQueryException):
            streams.maintain_hourly_means(workspace, stream).awaitTermination()
    streams.maintain_hourly_means(workspace, stream).awaitTermination()
    (row,) = records(workspace.table(streams.HOURLY_MEANS).read())
    assert (row["timestamp"], row["n_readings"], row["aqi"]) == (at(0), 2, 2.5)


def test_late_reading_updates_hourly_mean_and_reads_only_its_date_partition(
    spark, workspace, land, periods_read
):
    initial_df = readings(spark, hourly([1.0] * 72) + hourly([2.0] * 72, "Beta"))
    streams.maintain_hourly_means(
        workspace, land("readings", initial_df)
    ).awaitTermination()
    periods_read.clear()
    late_df = readings(spark, [{"hour": 30.5, "aqi": 4.0}], first_id=500)
    streams.maintain_hourly_means(
        workspace, land("readings", late_df)
    ).awaitTermination()
    assert set.union(*periods_read.values()) == {"2025-01-07"}
    means = values(
        workspace.table(streams.HOURLY_MEANS).read(), "aqi", "city", "timestamp"
    )
    assert means == [1] * 30 + [2.5] + [1] * 41 + [2] * 72


def test_alerts_persist_state_and_ignore_older_readings(spark, workspace, land):
    batches = [
        [{"hour": 5, "aqi": 4.0}, {"city": "Beta", "hour": 5, "aqi": 1.0}],
        [
            {"hour": 4, "aqi": 1.0},
            {"hour": 5, "aqi": 0.0},
            {"city": "Beta", "hour": 5, "aqi": 5.0},
        ],
    ]
    for i, rows in enumerate(batches):
        streams.maintain_alerts(
            workspace, land("readings", readings(spark, rows, 10 * i))
        ).awaitTermination()
    assert values(workspace.table(streams.CITY_ALERTS).read(), "alert", "city") == [
        "unhealthy",
        "very_unhealthy",
    ]


def test_trends_order_late_readings_by_event_time(spark, workspace, land):
    batches = [
        hourly([3.0] * 23, start=200) + hourly([1.0], "Beta"),
        hourly([1.0] * 200),
    ]
    for i, rows in enumerate(batches):
        streams.maintain_trends(
            workspace, land("readings", readings(spark, rows, 1_000 * i))
        ).awaitTermination()
    alpha, beta = records(workspace.table(streams.CITY_TRENDS).read(), "city")
    assert (alpha["trend"], alpha["avg_168"]) == (
        "Rising",
        pytest.approx((23 * 3 + 145) / 168),
    )
    assert (beta["trend"], beta["avg_168"]) == ("Stable", 1)


def test_hot_key_is_pruned_to_latest_readings_before_shuffle(spark, workspace, land):
    skewed_df = spark.range(50_000).selectExpr(
        "id AS reading_id",
        "if(pmod(id, 1000) = 0, 'quiet', 'loud') AS city",
        "timestamp_seconds(pmod(id * 7919, 20000)) AS timestamp",
        "double(1 + id DIV 20000) AS aqi",
    )
    streams.maintain_trends(workspace, land("readings", skewed_df)).awaitTermination()
    pdf = to_pandas_frame(skewed_df)
    deduplicated_pdf = pdf.sort_values(["timestamp", "reading_id"]).drop_duplicates(
        ["city", "timestamp"], keep="last"
    )
    expected = deduplicated_pdf.groupby("city").tail(168).groupby("city")["aqi"].mean()
    assert values(
        workspace.table(streams.CITY_TRENDS).read(), "avg_168", "city"
    ) == pytest.approx(list(expected))

    batches = (
        batch
        for _, batch in pdf.assign(micros=pdf["timestamp"]).groupby(
            pdf["reading_id"] // 5_000
        )
    )
    assert (
        sum(
            (pruned_pdf["city"] == "loud").sum()
            for pruned_pdf in thin_out(168, batches)
        )
        == 168
    )


def test_cities_share_state_groups_and_only_updated_cities_are_emitted(
    spark, workspace, land
):
    def run_batch(rows, first_id):
        emitted = []
        stream = track_latest_readings(
            land("readings", readings(spark, rows, first_id)), 2, groups=3
        )
        query = start(
            workspace,
            "newest",
            stream,
            lambda batch: emitted.extend(records(batch, "city", "recency")),
            None,
        )
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3
        return [(row["city"], row["recency"], row["aqi"]) for row in emitted]

    cities = [f"city {i:02d}" for i in range(30)]
    initial_output = run_batch(
        [row for city in cities for row in hourly([1.0, 2.0, 3.0], city)], 1
    )
    assert initial_output == [
        (city, recency, aqi) for city in cities for recency, aqi in ((1, 3.0), (2, 2.0))
    ]
    assert run_batch(hourly([5.0, 4.0], "city 07"), 100) == [
        ("city 07", 1, 3.0),
        ("city 07", 2, 4.0),
    ]


def test_forecast_is_deleted_for_city_without_real_readings(
    spark, workspace, land, small_tables
):
    model = SavedModels.read(spark, small_tables).load()
    batches = [
        hourly([2.0, 3.0]) + hourly([2.0], "Beta"),
        hourly([0.0], start=1) + hourly([None], "Beta"),
    ]
    for i, rows in enumerate(batches):
        stream = land("readings", readings(spark, rows, 10 * i))
        streams.maintain_forecasts(workspace, stream, model).awaitTermination()
    forecasts = records(workspace.table(streams.CITY_FORECASTS).read(), "step")
    assert [(row["city"], row["timestamp"]) for row in forecasts] == [
        ("Alpha", at(step)) for step in range(1, 73)
    ]
