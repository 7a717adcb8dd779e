"""Test streaming jobs across micro-batches, restarts and replays. All rows are synthetic."""

import math
from datetime import date, timedelta
from functools import partial

from clearwell.cli import main
from clearwell.sources.tables import create_small_dataframe
from clearwell.streaming import jobs
from clearwell.streaming.deliveries import maintain_deliveries
from clearwell.streaming.runner import read_feed, create_upsert_job
from tests.support import START, make_late_messages, make_raw_measurements, save_parquet


def run(spark, base_dir, table_name, make_job, *batches):
    """Restart the job for each batch, simulating a crash just before the previous batch's commit."""
    for batch_id, batch_df in enumerate(batches):
        for commit_file in (base_dir / "out" / "checkpoint" / "commits").glob(
            f"*{batch_id - 1}*"
        ):
            commit_file.unlink()
        save_parquet(batch_df, base_dir / "in" / f"{batch_id}.parquet")
        job = make_job(
            read_feed(spark, str(base_dir / "in"), table_name), str(base_dir / "out")
        )
        job.catch_up()
    return job.read()


def content(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_clean_rows_are_appended_exactly_once(spark, tmp_path):
    raw_df = make_raw_measurements(
        spark, {}, {"material_label": "SOIL"}, {"easting_text": None}, {}
    )
    batches = raw_df.filter("record_id >= 2"), raw_df.filter("record_id < 2")
    result_df = run(spark, tmp_path, "measurements", jobs.append_clean_rows, *batches)

    latitudes_df = result_df.selectExpr("record_id", "int(latitude) AS degrees")
    assert content(latitudes_df, "record_id", "degrees") == [
        (0, 51),
        (2, None),
        (3, 51),
    ]


def test_alerts_include_violated_bound_and_area(spark, tmp_path, any_size):
    sites_df = create_small_dataframe(
        spark, [("S-1", "North")], "site_code STRING, area_name STRING"
    )
    cases = [("S-1", "0.5"), ("S-1", "7"), (None, "inf")]
    raw_df = make_raw_measurements(
        spark,
        *(
            {"test_definition": "pH", "site_code": code, "result_text": text}
            for code, text in cases
        ),
    )
    result_df = run(
        spark,
        tmp_path,
        "measurements",
        partial(jobs.raise_alerts, sites=sites_df),
        raw_df,
    )

    assert content(
        result_df, "record_id", "area_name", "direction", "crossed_bound"
    ) == [
        (0, "North", "low", 1),
        (2, None, "high", 14),
    ]


def test_cli_runs_streaming_job(spark, tmp_path, data_dir):
    raw_df = make_raw_measurements(
        spark, {"test_definition": "pH", "result_text": "15"}
    )
    save_parquet(raw_df, tmp_path / "in" / "0.parquet")
    command = ["stream", "alerts", str(tmp_path / "in"), str(tmp_path / "out")]

    assert main(command) == 1
    assert main([*command, "--sites", f"{data_dir}/sampling_points.parquet"]) == 0
    assert content(spark.read.parquet(str(tmp_path / "out/table")), "direction") == [
        ("high",)
    ]


def test_deduplication_keeps_earliest_message_when_out_of_order(spark, tmp_path):
    null_keys = {"site_label": None, "sample_time": None}
    late_df = make_late_messages(
        spark, {}, {}, null_keys, null_keys, {"test_definition": "Not in the panel"}
    )
    batches = late_df.filter("late_id IN (1, 2)"), late_df
    result_df = run(spark, tmp_path, "late_measurements", jobs.maintain_panel, *batches)

    assert content(result_df, "late_id") == [(0,), (2,)]


def test_older_sample_does_not_overwrite_newer_sample(spark, tmp_path):
    raw_df = make_raw_measurements(
        spark,
        {"file_year": 2021},
        {"sample_time": "2019-01-01"},
        {},
        {},
        {"sample_time": None},
    )
    batches = raw_df.filter("record_id IN (0, 3)"), raw_df.filter(
        "record_id NOT IN (0, 3)"
    )
    result_df = run(spark, tmp_path, "measurements", jobs.maintain_latest, *batches)

    assert content(result_df, "record_id") == [(2,)]


def test_upsert_job_compacts_during_long_run(spark, tmp_path):
    late_df = make_late_messages(
        spark, *({"site_code": str(index % 3)} for index in range(19))
    )
    for index in range(19):
        save_parquet(
            late_df.filter(f"late_id = {index}"), tmp_path / "in" / f"{index}.parquet"
        )
    stream_df = read_feed(
        spark, str(tmp_path / "in"), "late_measurements", files_per_batch=1
    )

    job = create_upsert_job(
        stream_df.select("site_code"), str(tmp_path / "out"), ["site_code"]
    )
    job.catch_up()

    assert content(job.read(), "site_code") == [("0",), ("1",), ("2",)]
    assert len(list((tmp_path / "out" / "table" / "snapshots").iterdir())) == 2


def test_monthly_statistics_count_each_message_once(spark, tmp_path):
    result_texts = ["6", "8", "inf"]
    overrides = [
        {"test_definition": "pH", "result_text": text} for text in result_texts
    ]
    late_df = make_late_messages(
        spark, *overrides, {"sample_time": "2001-02-03", "result_text": str(-math.inf)}
    )
    batches = late_df.filter("late_id = 0"), late_df.union(late_df)
    result_df = run(
        spark, tmp_path, "late_measurements", jobs.maintain_monthly, *batches
    )

    assert content(result_df.drop("test", "unit"), "*") == [
        (date(2001, 2, 1), 1, 0, None, None, None),
        (date(2020, 6, 1), 3, 1, 6, 8, 7),
    ]


def test_late_message_merges_two_delivery_sessions(spark, tmp_path):
    def at_minute(minutes):
        return START + timedelta(minutes=minutes)

    overrides = [
        {"received_at": at_minute(m), "site_code": None} for m in (0, 60, 90.01, 30, -5)
    ]
    overrides[1] |= {"test_definition": "pH", "result_text": "15"}
    overrides[3] |= {"result_text": "lost"}
    late_df = make_late_messages(spark, *overrides, {"received_at": at_minute(75)})
    batches = late_df.filter("late_id < 3"), late_df.filter("late_id > 1")
    result_df = run(spark, tmp_path, "late_measurements", maintain_deliveries, *batches)

    assert content(result_df, "*") == [
        ("S-1", at_minute(75), at_minute(75), 1, 1, 0),
        (None, at_minute(-5), at_minute(60), 4, 3, 1),
        (None, at_minute(90.01), at_minute(90.01), 1, 1, 0),
    ]
