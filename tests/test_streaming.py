"""Micro-batch tests for streaming jobs: late data, duplicate delivery, restarts and failure recovery."""

import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ebbline.models.linear import LinearModel, Term
from ebbline.schemas import to_ddl
from ebbline.streaming import rollups
from ebbline.streaming.backfill import backfill
from ebbline.streaming.customers import CustomerActivity, InactivityAlerts
from ebbline.streaming.job import StreamJob
from ebbline.streaming.lines import CleanLines, CsvIngestion
from ebbline.streaming.monitor import ScoreMonitor
from ebbline.streaming.rollups import ChurnLabels, CurrentScores, DailyRollup
from tests.building import (
    CSV_HEADER,
    NAN,
    day,
    make_line,
    make_lines_df,
    make_feed_line,
    table,
)
from tests.comparing import assert_same_rows


def deliver(job: StreamJob, *rows: dict):
    """Append rows to the job's input, resume it from its checkpoint and return its output table."""
    input_dir = f"{job.folder}/inbox"
    table(job.spark, rows, to_ddl(job.input_types)).coalesce(1).write.mode(
        "append"
    ).parquet(input_dir)
    job.catch_up(input_dir)
    return job.result()


def deliver_with_a_stop(job: StreamJob, *rows: dict):
    """Like ``deliver``, but fail once between the table writes and the checkpoint commit, then restart."""
    original_apply = job.apply

    def apply_then_fail(updates):
        original_apply(updates)
        raise InterruptedError("stopped on purpose")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(job, *rows)
    job.apply = original_apply
    job.catch_up(f"{job.folder}/inbox")
    return job.result()


def test_deduplicates_lines_regardless_of_lateness(spark, tmp_path):
    job = CleanLines(spark, str(tmp_path))
    sale = make_line(1, None)
    deliver(
        job,
        make_feed_line(1, "2011-01-01", sale),
        make_feed_line(2, "2030-01-01", sale),
    )
    lines_df = deliver(
        job,
        make_feed_line(1, "2011-01-01", sale),
        make_feed_line(3, "2001-01-01", sale),
    )
    assert sorted(row.line_id for row in lines_df.collect()) == [1, 2, 3]


def test_daily_rollup_drops_zero_totals_and_quarantines_late_lines_once(
    spark, tmp_path
):
    job = DailyRollup(spark, str(tmp_path))
    late_line = make_feed_line(2, "2011-01-09 00:00", make_line(2, "2011-01-01 23:59"))
    assert (
        deliver(
            job,
            make_feed_line(1, "2011-01-08 23:59", make_line(1, "2011-01-01 00:00")),
            late_line,
            late_line,
        ).count()
        == 1
    )
    assert deliver_with_a_stop(
        job,
        make_feed_line(3, "2010-12-31", make_line(1, "2011-01-01", -1, -10)),
        late_line,
    ).isEmpty()
    assert [row.line_id for row in job.late_lines.read().collect()] == [2]


def test_churn_labels_are_inserted_updated_and_deleted(spark, tmp_path):
    def deliver_and_get_labels(
        line_id: int, sale: dict, deliver_fn=deliver
    ) -> dict[str, int]:
        rows = (
            deliver_fn(job, make_feed_line(line_id, "2011-07-01", sale))
            .select("customer_id", "churn")
            .collect()
        )
        assert len(rows) == len(dict(rows))
        return dict(rows)

    job = ChurnLabels(spark, str(tmp_path))
    job.load_history(
        make_lines_df(
            spark,
            [
                make_line(1, "2011-01-01"),
                make_line(2, "2011-02-01"),
                make_line(2, "2011-06-29"),
            ],
        )
    )
    assert job.result().isEmpty()
    assert deliver_and_get_labels(1, make_line(9, "2011-06-30")) == {"1": 1, "2": 0}
    assert deliver_and_get_labels(
        2, make_line(1, "2011-04-01"), deliver_with_a_stop
    ) == {"1": 0, "2": 0}
    assert deliver_and_get_labels(3, make_line(2, "2011-02-01", -1, -10)) == {"1": 0}
    assert deliver_and_get_labels(4, make_line(9, "2011-06-30", -1, -10)) == {}


def test_current_scores_drop_customers_outside_observation_window(spark, tmp_path):
    job = CurrentScores(
        spark, str(tmp_path), [LinearModel("flat", (Term("intercept", 0.0, 1.0, 0.0),))]
    )
    job.load_history(
        make_lines_df(spark, [make_line(1, "2011-01-31"), make_line(2, "2011-02-01")])
    )
    assert job.result().count() == 2
    scores_df = deliver(
        job, make_feed_line(1, "2011-05-01", make_line(2, "2011-04-30"))
    )
    assert scores_df.collect() == [
        ("flat", "2", day("2011-04-30"), Decimal(20), 0.5, 0)
    ]


def test_failed_batch_preserves_previous_scores(spark, tmp_path, monkeypatch):
    job = CurrentScores(spark, str(tmp_path), [LinearModel("flat", ())])
    job.load_history(make_lines_df(spark, [make_line(1, "2011-01-31")]))
    previous_scores = job.result().collect()
    with monkeypatch.context() as mp, pytest.raises(
        StreamingQueryException, match="failed on purpose"
    ):
        failing_df = spark.range(2).selectExpr(
            "if(id = 1, raise_error('failed on purpose'), id) AS id"
        )
        mp.setattr(rollups, "current_scores", lambda *_: failing_df)
        deliver(job, make_feed_line(1, "2011-02-01", make_line(2, "2011-02-01")))
    assert len(previous_scores) == 1 and job.result().collect() == previous_scores
    job.catch_up(f"{job.folder}/inbox")
    assert job.result().count() == 2


def test_profiles_count_distinct_days_and_invoices_across_batches(spark, tmp_path):
    job = CustomerActivity(spark, str(tmp_path))
    first_line = make_feed_line(1, "2011-03-01", make_line(1, "2011-03-01"))
    deliver(
        job,
        first_line,
        make_feed_line(
            2, "2011-03-01", make_line(2, "2011-03-01", value=None, invoice_no=None)
        ),
    )
    profiles_df = deliver_with_a_stop(
        job,
        first_line,
        make_feed_line(3, "2011-03-02", make_line(1, "2011-03-01")),
        make_feed_line(
            4, "2011-03-02", make_line(1, "2010-01-01", -1, -4, invoice_no="C9")
        ),
    )
    assert sorted(profiles_df.collect()) == [
        ("1", day("2010-01-01"), day("2011-03-01"), 2, 3, 1, 1, 20, -4),
        ("2", day("2011-03-01"), day("2011-03-01"), 1, 1, 0, 0, 0, 0),
    ]


def test_inactivity_alerts_are_inserted_updated_and_deleted(spark, tmp_path):
    def make_alert(customer_id: str, *dates: str | None) -> tuple:
        return (customer_id, *(date and day(date) for date in dates))

    job = InactivityAlerts(spark, str(tmp_path))
    closed_alert = make_alert("1", "2010-01-01", "2010-04-01", "2010-11-30")
    assert_same_rows(
        deliver(
            job,
            make_line(1, "2010-01-01"),
            make_line(1, "2010-11-30"),
            make_line(2, "2011-02-28"),
        ),
        [closed_alert],
    )

    open_alert = make_alert("1", "2010-11-30", "2011-02-28", None)
    assert_same_rows(
        deliver_with_a_stop(
            job, make_line(2, "2011-03-01"), make_line(1, "2011-01-01", -1)
        ),
        [closed_alert, open_alert],
    )

    updated_alert = make_alert("1", "2010-01-01", "2010-04-01", "2010-09-15")
    assert_same_rows(
        deliver(job, make_line(1, "2010-09-15"), make_line(1, "2011-02-28")),
        [updated_alert],
    )


def test_monitor_includes_late_scores_and_backfill_is_idempotent(spark, tmp_path):
    job = ScoreMonitor(spark, str(tmp_path))
    input_dir = str(tmp_path / "inbox")
    true_positive = {
        "account_id": 1,
        "model_name": "m",
        "scored_at": datetime.datetime(2024, 1, 1),
        "score": 1.0,
        "outcome": 1,
    }
    for _ in range(2):
        backfill(
            job,
            table(spark, [true_positive, true_positive], to_ddl(job.input_types)),
            "scored_at",
            input_dir,
            portions=1,
        )
    metrics_df = deliver(
        job,
        {**true_positive, "score": 0.25, "outcome": None},
        {**true_positive, "score": NAN},
    )
    assert_same_rows(
        metrics_df, [("m", day("2024-01-01"), 4, 1, 1, 0, 0, 0, 2, 0.75, 2 / 3)]
    )


def test_csv_ingestion_loads_each_file_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = CsvIngestion(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    for filename, customer_ids in {
        "first.csv": ["1", "2", "guest"],
        "second.csv": ["2", "3"],
    }.items():
        records = [
            f"1,A,MUG,2,2011-01-05,1,{customer_id},UK,False,5"
            for customer_id in customer_ids
        ]
        (input_dir / filename).write_text("\n".join([CSV_HEADER, *records]))
        job.catch_up(str(input_dir))
    (input_dir / "_third.csv").write_text(CSV_HEADER)
    job.catch_up(str(input_dir))

    summary = job.intake()
    assert (summary.accepted, summary.reasons, summary.unread_files) == (
        4,
        {"bad_value": 1},
        [f"file:{input_dir}/_third.csv"],
    )
    assert job.result().collect() == [("201101", 4, 2, 3, 8, 20)]
    assert spark.read.parquet(f"{job.folder}/lines").count() == 4
    assert spark.read.parquet(f"{job.folder}/quarantine").select(
        "line_no", "reason"
    ).collect() == [(4, "bad_value")]
