"""Tests that results are unchanged when a host failure loses a running job's shuffle files."""

import threading
from contextlib import contextmanager

import pytest

import corpus_pipeline
from ebbline.llm import queries
from tests.comparing import assert_same_rows


@contextmanager
def losing_shuffle_files(spark):
    """Simulate shuffle file loss by reporting this host's worker as removed to the DAG scheduler, once per job."""
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def simulate_worker_loss() -> None:
        tracker = spark.sparkContext.statusTracker()
        seen_job_ids = set()
        while not stop_event.wait(0.002):
            if new_job_ids := set(tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids |= new_job_ids
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )

    thread = threading.Thread(target=simulate_worker_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query",
    [queries.exact_duplicate_groups, queries.embedding_components, corpus_pipeline.run],
)
def test_shuffle_file_loss_does_not_change_results(spark, data_root, query):
    data_dir = str(data_root / "sf0.001")
    expected = query(spark, data_dir).drop("ids").collect()
    with losing_shuffle_files(spark):
        assert_same_rows(query(spark, data_dir).drop("ids"), expected)
