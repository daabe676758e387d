"""Fault injection helpers that drop shuffle output mid-job to simulate executor failure."""

from contextlib import contextmanager
from threading import Event, Thread

from tests.support import assert_same_rows


def assert_recovers_from_shuffle_loss(
    spark, query, data_dir: str, every: int = 1
) -> None:
    """Assert that the query returns the same rows when shuffle output is lost.

    The loss may come too late to have any effect, so the query is rerun until a stage is retried.
    """
    expected = query(spark, data_dir).collect()
    for _ in range(5):
        with _inject_shuffle_loss(spark, every) as retried_stages:
            assert_same_rows(query(spark, data_dir), expected)
        if retried_stages:
            return
    raise AssertionError("no stage was made to run again")


@contextmanager
def _inject_shuffle_loss(spark, every: int):
    """Unregister all shuffle output once per ``every`` jobs.

    Yields a list that is populated with the retried stages on exit.
    """
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()
    stage_ids = set()
    retried_stages = []

    def drop_shuffle_output() -> None:
        last_affected_job_id = -every
        while not stop_event.wait(0.002):
            job_ids = status_tracker.getActiveJobsIds()
            if job_ids and min(job_ids) >= last_affected_job_id + every:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                last_affected_job_id = max(job_ids)
                stage_ids.update(
                    stage_id
                    for job_id in job_ids
                    for stage_id in status_tracker.getJobInfo(job_id).stageIds
                )

    thread = Thread(target=drop_shuffle_output)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stage_infos = filter(None, map(status_tracker.getStageInfo, stage_ids))
    retried_stages += [stage for stage in stage_infos if stage.currentAttemptId]
