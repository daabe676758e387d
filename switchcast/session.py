"""SparkSession helpers with defaults tuned for the jobs, which also run on any other session."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Streaming jobs checkpoint a result in every micro-batch; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single forecast refresh exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("switchcast")
    builder = builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_concurrently(*steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that their small Spark jobs fill idle capacity.

    Returns the results in input order. Exceptions propagate only after all steps have finished.
    """
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_properties(step)) for step in steps[1:]]
        return [steps[0](), *(future.result() for future in futures)]
