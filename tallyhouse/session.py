"""SparkSession configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Timestamp parsing and storage settings. Every job applies these to the session it receives.
TIME_SETTINGS = {
    # Time zone for the warehouse's day and month boundaries, and for timestamps without an explicit zone.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

SESSION_SETTINGS = {
    **TIME_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when the lookup's partitions are this small at runtime, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key from skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Capturing the Python call site of every column expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the settings the jobs expect. Resource sizing is left to the cluster."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def apply_time_settings(spark: SparkSession) -> None:
    """Apply `TIME_SETTINGS` to a session that may have been built elsewhere."""
    for key, value in TIME_SETTINGS.items():
        spark.conf.set(key, value)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[K, V](
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent actions concurrently so that small tables don't leave the cluster idle.

    Waits for all actions, then returns their results by key or raises the first error with a note listing failed keys.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    failures = {
        key: future.exception() for key, future in futures.items() if future.exception()
    }
    if failures:
        first_error = next(iter(failures.values()))
        first_error.add_note(f"failed: {', '.join(map(str, failures))}")
        raise first_error
    return {key: future.result() for key, future in futures.items()}
