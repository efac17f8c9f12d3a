"""Helpers for creating and tuning a Spark session and running actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "wellcast", settings: dict[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` are the cluster's."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting.

    The previous value is restored only if this context changed it, so overlapping threads do not
    leak the override.
    """
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous != value:
            spark.conf.set(key, previous)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit generated methods to a size that the JVM can JIT-compile.

    By default, whole-stage codegen over all 38 source columns produces a method larger than 8,000
    bytes, which the JVM only interprets. This makes the stage up to three times as expensive.
    """
    return session_setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Each action can use cores that the others leave idle. Actions inherit the caller's job group,
    so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
