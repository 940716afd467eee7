"""Spark session configuration and helpers for running independent actions concurrently."""

import gc
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults for `build_session`. Jobs do not reconfigure a session provided by the caller.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("landloom")
    builder = builder.config(map=SESSION_SETTINGS | (settings or {}))
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_for_now(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply settings that are not already set on the session; unset them on exit."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def release_unused_resources(spark: SparkSession) -> None:
    """Release unreferenced query plans, broadcasts and shuffle data between phases of a long job.

    Spark only frees these after a garbage collection, which it triggers every 30 minutes. Until
    then, the heap also stays at the size it reached while planning queries on the widest tables.
    """
    gc.collect()
    spark._jvm.System.gc()
    _trim_native_memory(spark)


def _trim_native_memory(spark: SparkSession) -> None:
    """Return freed native memory to the OS, if the JVM supports the trim command.

    Planning wide queries from many threads leaves hundreds of megabytes that GC does not return.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The platform MBean server's class is module-private, so invoke it through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, arguments)


_slots = cache(threading.Semaphore)


def get_job_semaphore(spark: SparkSession) -> threading.Semaphore:
    """Return the shared semaphore that limits concurrent jobs when threads may outnumber cores.

    Hold it while building and running a long job: even a job waiting for a core keeps its plan
    and several copies of its task data in memory.
    """
    return _slots(max(spark.sparkContext.defaultParallelism, MAX_CONCURRENT_ACTIONS))


def iterate_concurrently(
    spark: SparkSession, action: Callable, arguments: Iterable
) -> Iterator:
    """Call `action` on each argument in a thread pool so that the Spark jobs run concurrently.

    Yields results in input order as they become available. Closing the iterator cancels any calls
    that have not started.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), arg)
            for arg in arguments
        ]
        yield from (future.result() for future in futures)
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, action: Callable, arguments: Iterable
) -> list:
    """Return the results of `iterate_concurrently` as a list."""
    return list(iterate_concurrently(spark, action, arguments))


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently and return their results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)
