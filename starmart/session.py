"""Helpers for configuring a Spark session and running independent jobs concurrently."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods, which validation with many extra rules would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def expose_package_to_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode so they can import it without installation."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        existing_paths = filter(
            None, environment.get("PYTHONPATH", "").split(os.pathsep)
        )
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*existing_paths, str(Path(__file__).parents[1])])
        )


def trim_native_heap(spark: SparkSession) -> bool:
    """Ask the driver JVM to release freed native memory to the operating system.

    After planning many queries, the C allocator retains hundreds of megabytes freed by the JIT compiler,
    which count towards a container's memory limit. Returns whether the JVM supports the trim command.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The platform MBean server's implementation class is not exported, so call it through its interface.
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    except Py4JJavaError:
        return False
    return True


@contextmanager
def setting_held(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting within a `with` block.

    If several threads apply the same override concurrently, only the first restores the previous value.
    """
    previous_value = spark.conf.get(name)
    if previous_value == value:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so small jobs can use cores left idle by large ones."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
