"""SparkSession setup with defaults tuned for wearwatch jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
_MAX_COMPILED_BYTES = 8000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings affect only performance, never results."""
    builder = SparkSession.builder.appName("wearwatch").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def short_generated_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile.

    A few transformations across many sensor columns exceed that size and run several times faster without
    operator fusion. A limit already set on the session takes precedence.
    """
    if spark.conf.get(_METHOD_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(_METHOD_LIMIT, _MAX_COMPILED_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_METHOD_LIMIT)
