"""SparkSession setup for the CLI and tests. Library functions accept any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # There are many small landed files; the 4 MB default would pack only 32 into each task.
    "spark.sql.files.openCostInBytes": "512k",
    # The report suite alone generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Maps (session, config key) to the original value (under ``None``), then each active override.
_active_overrides: dict[tuple[int, str], dict[object, str]] = {}
_overrides_lock = Lock()


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName("tillbook")
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session SQL settings, preserving other threads' overrides on exit."""
    session_id = spark._jsparkSession.hashCode()
    token = object()
    overridden_keys = []
    try:
        with _overrides_lock:
            for key, value in settings.items():
                _active_overrides.setdefault(
                    (session_id, key), {None: spark.conf.get(key)}
                )[token] = value
                overridden_keys.append(key)
                spark.conf.set(key, value)
        yield
    finally:
        with _overrides_lock:
            for key in overridden_keys:
                value_stack = _active_overrides[session_id, key]
                del value_stack[token]
                if len(value_stack) == 1:
                    del _active_overrides[session_id, key]
                spark.conf.set(key, next(reversed(value_stack.values())))


def prefer_hash_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prefer shuffled hash joins, avoiding sorts, if all build partitions are small."""
    threshold = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    config_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    return changed_settings(spark, {config_key: threshold})


@contextmanager
def side_by_side(
    spark: SparkSession, concurrency: int
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits ``job(*args)`` to a thread pool. Wait for all jobs on exit."""
    with ThreadPoolExecutor(concurrency) as pool:
        # Each thread gets its own copy of the caller's job group and other local properties.
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )
