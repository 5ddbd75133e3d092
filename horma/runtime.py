"""Spark session setup and scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from horma.sources.filesystem import Folder, temporary_checkpoint

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
GROUPS_IN_MEMORY_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
CONCURRENT_JOBS = 8

# These settings don't affect results, so queries also run in an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even at the cost of an extra shuffle, and detect skew even with
    # over 2,000 partitions, where Spark otherwise tracks only average block sizes.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Keep one sketch per branch and month in memory to avoid sort-based aggregation of receipts.
    GROUPS_IN_MEMORY_SETTING: "2048",
    # Streaming jobs rebuild the same plans and leave checkpoints behind on every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    If `master` is omitted, it is left to spark-submit.
    """
    builder = SparkSession.builder.appName("horma").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting.

    The override is visible to other threads, so it must not affect query results.
    """
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="horma-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory in shared storage and return its path.

    It is deleted when the enclosing `scratch_scope` or the application exits.
    """
    folder = (
        Folder(spark, get_shared_folder(spark)) / f"horma-{purpose}-{uuid.uuid4().hex}"
    )
    _register_cleanup(folder.make_temporary())
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the scratch directories and checkpoints created within this scope.

    Yields a function that checkpoints a DataFrame in the parent scope, so it outlives this one.
    """
    parent_context = copy_context()
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield partial(parent_context.run, settle)


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so that it survives executor loss.

    Besides avoiding recomputation, this enables skew join optimization when an aggregate is joined
    back to detail rows: Spark applies it only if both join sides come directly from a shuffle.
    The checkpoint is deleted when the enclosing `scratch_scope` or the application exits.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed_df, cleanup = temporary_checkpoint(rows)
    _register_cleanup(cleanup)
    return checkpointed_df


def settle_as_table(
    rows: DataFrame, partition_by: str | None = None, **options
) -> DataFrame:
    """Materialize a DataFrame like `settle`, but as Parquet so that Spark knows its actual size.

    Use this before joining to a much larger table: if the result is small, Spark broadcasts it and
    avoids shuffling the large table. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def rolling_table() -> Callable[[DataFrame], DataFrame]:
    """Return a `settle_as_table` wrapper for loop state that keeps only the latest result.

    It also asks Spark to delete each iteration's shuffle files immediately rather than at the next
    JVM garbage collection, so disk usage doesn't grow with the number of iterations.
    """
    previous_scope = ExitStack()
    _register_cleanup(previous_scope.close)

    def materialize_state(rows: DataFrame) -> DataFrame:
        current_scope = ExitStack()
        context = copy_context()
        context.run(_scope.set, current_scope)
        with setting(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
            state_df = context.run(settle_as_table, rows)
        previous_scope.close()
        previous_scope.push(current_scope)
        return state_df

    return materialize_state


def run_concurrently[K, T](
    spark: SparkSession, steps: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark jobs concurrently so that small jobs don't leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step)
            )
            for name, step in steps.items()
        }
        return {name: future.result() for name, future in futures.items()}


def _register_cleanup(cleanup: Callable[[], None]) -> None:
    if scope := _scope.get():
        scope.callback(cleanup)
