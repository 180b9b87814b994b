"""Spark session utilities shared by all jobs: size limits, a shared working directory and checkpoints."""

from __future__ import annotations

import atexit
import json
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from leadsmith.errors import LeadsmithError
from leadsmith.functions.sql import ident

# Default size limits, overridable with the session config spark.leadsmith.<name>. Exceeding a limit
# never changes a result: the operator switches to a more distributed plan.
LIMITS = {
    "rowsPerTask": 1_000_000,
    "broadcastBytes": 32 * 1024 * 1024,
    "fetchBytes": 8 * 1024 * 1024,
    "binnedBytes": 64 * 1024 * 1024,
    "inlineLevels": 2_000,
    "leafPoints": 128,
    "connections": 32,
}

_MIN_ROWS_PER_TASK = 4_000
_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

# These jobs run many short stages, which benefit from a larger codegen cache, and create many checkpoints.
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A projection over all lead columns can exceed the JVM's 8000-byte method limit for JIT compilation.
    _HUGE_METHOD_LIMIT_KEY: "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The label stream keeps state for every lead, so its state store must not be limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Halves the latency of short Python tasks. On a cluster it also requires a socket directory with a short path.
_LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}


def _is_local(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def build_session(
    name: str = "leadsmith", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a session with defaults tuned for these jobs. Other config comes from spark-submit."""
    defaults = _SETTINGS | (_LOCAL_SETTINGS if _is_local(master or "") else {})
    builder = SparkSession.builder.appName(name).config(map=defaults | settings)
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_codegen_method_limit(spark: SparkSession) -> None:
    """Set the codegen method size limit on an externally created session, unless it is already configured.

    Without it the JVM interprets the code for wide rows. It stays set, as DataFrames are evaluated after a job returns.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _SETTINGS[_HUGE_METHOD_LIMIT_KEY])


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, int]) -> Iterator[None]:
    """Temporarily apply performance-only settings, without overriding any already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def limit(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(f"spark.leadsmith.{name}", str(LIMITS[name])))


def task_count(
    spark: SparkSession, rows: int, worth_a_task: int = _MIN_ROWS_PER_TASK
) -> int:
    """Return the number of tasks for a row count: a multiple of the core count, or fewer for small inputs."""
    cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(rows / limit(spark, "rowsPerTask"))
    if min_tasks > cores:
        return math.ceil(min_tasks / cores) * cores
    return max(1, min_tasks, min(cores, math.ceil(rows / worth_a_task)))


def repartition_for_work(
    frame: DataFrame, estimated_rows: int, *keys: str
) -> DataFrame:
    """Repartition a DataFrame that is too small for Spark to have split but is expensive to process per row.

    ``estimated_rows`` is its row count multiplied by any downstream fan-out. If ``keys`` are
    given, large DataFrames are repartitioned too, and the keys are the partitioning columns.
    """
    num_tasks = task_count(frame.sparkSession, estimated_rows)
    is_small = estimated_rows <= limit(frame.sparkSession, "rowsPerTask")
    return (
        frame.repartition(num_tasks, *keys)
        if num_tasks > 1 and (is_small or keys)
        else frame
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir, which outlives any executor.

    Only a session on a single machine may fall back on a temporary folder, which goes when the program ends.
    """
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not _is_local(context.master):
            raise LeadsmithError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="leadsmith-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not active_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage and preserving its partitions."""
    get_checkpoint_dir(frame.sparkSession)
    ensure_codegen_method_limit(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_with_stats(
    frame: DataFrame, **stat_exprs: str
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame, computing its row count (``rows``) and the given SQL aggregates in the same pass.

    Small results are coalesced to one partition to avoid downstream shuffles.
    """
    aggregates = (
        F.expr(f"{sql} AS {ident(name)}")
        for name, sql in {"rows": "count(1)", **stat_exprs}.items()
    )
    observed = frame.observe("figures", *aggregates)
    checkpointed = checkpoint(observed)
    # An Observation object would leave the session unserializable, which breaks MLlib's models.
    stats = json.loads(
        observed._jdf.queryExecution().observedMetrics().apply("figures").json()
    )
    is_small = stats["rows"] <= min(
        _MIN_ROWS_PER_TASK, limit(frame.sparkSession, "rowsPerTask")
    )
    return checkpointed.coalesce(1) if is_small else checkpointed, stats


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint an intermediate result so that several steps can reuse it without recomputation."""
    return checkpoint_with_stats(frame)[0]


def store(frame: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet so that later reads of wide rows benefit from column pruning."""
    location = new_scratch_path(frame.sparkSession, "rows")
    ensure_codegen_method_limit(frame.sparkSession)
    frame.write.parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def _size_in_bytes_expr(value: str, kind: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates the in-memory size of a value in bytes."""
    if isinstance(kind, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _size_in_bytes_expr(f"{value}.{ident(f.name)}", f.dataType, depth)
                    for f in kind.fields
                ),
            ]
        )
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _size_in_bytes_expr(
            f"map_entries({value})", ArrayType(entry_type), depth
        )
    if isinstance(kind, ArrayType):
        total, item = f"_total{depth}", f"_item{depth}"
        item_size = _size_in_bytes_expr(item, kind.elementType, depth + 1)
        if item not in item_size:
            return f"24L + ({item_size}) * coalesce(array_size({value}), 0)"
        return f"coalesce(aggregate({value}, 24L, ({total}, {item}) -> {total} + {item_size}), 8L)"
    return "8L"


def total_bytes_sql(frame: DataFrame) -> str:
    """Build a SQL aggregate that estimates a DataFrame's in-memory size, for use with `checkpoint_with_stats`."""
    column_sizes = (
        _size_in_bytes_expr(ident(column.name), column.dataType)
        for column in frame.schema.fields
    )
    return f"coalesce(sum(8L + {' + '.join(column_sizes)}), 0)"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as per-column or per-model statistics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession, action: Callable, items: Iterable, threads: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
