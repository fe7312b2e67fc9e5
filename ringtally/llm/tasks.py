"""Running Arrow and NumPy code inside Spark tasks, a bounded slice of rows at a time."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringtally.sources.folders import Storage, new_work_folder

MIB = 1 << 20

# Counted for every row, so that a slice of empty texts is bounded too.
ROW_BYTES = 32

BROADCAST_BYTES = 32 * MIB

# Spark's batch sizes suit narrow rows. With whole documents a batch reaches 64 MiB, and each task
# holds several copies of it, in Python and outside the JVM's heap.
SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * MIB,
    "spark.sql.parquet.columnarReaderBatchSize": 256,
}

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[pa.Array | np.ndarray | Sequence]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_worker_cache: dict[object, object] = {}


def ship_library(spark: SparkSession) -> None:
    """Send this library to the executors, once per application, through the shared folder."""
    context = spark.sparkContext
    if context in _shipped_contexts:
        return
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as modules:
        for module in sorted(package.rglob("*.py")):
            modules.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_work_folder(spark, 'library')}.zip"
    storage = Storage(spark, path)
    storage.create(path, archive.getvalue())
    context.addPyFile(storage.uri(path))
    _shipped_contexts.add(context)


def use_small_batches(spark: SparkSession) -> None:
    """Apply those of the ``SMALL_BATCHES`` for which the session has no value of its own."""
    for name, value in SMALL_BATCHES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def kept_for_the_stage[T](build: Callable[[str], T]) -> Callable[[str], T]:
    """Let the tasks that a Python worker runs for one stage share what ``build`` returns."""

    @wraps(build)
    def kept(definition: str) -> T:
        if (build, definition) not in _worker_cache:
            _worker_cache[build, definition] = build(definition)
        return _worker_cache[build, definition]

    return kept


def _release_previous_stage_memory() -> None:
    """Workers outlive stages, so in a long job what each stage leaves behind would add up."""
    stage = TaskContext.get().stageId()
    if _worker_cache.get("stage") != stage:
        _worker_cache.clear()
        _worker_cache["stage"] = stage
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def text_or_empty(text: Column | str = "text") -> Column:
    """The text with null as empty, and bytes that are not UTF-8 as replacement characters."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def select_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """Only ``doc_id`` and a ``text`` that is never null, so that no other column can clash."""
    return docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text"), *more
    )


def _slice_bounds(values: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    sizes = (
        pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    cuts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // max_bytes)) + 1
    return pairwise([0, *cuts.tolist(), len(values)])


def slice_batches(
    batches: Batches, column: str = "text", max_bytes: int = MIB
) -> Batches:
    """Cut batches so that ``column`` holds at most ``max_bytes`` and one more whole value."""
    for batch in batches:
        if batch.num_rows:
            for start, stop in _slice_bounds(batch[column], max_bytes):
                yield batch.slice(start, stop - start)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """The rows of batches of short values, as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``work`` on each partition. It yields lists of columns in the order of ``schema``."""
    ship_library(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    target = to_arrow_schema(schema)

    def run(batches: Batches) -> Batches:
        _release_previous_stage_memory()
        for columns in work(batches):
            arrays = [
                pa.array(values, field.type) for values, field in zip(columns, target)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=target)

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def apply_text_udf(
    work: Callable[[pa.Array], pa.Array],
    returns: str,
    text: Column | str,
    max_bytes: int = MIB,
) -> Column:
    """A column with one value per text, which ``work`` computes for a slice of texts at a time."""
    ship_library(SparkSession.active())

    def run(texts: pa.Array) -> pa.Array:
        _release_previous_stage_memory()
        return pa.concat_arrays(
            [work(texts[a:b]) for a, b in _slice_bounds(texts, max_bytes)]
        )

    run.__name__ = work.__name__
    return F.arrow_udf(run, returns)(text_or_empty(text))


def broadcast_if_small(rows: DataFrame, extra_bytes: Column | int = 0) -> DataFrame:
    """Mark a stored side of a join for broadcast if it measures small. Otherwise it is shuffled.

    ``extra_bytes`` is what a row holds beyond a few numbers.
    """
    size = rows.agg(F.sum(F.lit(ROW_BYTES) + extra_bytes)).first()[0] or 0
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows
