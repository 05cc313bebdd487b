"""Spark helpers for the text operators: size-bounded Python batches and materialization with shuffle file cleanup."""

import ctypes
import gc
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import taktline
from taktline.session import new_scratch_folder, session_settings
from taktline.sources.folder import Folder, TempFolder

# A task's working memory is a small multiple of this, or of its longest text.
BATCH_BYTES = 2 * 2**20

# Parts of Arrow keep allocating from the original default pool even after another pool is set.
_ARROW_POOL = pa.default_memory_pool()
# glibc's M_TRIM_THRESHOLD and M_MMAP_THRESHOLD, set to the upper limits of its dynamic adjustment.
_ALLOCATOR_SETTINGS = {-1: 2**26, -3: 2**25}
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

type Columns = Sequence[Sequence]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``work``, which yields columns, to each partition in batches of at most ``batch_bytes`` or a single row."""
    _prepare_session(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _release_worker_memory():
            for columns in work(_coalesce_batches(batches, batch_bytes)):
                yield from _split_batch(
                    pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema),
                    BATCH_BYTES,
                )

    return rows.mapInArrow(process_partition, schema)


def derive_columns(
    rows: DataFrame,
    keep: Sequence[str],
    inputs: Sequence[Column | str],
    work: Callable[..., Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns, then the ``schema`` columns that ``work`` computes from arrays of ``inputs``.

    A derived column replaces a passthrough column of the same name.
    """
    derived_schema = StructType.fromDDL(schema)
    passthrough_schema = (
        rows.select(*map(named, keep)).drop(*derived_schema.names).schema
    )
    num_passthrough = len(passthrough_schema)
    input_df = rows.select(*map(named, passthrough_schema.names), *inputs).toDF(
        *(f"_{n}" for n in range(num_passthrough + len(inputs)))
    )

    def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield [
                *batch.columns[:num_passthrough],
                *work(*batch.columns[num_passthrough:]),
            ]

    return map_batches(
        input_df,
        transform_batches,
        StructType([*passthrough_schema.toNullable(), *derived_schema]),
        batch_bytes,
    )


def make_array_udf(
    spark: SparkSession,
    work: Callable[[pa.Array], Sequence],
    kind: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF with return type ``kind`` that calls ``work`` on size-bounded batches."""
    _prepare_session(spark)

    def run(values: pa.Array) -> pa.Array:
        with _release_worker_memory():
            chunks = _split_batch(pa.record_batch([values], ["values"]), batch_bytes)
            return pa.concat_arrays([pa.array(work(chunk[0])) for chunk in chunks])

    return F.arrow_udf(run, kind)


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting it so that dots are not parsed as field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def settle(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files, which retries no longer need."""
    spark = rows.sparkSession
    path = path or new_scratch_folder(spark, "rows")
    with session_settings(spark, _STEP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``settle`` function for temporary tables, which are deleted at the end of the ``with`` block."""
    folder = TempFolder(Folder(spark, new_scratch_folder(spark, "steps")))
    yield lambda rows: settle(rows, (folder / uuid.uuid4().hex).path)
    folder.discard()


def _prepare_session(spark: SparkSession) -> None:
    """Distribute this library to the executors through shared storage, once per application.

    Also set a small Arrow batch size for the session unless one is already configured: each executor thread retains
    the native memory of its largest transfer to Python.
    """
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, "960k")
    if not any(
        Path(path).name.startswith("taktline-code-")
        for path in spark.sparkContext.listFiles
    ):
        archive = Folder(spark, new_scratch_folder(spark, "taktline-code") + ".zip")
        archive.write(_library_archive())
        spark.sparkContext.addPyFile(archive.uri())


@cache
def _library_archive() -> bytes:
    package = Path(taktline.__file__).parent
    if package.parent.is_file():
        return package.parent.read_bytes()
    with io.BytesIO() as buffer:
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        return buffer.getvalue()


@contextmanager
def _release_worker_memory() -> Iterator[None]:
    """Release unused memory after the block, so that reused Python workers do not retain their peak allocation.

    Arrow is configured to share the libc allocator with NumPy. Freed memory is reused between batches and returned to
    the OS when the block completes.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    allocator = _load_allocator()
    yield
    if allocator:
        allocator.malloc_trim(0)
    _ARROW_POOL.release_unused()
    _freeze_modules(len(sys.modules))


@cache
def _load_allocator() -> ctypes.CDLL | None:
    """Load libc and apply ``_ALLOCATOR_SETTINGS``, or return None if ``malloc_trim`` is unavailable."""
    if sys.platform != "linux" or not hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        return None
    for setting in _ALLOCATOR_SETTINGS.items():
        libc.mallopt(*setting)
    return libc


@cache
def _freeze_modules(loaded: int) -> None:
    """Exclude all live objects from garbage collection, once per distinct ``loaded`` module count.

    Workers run garbage collection after every task, and traversing all modules takes longer than a short task.
    """
    gc.collect()
    gc.freeze()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for chunk in (chunk for batch in batches for chunk in _split_batch(batch, limit)):
        if pending and pending_bytes + chunk.nbytes > limit:
            merged = pa.concat_batches(pending)
            pending = []
            pending_bytes = 0
            yield merged
        pending.append(chunk)
        pending_bytes += chunk.nbytes
    if pending:
        yield pa.concat_batches(pending)


def _split_batch(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > limit:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2), limit)
        yield from _split_batch(batch.slice(batch.num_rows // 2), limit)
    elif batch.num_rows:
        yield batch
