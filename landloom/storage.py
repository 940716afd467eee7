"""Durable intermediate results, size-aware broadcasts and job output folders."""

import atexit
import json
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import AtomicType, DataType, StringType, StructType

from landloom.functions.values import quoted
from landloom.session import settings_for_now

BROADCAST_BYTES = 64 * 1024 * 1024
# Remote tables up to this size are serialized with the tasks, avoiding file system access.
CARRIED_BYTES = 4 << 20
# By default, Parquet buffers at least 100 rows before flushing, regardless of their size.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoint_setup_lock = threading.Lock()
# Subdirectory of the shared folder for this process's intermediate tables.
_PROCESS_TABLES_DIR = f"tables-{uuid.uuid4().hex}"
# Subdirectory for samples, which outlive the models fitted on them.
_PROCESS_SAMPLES_DIR = f"samples-{uuid.uuid4().hex}"
# Subdirectory for tables distributed via SparkFiles, which are kept until the session ends.
_PROCESS_FETCHED_DIR = f"fetched-{uuid.uuid4().hex}"


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, using it as the checkpoint directory if unset.

    Clusters must configure it in `spark.checkpoint.dir`. Local sessions fall back to a new
    temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="landloom-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_columns(frame: DataFrame) -> DataFrame:
    """Like `materialize`, but write Parquet, which is much faster to read for many narrow rows."""
    return _get_process_folder(frame.sparkSession).write_table(uuid.uuid4().hex, frame)


def _get_process_folder(
    spark: SparkSession, home: str = _PROCESS_TABLES_DIR
) -> "Folder":
    return Folder(spark, shared_folder(spark)) / home


def _remove_process_tables(
    spark: SparkSession, *inside: str, home: str = _PROCESS_TABLES_DIR
) -> None:
    shared_root = Folder(spark, shared_folder(spark))
    file_system, path = shared_root._locate("/".join([home, *inside]))
    file_system.delete(path, True)


def remove_intermediate_tables(spark: SparkSession) -> None:
    """Delete this process's intermediate tables. Call only when no DataFrame depends on them."""
    _remove_process_tables(spark)
    _remove_process_tables(spark, home=_PROCESS_SAMPLES_DIR)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a `with` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _value_bytes_expr(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_bytes_expr(f"{value}.{quoted(f.name)}", f.dataType)
            for f in data_type
        )
    if isinstance(data_type, AtomicType):
        return "8"
    return f"8 + coalesce(octet_length(to_json({value})), 0)"


def total_bytes_expr(frame: DataFrame) -> str:
    """Return a SQL aggregate expression that estimates a DataFrame's in-memory size in bytes."""
    row_bytes_expr = " + ".join(
        _value_bytes_expr(quoted(field.name), field.dataType) for field in frame.schema
    )
    return f"coalesce(sum({row_bytes_expr}), 0)"


def broadcast_if_small(frame: DataFrame, size_bytes: int) -> DataFrame:
    """Broadcast a small join side. Larger ones are shuffled and rely on Spark's skew handling."""
    return F.broadcast(frame) if size_bytes <= BROADCAST_BYTES else frame


def prepare_lookup_table(frame: DataFrame) -> DataFrame:
    """Materialize the lookup side of a join and broadcast it if its estimated size is small."""
    lookup_df = materialize(frame)
    return broadcast_if_small(
        lookup_df, lookup_df.selectExpr(total_bytes_expr(lookup_df)).first()[0]
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ValueError if there are more than `limit`."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as scores or trials."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


@dataclass(frozen=True)
class Folder:
    """A folder on any Hadoop file system that holds named Parquet tables and JSON documents."""

    spark: SparkSession
    path: str

    @classmethod
    def for_output(cls, spark: SparkSession, path: str | None) -> "Folder":
        """Return the folder at `path`, defaulting to a new run folder under the shared folder."""
        return cls(spark, path or f"{shared_folder(spark)}/run-{uuid.uuid4().hex}")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the path of an entry, validating that it is inside this folder."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} does not name an entry inside {self.path}")
        return f"{self.path.rstrip('/')}/{name}"

    def _locate(self, name: str):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path_of(name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified_path_of(self, name: str) -> str:
        """Return an entry's fully qualified path, which resolves identically on every node."""
        file_system, path = self._locate(name)
        return file_system.makeQualified(path).toString()

    def exists(self, name: str) -> bool:
        """Return whether the named file or folder exists."""
        file_system, path = self._locate(name)
        return file_system.exists(path)

    def size_of(self, name: str) -> int:
        """Return the total size of a file or folder in bytes."""
        file_system, path = self._locate(name)
        return file_system.getContentSummary(path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries matching a glob pattern."""
        file_system, path = self._locate(pattern)
        return sorted(
            entry.getPath().getName() for entry in file_system.globStatus(path) or []
        )

    def _finished_at(self, name: str) -> int | None:
        file_system, path = self._locate(f"{name}/_SUCCESS")
        if not file_system.exists(path):
            return None
        return file_system.getFileStatus(path).getModificationTime()

    def has_table(self, name: str, newer_than: str | None = None) -> bool:
        """Return whether a table is committed and no older than its source table, `newer_than`."""
        committed_at = self._finished_at(name)
        source_committed_at = self._finished_at(newer_than) if newer_than else None
        return committed_at is not None and committed_at >= (source_committed_at or 0)

    def path_to_replace(self, name: str) -> str:
        """Return a table path to overwrite, raising FileExistsError if it holds non-table data."""
        if (
            self.exists(name)
            and not self.exists(f"{name}/_SUCCESS")
            and self.size_of(name) > 0
        ):
            if not self.names(f"{name}/{{_temporary,part-*}}"):
                raise FileExistsError(
                    f"{self.path_of(name)} holds something other than a table"
                )
        return self.path_of(name)

    def write_table(
        self,
        name: str,
        frame: DataFrame,
        partition_by: Sequence[str] = (),
        options: dict[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame backed by the written files."""
        path = self.path_to_replace(name)
        writer = frame.write.mode("overwrite").options(**options or {})
        writer.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def read_table(self, name: str) -> DataFrame:
        """Read a committed table."""
        if not self.has_table(name):
            raise FileNotFoundError(f"No finished table at {self.path_of(name)}")
        return self.spark.read.parquet(self.path_of(name))

    def has_document(self, name: str) -> bool:
        """Return whether the named JSON document exists."""
        return self.exists(f"{name}.json")

    def write_document(self, name: str, content) -> None:
        """Write a small JSON document."""
        self.write_file(f"{name}.json", json.dumps(content).encode())

    def read_document(self, name: str):
        """Read a JSON document."""
        return json.loads(self.read_file(f"{name}.json"))

    def write_file(self, name: str, content: bytes) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        file_system, path = self._locate(name)
        _, temp_path = self._locate(f"_draft-{uuid.uuid4().hex}")
        stream = file_system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        file_context.rename(temp_path, path, options)

    def read_file(self, name: str) -> bytes:
        """Read a file as bytes."""
        file_system, path = self._locate(name)
        if not file_system.exists(path):
            raise FileNotFoundError(
                f"No saved {name} in {self.path}; run the job that fits it"
            )
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()


def open_in_task(path: str) -> pa.NativeFile:
    """Open a fully qualified path with PyArrow, without using Spark."""
    if path.startswith("file:"):
        return pa.OSFile(path.removeprefix("file:"))
    uri = quote(path.replace("s3a:", "s3:", 1), safe="/:@")
    file_system, file_path = pyarrow.fs.FileSystem.from_uri(uri)
    return file_system.open_input_file(file_path)


def _can_open_without_spark(path: str) -> bool:
    try:
        open_in_task(path).close()
    except (OSError, pa.ArrowException):
        return False
    return True


@dataclass(frozen=True)
class TableFiles:
    """A table's Parquet `files`, each given as a path or as raw bytes.

    If `are_fetched` is true, paths are relative to the SparkFiles root directory on each node.
    """

    files: list[str | bytes]
    are_fetched: bool = False

    def _open(self, file: str | bytes) -> pa.NativeFile:
        if isinstance(file, bytes):
            return pa.BufferReader(file)
        return (
            pa.OSFile(SparkFiles.get(file)) if self.are_fetched else open_in_task(file)
        )

    def rows(self, *columns: str, batch_size: int = 8) -> Iterator[tuple]:
        """Yield tuples of `columns` without using Spark, reading `batch_size` rows at a time."""
        for file in self.files:
            with self._open(file) as source:
                parquet_file = pq.ParquetFile(source, buffer_size=1 << 16)
                for batch in parquet_file.iter_batches(
                    batch_size, columns=columns, use_threads=False
                ):
                    yield from zip(*(batch[name].to_pylist() for name in columns))


class OwnTable:
    """A DataFrame materialized as a new intermediate table and kept until explicitly removed."""

    _home = _PROCESS_TABLES_DIR

    def __init__(self, frame: DataFrame, options: dict[str, str]):
        self._tables = _get_process_folder(frame.sparkSession, self._home)
        self._name = uuid.uuid4().hex
        self.rows = self._tables.write_table(self._name, frame, options=options)
        self.folder, self.size = self._tables / self._name, self._tables.size_of(
            self._name
        )
        self._options = options
        self._fetched = None
        self._fetching = threading.Lock()

    def files(self) -> TableFiles:
        """Return the table's files in a form tasks can read, even if only Spark has access."""
        file_names = self.folder.names("part-*")
        paths = list(map(self.folder.qualified_path_of, file_names))
        is_large = self.size > CARRIED_BYTES
        if all(
            p.startswith("file:") or (is_large and _can_open_without_spark(p))
            for p in paths[:1]
        ):
            return TableFiles(paths)
        if not is_large:
            return TableFiles(list(map(self.folder.read_file, file_names)))
        with self._fetching:
            self._fetched = self._fetched or self._fetch()
        return self._fetched

    def _fetch(self) -> TableFiles:
        """Distribute the table to every node's local disk with `SparkContext.addFile`.

        Executors added later also fetch it, so distribute a copy that `remove` does not delete.
        """
        spark = self._tables.spark
        file_system, staging_path = Folder(spark, shared_folder(spark))._locate(
            _PROCESS_FETCHED_DIR
        )
        staging_folder = _get_process_folder(spark, _PROCESS_FETCHED_DIR)
        staging_folder.write_table(self._name, self.rows, options=self._options)
        file_system.deleteOnExit(staging_path)
        spark.sparkContext.addFile(
            staging_folder.qualified_path_of(self._name), recursive=True
        )
        file_names = (staging_folder / self._name).names("part-*")
        return TableFiles(
            [f"{self._name}/{name}" for name in file_names], are_fetched=True
        )

    def remove(self) -> None:
        """Delete the table's files."""
        _remove_process_tables(self._tables.spark, self._name, home=self._home)


class SampleTable(OwnTable):
    """An intermediate table of training samples that can be reused across model fits."""

    _home = _PROCESS_SAMPLES_DIR


class ScratchTables:
    """Context manager for one operator's intermediate tables in the shared folder.

    Writing a table truncates the lineage and the result survives executor loss, so upstream shuffle
    files are cleaned up immediately instead of at Spark's next garbage collection.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._name = spark, uuid.uuid4().hex

    def __enter__(self) -> "ScratchTables":
        return self

    def __exit__(self, *_) -> None:
        _remove_process_tables(self._spark, self._name)

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a table that is deleted when the context exits."""
        return self._write(_get_process_folder(self._spark) / self._name, frame)

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a table that remains readable after the context exits."""
        return self._write(_get_process_folder(self._spark), frame)

    def _write(self, folder: Folder, frame: DataFrame) -> DataFrame:
        with settings_for_now(self._spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
            return folder.write_table(uuid.uuid4().hex, frame)
