"""List files and manage small control files in any Spark-accessible folder, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallybook.sources.tables import create_empty_df

# By default Spark runs one listing task per path, up to 10,000, and the task overhead far exceeds the listing cost.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
_LOCAL_RELATION_THRESHOLD_KEY = "spark.sql.execution.arrow.localRelationThreshold"
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARTITION_TYPE_INFERENCE_KEY = "spark.sql.sources.partitionColumnTypeInference.enabled"
# Parsing this many compressed bytes takes about as long as opening a file in an object store.
_LOG_OPEN_COST_BYTES = 16 << 10
_PARQUET_OPEN_COST_BYTES = 128 << 10
PARSING_TASKS_PER_CORE = 4
_NAMES_PER_PAGE = 10_000
_LOCAL_RELATION_MAX_BYTES = 64 << 10
_SMALL_BATCH_BYTES = 2 << 20


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core, for reading a table with many partition directories."""
    return _temporary_default_conf(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


@contextmanager
def parsing_in_even_tasks(spark: SparkSession) -> Iterator[None]:
    """Balance gzip log scans by size, which drives their cost. Balancing by file count puts the largest in one task.

    Even then the first tasks get the most lines, so use several tasks per core to reduce skew.
    """
    num_partitions = PARSING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with _temporary_default_conf(
        spark, _OPEN_COST_KEY, _LOG_OPEN_COST_BYTES
    ), _temporary_default_conf(spark, _MIN_PARTITION_NUM_KEY, num_partitions):
        yield


@contextmanager
def scanning_many_folders(spark: SparkSession) -> Iterator[None]:
    """Tune scans of a table with a known schema and one small Parquet file per partition directory.

    By default Spark starts a task for every 32 files, however small, and runs type inference on every directory name.
    """
    with _temporary_default_conf(
        spark, _OPEN_COST_KEY, _PARQUET_OPEN_COST_BYTES
    ), _temporary_default_conf(spark, _PARTITION_TYPE_INFERENCE_KEY, False):
        yield


def use_parallel_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep partitioned writes parallel. Their cost is per file, but AQE coalesces by size and could use one task."""
    return _temporary_default_conf(spark, _MIN_PARTITION_SIZE_KEY, 1)


def use_small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batch size in bytes, since Python workers buffer several batches and do not release the memory."""
    return _temporary_default_conf(spark, _MAX_BATCH_BYTES_KEY, _SMALL_BATCH_BYTES)


@contextmanager
def _temporary_default_conf(
    spark: SparkSession, name: str, value: int
) -> Iterator[None]:
    """Set a Spark config for the duration of the block, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def _clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with a copy of the current config. A source uses the config of the session that opened it."""
    cloned_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def open_scan(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Create a scan whose partitioning is pinned to the current config. The union rebinds it to ``spark``."""
    scan_df = read(_clone_session(spark))
    return create_empty_df(spark, scan_df.schema.toNullable().toDDL()).union(scan_df)


def load_paths(
    spark: SparkSession, paths: list[str], file_format: str, **options: str
) -> DataFrame:
    """Load paths like ``spark.read.load``, but pass them to the JVM in one call instead of one call per path."""
    reader = spark.read.format(file_format).options(**options)
    if not paths:
        return reader.load(paths)
    java_paths = spark._jvm.java.util.regex.Pattern.compile("\0").split(
        "\0".join(paths)
    )
    return DataFrame(reader._jreader.load(java_paths), spark)


def open_file_stream(
    spark: SparkSession, read: Callable[[DataStreamReader], DataFrame]
) -> DataFrame:
    """Create a file stream that lists and scans with a few tasks per core for its whole lifetime.

    A global temp view rebinds the stream to ``spark``, so its query is managed by that session as usual.
    """
    with limit_listing_parallelism(spark), _temporary_default_conf(
        spark, _OPEN_COST_KEY, _LOG_OPEN_COST_BYTES
    ):
        cloned_session = _clone_session(spark)
        view_name = f"files_{uuid.uuid4().hex}"
    read(cloned_session.readStream).createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def create_file_names_df(
    spark: SparkSession, pages: Iterable[Iterable[str]]
) -> DataFrame:
    """Create a DataFrame with a ``file_name`` column from pages of file names.

    Only short lists are inlined as a local relation, which a single thread must filter and copy for every job.
    """
    arrow_table = pa.table({"file_name": pa.chunked_array(pages, pa.string())})
    with _temporary_default_conf(
        spark, _LOCAL_RELATION_THRESHOLD_KEY, _LOCAL_RELATION_MAX_BYTES
    ):
        return spark.createDataFrame(arrow_table)


def open_in_task(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file with PyArrow inside a task. Required for file names that Spark's readers do not support."""
    filesystem, folder = FileSystem.from_uri(folder_uri.replace("s3a://", "s3://", 1))
    return filesystem.open_input_file(f"{folder}/{name}")


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._hadoop.Path(self._path, self._hadoop.Path(None, None, f"./{name}"))

    @property
    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def is_mounted(self) -> bool:
        """Whether this is a local or mounted path, which both Arrow and Hadoop can open."""
        return self.uri.startswith("file:")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the entries matching a glob, including the empty and hidden files that Spark's readers skip."""
        return sorted(name for page in self._pages(pattern) for name in page)

    def name_table(self, pattern: str = "*") -> DataFrame:
        """Return ``names`` as a ``file_name`` DataFrame, holding only one page as Python strings at a time."""
        return create_file_names_df(self._spark, self._pages(pattern))

    def _pages(self, pattern: str) -> Iterator[list[str]]:
        """Fetch names from the JVM a page at a time. One call per entry takes minutes for a large folder."""
        if not self.exists():
            return
        paths = self._hadoop.FileUtil.stat2Paths(
            self._files.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        )
        pages = self._jvm.scala.Predef.genericWrapArray(paths).grouped(_NAMES_PER_PAGE)
        while pages.hasNext():
            yield [
                path.rpartition("/")[2]
                for path in pages.next().mkString("\0").split("\0")
            ]

    def sizes(self, names: Iterable[str]) -> Iterator[int]:
        """Yield the size in bytes of each named file in a mounted folder, or 0 if the file does not exist."""
        filesystem, root = FileSystem.from_uri(self.uri)
        for page in batched(names, _NAMES_PER_PAGE):
            yield from (
                info.size or 0
                for info in filesystem.get_file_info(
                    [f"{root}/{name}" for name in page]
                )
            )

    def size_and_time(self, name: str) -> tuple[int, int]:
        """Return an entry's size in bytes and its modification time in epoch milliseconds."""
        status = self._files.getFileStatus(self._entry(name))
        return status.getLen(), status.getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"_draft-{uuid.uuid4().hex}")
        final_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(final_path.toString())
