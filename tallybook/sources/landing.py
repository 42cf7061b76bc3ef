"""Read the flat landing folder where collectors write gzip JSON logs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, timestamp_millis, url_decode
from pyspark.sql.streaming import DataStreamReader

from tallybook.functions.file_names import LOG_SUFFIX
from tallybook.sources.folders import (
    PARSING_TASKS_PER_CORE,
    Folder,
    load_paths,
    limit_listing_parallelism,
    open_file_stream,
    open_scan,
    parsing_in_even_tasks,
    create_file_names_df,
)
from tallybook.sources.gzip_json import extract_lines, extract_values

# Gzip is not splittable, so rows from files above this compressed size are rebalanced across tasks for parsing.
LARGE_FILE_BYTES = 32 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def name_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return create_file_names_df(spark, [names])


def collect_names(files_df: DataFrame) -> list[str]:
    """Collect the distinct ``file_name`` values into a sorted list for the file readers."""
    return sorted({row.file_name for row in files_df.select("file_name").collect()})


def _spark_can_read(name: str) -> bool:
    return not name.startswith(("_", ".")) and ":" not in name


def _decoded_file_name() -> Column:
    """Decode a scanned row's source file name, which Spark reports percent-encoded."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
        "file_name"
    )


def _with_null_content(files_df: DataFrame) -> DataFrame:
    return files_df.select("file_name", lit(None).cast("binary").alias("content"))


class LandingFolder:
    """Lists the landing folder and reads selected files. File contents never pass through the driver.

    The few files with names that Spark's readers do not support are streamed by Python tasks, so none are missed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        if not self._folder.exists():
            raise FileNotFoundError(path)

    def logs(self, pattern: str = "*") -> DataFrame:
        """Return the ``file_name`` of each completed log whose stem matches a glob, including empty logs."""
        return self._folder.name_table(pattern + LOG_SUFFIX)

    def hidden_log_names(self) -> list[str]:
        """List the hidden logs, which ``arrivals`` skips."""
        return self._folder.names("{_*,.*,}" + LOG_SUFFIX)

    def listing(self) -> DataFrame:
        """Return ``(file_name, size_bytes, landed_at)`` for every entry, without reading file contents."""
        listed_df = self.spark.read.load(self.path, "binaryFile").select(
            _decoded_file_name(), "length", "modificationTime"
        )
        skipped_df = self._folder.name_table().join(listed_df, "file_name", "left_anti")
        skipped_stats = [
            (name, *self._folder.size_and_time(name))
            for name in collect_names(skipped_df)
        ]
        stats_df = self.spark.createDataFrame(
            skipped_stats, "file_name string, size_bytes bigint, landed_at bigint"
        )
        return stats_df.withColumn("landed_at", timestamp_millis("landed_at")).union(
            listed_df
        )

    def arrivals(self, max_files: int) -> DataFrame:
        """Stream the ``file_name`` of each new log, at most ``max_files`` per micro-batch."""

        def read_file_names(reader: DataStreamReader) -> DataFrame:
            # Moved files keep their modification time, and by default Spark ignores files older than a week.
            reader = reader.options(
                pathGlobFilter=f"*{LOG_SUFFIX}",
                maxFilesPerTrigger=max_files,
                maxFileAge="36500d",
            )
            return reader.load(self.path, "binaryFile", _BINARY_FILE_SCHEMA).select(
                _decoded_file_name()
            )

        return open_file_stream(self.spark, read_file_names).filter(
            ~col("file_name").rlike("^[_.]")
        )

    def read_lines(self, names: Sequence[str]) -> DataFrame:
        """Return ``(file_name, payload)`` for each line of the named gzip files. A corrupt file fails the job."""
        small_df, large_df = self._scan(
            names, "text", col("value").alias("payload"), lineSep="\n"
        )
        if not all(map(_spark_can_read, names)):
            large_df = large_df.union(
                extract_lines(self._refused(names), self._folder.uri)
            )
        return small_df.union(large_df.hint("rebalance"))

    def read_values(self, names: Sequence[str]) -> DataFrame:
        """Read the JSON values of the named gzip files, regardless of line breaks. See ``extract_values``."""
        if self._folder.is_mounted:
            small_df, large_df = self._deal(names)
        else:
            small_df, large_df = self._scan(names, "binaryFile", col("content"))
            large_df = _with_null_content(large_df).union(self._refused(names))
        num_partitions = max(
            1, min(len(names), self.spark.sparkContext.defaultParallelism)
        )
        repartitioned_df = large_df.repartition(num_partitions, "file_name")
        uri = self._folder.uri
        return extract_values(small_df, uri).union(
            extract_values(repartitioned_df, uri).hint("rebalance")
        )

    def _deal(self, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split files into small and large, with null content so tasks open them directly and bypass Spark's file index."""
        sizes = list(zip(names, self._folder.sizes(names)))
        small_files = [name for name, size in sizes if size <= LARGE_FILE_BYTES]
        large_files = [name for name, size in sizes if size > LARGE_FILE_BYTES]
        partitions_by_size = (
            sum(size for _, size in sizes if size <= LARGE_FILE_BYTES)
            // LARGE_FILE_BYTES
        )
        num_partitions = min(
            len(small_files),
            max(
                partitions_by_size,
                PARSING_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism,
            ),
        )
        small_df = name_table(self.spark, small_files).repartition(
            max(1, num_partitions), "file_name"
        )
        return _with_null_content(small_df), _with_null_content(
            name_table(self.spark, large_files)
        )

    def _scan(
        self, names: Sequence[str], file_format: str, content: Column, **options: str
    ) -> tuple[DataFrame, DataFrame]:
        """Scan ``file_name`` and ``content`` separately for small and large files. Each scan opens only its own files."""
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", f"{self.path}/{name}")
            for name in names
            if _spark_can_read(name)
        ]
        columns = _decoded_file_name(), content, "_metadata.file_size"
        with limit_listing_parallelism(self.spark), parsing_in_even_tasks(self.spark):
            scan_df = open_scan(
                self.spark,
                lambda session: load_paths(
                    session, paths, file_format, **options
                ).select(*columns),
            )
        is_large = col("file_size") > LARGE_FILE_BYTES
        return scan_df.filter(~is_large).drop("file_size"), scan_df.filter(
            is_large
        ).drop("file_size")

    def _refused(self, names: Sequence[str]) -> DataFrame:
        return _with_null_content(
            name_table(
                self.spark, [name for name in names if not _spark_can_read(name)]
            )
        )
