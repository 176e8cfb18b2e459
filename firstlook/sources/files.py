"""List the files in a flat directory and read their contents or lines.

Listing and reading use Spark's built-in sources. These skip empty files and names that start with
a dot or underscore, so a helper lists those separately. Any that are needed are copied to scratch
storage under safe names and read with the same sources. For more than a few million files, pack
them into a Parquet table ``(file_name, modified_at, content)`` and pass that instead.
"""

from __future__ import annotations

import fnmatch
import math
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from firstlook import filesystem
from firstlook.observing import write_with_metrics
from firstlook.partitioning import spread
from firstlook.scratch import BROADCAST_ROWS, materialize, get_session_dir
from firstlook.sources.jvm_functions import call_java, flat_map_java

MAX_FILES_PER_BATCH = 10_000
# Names that Spark treats as hidden or in-progress files, or that Hadoop cannot open with checksums.
_SPECIAL_NAME_PATTERN = r"\A[._]|\._COPYING_\z|:"
_FILE_ENTRY_SCHEMA = "uri string, file_name string, size_bytes bigint, modified_at bigint, is_file boolean"
_SOURCE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _to_utc(timestamp: Column) -> Column:
    return F.convert_timezone(None, F.lit("UTC"), timestamp)


def _resolve_uri(spark: SparkSession, path: str) -> str:
    return filesystem.resolve_path(spark, path)[1].toUri().toString()


def _matches_glob(name: Column, glob: str) -> Column:
    return name.rlike(rf"\A{fnmatch.translate(glob)}\z")


def _is_directly_in_path(spark: SparkSession, path: str) -> Column:
    """Check whether a scanned file is ``path`` itself or a direct child of it."""
    depth = filesystem.resolve_path(spark, path)[1].depth() + filesystem.is_directory(
        spark, path
    )
    return F.col("_metadata.file_path").rlike(
        rf"\A[^/]*(//[^/]*)?(/[^/]+){{{depth}}}\z"
    )


def _scan(
    spark: SparkSession, path: str, glob: str, file_format: str, *cols: Column
) -> DataFrame:
    """Scan files as ``(file_name, modified_at, *cols)``, excluding those with special names."""
    filesystem.require_path(spark, path)
    # Recursive lookup disables partition discovery for subdirectories named like "a=1".
    reader = spark.read.format(file_format).options(
        recursiveFileLookup=True, lineSep="\n"
    )
    scanned = reader.load(re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path))
    encoded_name = F.col("_metadata.file_name")
    decoded_name = F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
    name = F.when(encoded_name.contains("%"), decoded_name).otherwise(encoded_name)
    matched = scanned.filter(
        _is_directly_in_path(spark, path)
        & _matches_glob(name, glob)
        & ~name.rlike(_SPECIAL_NAME_PATTERN)
    )
    modified_at = _to_utc(F.col("_metadata.file_modification_time")).alias(
        "modified_at"
    )
    return matched.select(name.alias("file_name"), modified_at, *cols)


def _list_skipped_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files that ``_scan`` skips as ``(uri, file_name, size_bytes, modified_at)``."""
    path_df = spark.range(0, 1, numPartitions=1).select(
        F.lit(_resolve_uri(spark, path))
    )
    entries = flat_map_java(path_df, "FileAccess$Listing", _FILE_ENTRY_SCHEMA)
    is_skipped = F.col("file_name").rlike(_SPECIAL_NAME_PATTERN) | (
        F.col("size_bytes") == 0
    )
    skipped_files = entries.filter(F.col("is_file") & is_skipped).drop("is_file")
    return skipped_files.withColumn(
        "modified_at", _to_utc(F.timestamp_millis("modified_at"))
    )


def _scan_copies(files: DataFrame, file_format: str, *cols: Column) -> DataFrame:
    """Copy skipped files to safe names and scan them. The file list must fit in a broadcast."""
    spark = files.sparkSession
    staging_dir = f"{get_session_dir(spark)}/{uuid.uuid4().hex}"
    safe_name = F.sha2("file_name", 256)
    target_uri = F.concat(F.lit(f"{_resolve_uri(spark, staging_dir)}/"), safe_name)
    is_copied = call_java(spark, "FileAccess$Copy", "boolean", F.col("uri"), target_uri)
    name_lookup = files.repartition(spark.sparkContext.defaultParallelism).select(
        "file_name", "modified_at", F.when(is_copied, safe_name).alias("alias")
    )
    name_lookup = F.broadcast(materialize(name_lookup))
    copies = _scan(spark, staging_dir, "*", file_format, *cols).withColumnRenamed(
        "file_name", "alias"
    )
    return copies.drop("modified_at").join(name_lookup, "alias").drop("alias")


def _scan_all(
    spark: SparkSession, path: str, glob: str, file_format: str, *cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Scan all files matching ``glob``, including special names; return empty files separately."""
    scanned = _scan(spark, path, glob, file_format, *cols)
    has_content = F.col("size_bytes") > 0
    skipped_files = _list_skipped_files(spark, path).filter(
        _matches_glob(F.col("file_name"), glob)
    )
    skipped_files, metrics = write_with_metrics(
        skipped_files, materialize, {"unread": F.count_if(has_content)}
    )
    num_buckets = math.ceil(metrics["unread"] / BROADCAST_ROWS)
    for bucket in range(num_buckets):
        bucket_files = skipped_files.filter(
            has_content & (F.pmod(F.xxhash64("file_name"), num_buckets) == bucket)
        )
        scanned = scanned.unionByName(_scan_copies(bucket_files, file_format, *cols))
    return scanned, skipped_files.filter(~has_content)


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """List ``folder`` non-recursively as ``(file_name, size_bytes, modified_at, matched, stem)``.

    Every file is listed, including empty files and names that start with a dot or underscore.
    ``matched`` indicates a case-sensitive match against ``glob``. ``stem`` is the matched name
    without the pattern's literal suffix.
    """
    listing = _scan(
        spark, folder, "*", "binaryFile", F.col("length").alias("size_bytes")
    )
    name = F.col("file_name")
    suffix = re.split(r"[*?\]]", glob)[-1]
    return listing.unionByName(_list_skipped_files(spark, folder).drop("uri")).select(
        name,
        "size_bytes",
        "modified_at",
        _matches_glob(name, glob).alias("matched"),
        F.when(
            _matches_glob(name, glob), F.left(name, F.length(name) - len(suffix))
        ).alias("stem"),
    )


def scan_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read the ``list_files`` entries matching ``glob`` as ``(file_name, modified_at, content)``."""
    files, empty_files = _scan_all(spark, folder, glob, "binaryFile", F.col("content"))
    return files.union(empty_files.select("file_name", "modified_at", F.lit(b"")))


def read_files(spark: SparkSession, source: DataFrame | str, suffix: str) -> DataFrame:
    """Read the files whose names end in ``suffix`` from a directory or a table of files."""
    if isinstance(source, DataFrame):
        return spread(source.filter(F.col("file_name").endswith(suffix)), "file_name")
    return scan_files(spark, source, f"*{suffix}")


def read_lines(spark: SparkSession, source: DataFrame | str, suffix: str) -> DataFrame:
    """Read ``(file_name, part, at, line)`` from a ``read_files`` source or one file of any name.

    Lines end at LF. A large file in a directory is read in several splits, each by one task, and
    ``(part, at)`` increases with the position in the file.
    """
    if isinstance(source, DataFrame):
        text = F.regexp_replace(
            F.make_valid_utf8(F.col("content").cast("string")), "\\A\ufeff", ""
        )
        lines = F.posexplode(F.split(text, "\n")).alias("at", "line")
        files = source.filter(F.col("file_name").endswith(suffix))
        return files.select("file_name", F.lit(0).alias("part"), lines)
    glob = f"*{suffix}" if filesystem.is_directory(spark, source) else "*"
    cols = (
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"),
        F.make_valid_utf8("value").alias("line"),
    )
    return _scan_all(spark, source, glob, "text", *cols)[0].drop("modified_at")


def create_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batch size and accepts files of any age."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", MAX_FILES_PER_BATCH
    )
    # By default the source would skip files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d")


def stream_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Stream the non-empty files that arrive directly in ``folder``.

    Files must appear atomically: write each under a name that starts with a dot or an underscore,
    which the stream ignores, and then rename it.
    """
    filesystem.require_path(spark, folder)
    stream_df = create_stream_reader(spark, _SOURCE_SCHEMA).load(
        folder, format="binaryFile", pathGlobFilter=glob, recursiveFileLookup="true"
    )
    return stream_df.filter(_is_directly_in_path(spark, folder)).select(
        F.substring_index("path", "/", -1).alias("file_name"),
        _to_utc(F.col("modificationTime")).alias("modified_at"),
        "content",
    )
