"""Read text files as rows of `file_name`, 1-based `line_no`, and `line` without its LF or CRLF.

File names start with the folder that was read, as in `dump/data_01.sql`. Percent-encoded names on
disk are decoded. A leading byte order mark is stripped.
"""

import os
import re
import uuid
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    split,
    substr,
    try_url_decode,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from horma.runtime import create_scratch_folder, settle, settle_as_table
from horma.sources.filesystem import Folder
from horma.sources.schema import Tables

BYTE_ORDER_MARK = "\ufeff"


def split_lines(files_df: DataFrame) -> DataFrame:
    """Explode a DataFrame of `file_name` and `content` into one row per line."""
    has_bom = col("content").startswith(BYTE_ORDER_MARK)
    text = when(has_bom, substr("content", lit(2))).otherwise(col("content"))
    return files_df.select("file_name", posexplode(split(text, "\n"))).select(
        "file_name",
        (col("pos") + 1).alias("line_no"),
        strip_carriage_return(col("col")).alias("line"),
    )


def read_lines(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Recursively read the lines of all files in a folder. Spark splits large files across tasks.

    A line's number is its position within its task's block plus the line count of earlier blocks.
    """
    records_df = read_records(spark.read, Folder(spark, folder).path, "\n")
    lines_df = settle(records_df.withColumn("place", monotonically_increasing_id()))
    window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        lines_df.groupBy("path", "block")
        .agg(F.min("place").alias("first"), count("*").alias("lines"))
        .select(
            "path",
            "block",
            file_name("path", Folder(spark, folder)).alias("file_name"),
            (zeroifnull(F.sum("lines").over(window)) + 1 - col("first")).alias("shift"),
        )
    )
    return lines_df.join(settle_as_table(offsets_df), ["path", "block"]).select(
        "file_name",
        (col("place") + col("shift")).cast("int").alias("line_no"),
        strip_carriage_return(col("value")).alias("line"),
    )


def read_records(
    reader: DataFrameReader | DataStreamReader, path: str, separator: str
) -> DataFrame:
    """Read delimited records as `value`, with the file `path` and the `block` start offset."""
    return reader.text(path, lineSep=separator, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path", "_metadata.file_block_start AS block", "value"
    )


def folder_fingerprint(spark: SparkSession, folder: str | os.PathLike) -> str:
    """Return a short hash of the path, size and modification time of all files under a folder."""
    files_df = spark.read.load(
        Folder(spark, folder).path, "binaryFile", recursiveFileLookup=True
    )
    checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(zeroifnull(checksum))).first()[0].lower()


def get_landing_files(tables: Tables, folder: str) -> DataFrame:
    """Filter `landing_files` to one top-level folder."""
    return tables["landing_files"].where(col("file_name").startswith(f"{folder}/"))


def read_landing_lines(tables: Tables, folder: str) -> DataFrame:
    """Read the lines of all files in one top-level folder of `landing_files`."""
    return _ensure_parallelism(
        split_lines(get_landing_files(tables, folder)), "file_name", "line_no"
    )


def unpack_landing_files(tables: Tables, folder: str) -> str:
    """Unpack one folder of `landing_files` into scratch space and return its path."""
    files_df = get_landing_files(tables, folder)
    root = create_scratch_folder(files_df.sparkSession, "landing")
    unpack(files_df, root)
    return (Folder(files_df.sparkSession, root) / folder).make().path


def unpack(files_df: DataFrame, root: str | os.PathLike) -> None:
    """Write each row of `file_name` and `content` as a file under `root`, on the executors.

    Names are percent-encoded to prevent path traversal and to avoid being treated as hidden or
    compressed files. Existing files are skipped.
    """
    uri = re.sub(r"^s3a:", "s3:", Folder(files_df.sparkSession, root).uri)

    def escape_segment(segment: str) -> str:
        unsafe_pattern = r"^[._]|\.(?!(sql|csv|txt)$)"
        return re.sub(
            unsafe_pattern, lambda m: f"%{ord(m[0]):02X}", quote(segment, safe="")
        )

    def write_batches(batches):
        fs, base_path = pyarrow.fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(*batch.columns):
                *parents, basename = map(escape_segment, name.as_py().split("/"))
                parent = "/".join([base_path, *parents])
                if fs.get_file_info(f"{parent}/{basename}").is_file:
                    continue
                temp_path = f"{parent}/.{uuid.uuid4().hex}.draft"
                fs.create_dir(parent)
                with fs.open_output_stream(temp_path) as out:
                    out.write(content.as_buffer())
                fs.move(temp_path, f"{parent}/{basename}")
            yield batch.select(["file_name"])

    written_df = files_df.select("file_name", "content").mapInArrow(
        write_batches, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def file_name(uri_col: str, folder: Folder) -> Column:
    """Convert a file URI to a decoded path relative to the parent of `folder`."""
    prefix_pattern = (
        rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{max(folder.depth - 1, 0)}}}/"
    )
    on_disk_name = _percent_decode(regexp_replace(uri_col, prefix_pattern, ""))
    return coalesce(_percent_decode(on_disk_name), on_disk_name)


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _ensure_parallelism(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition if there are too few partitions. Compressed text is small but slow to parse."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *key_cols)
        if df.rdd.getNumPartitions() < 2 * cores
        else df
    )


def _percent_decode(name: Column) -> Column:
    """Percent-decode `name`, preserving plus signs. Return null for a malformed escape."""
    return try_url_decode(replace(name, lit("+"), lit("%2B")))
