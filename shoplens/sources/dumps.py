"""Reading dump files: every line of plain and gzipped text files, with its place in the file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shoplens.session import run_dir
from shoplens.sources.files import data_files


def dump_lines(spark: SparkSession, *folders: str) -> DataFrame:
    """The lines of all files below the folders: file_name (the full path), line, and where it was read.

    Only a line feed ends a line, so a stray carriage return stays part of it.
    Plain files are read in blocks, side by side.  ``block`` is where a block
    starts in its file, and ``at`` rises from line to line within it; they give
    the line number once the lines are stored (see with_line_numbers).
    """
    return (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(list(folders))
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"),
                    F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")))


def with_line_numbers(stored: DataFrame) -> DataFrame:
    """line_no (from 1) in place of block and at.

    ``stored`` must be a written table: read again from the files, lines could
    get other values of ``at``.  Only one row for each block is summed up in order.
    These few rows are written, so using the result often doesn't count the lines again.
    """
    blocks = stored.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("file_name").orderBy("block")) - F.col("n")
    path = run_dir(stored.sparkSession, "line-blocks")
    blocks.select("file_name", "block", (before - F.col("first") + 1).alias("shift")).write.parquet(path)
    return (stored.join(stored.sparkSession.read.parquet(path), ["file_name", "block"])
            .withColumn("line_no", F.col("at") + F.col("shift")).drop("block", "at", "shift"))


def dump_files(spark: SparkSession, *folders: str) -> DataFrame:
    """file_name of every file below the folders, files without a line included; no content is read."""
    return spark.createDataFrame([(path,) for folder in folders for path in data_files(spark, folder)], "file_name string")
