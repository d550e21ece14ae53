"""Read the text files in a landing directory, one row per line.

Lines are read as plain text so that records that do not match their schema can be preserved
verbatim. Large files are split across tasks as usual, but each task reads at most one block. The
header is therefore the first row of the task that reads a file's first block, so headers can be
distinguished from records in a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmill.functions.csv_text import is_blank
from shopmill.session import with_settings
from shopmill.sources import files
from shopmill.tables import SOURCE_FILE

# A large delivery may arrive as part files in a directory named ``delivery=<name>``.
DELIVERY = "delivery"

# Columns for the line's text, its file or part file path, and whether it is that file's first line.
LINE = "_line"
PATH = "_path"
IS_FIRST = "_is_first"

# ``monotonically_increasing_id`` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 2**33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the lines of all files under ``path``."""
    return _with_file_metadata(
        _create_read_session(spark).read.text(path, recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, path: str, batch_bytes: int | None = None
) -> DataFrame:
    """Streaming version of :func:`read_lines` that processes each file once."""
    reader = _create_read_session(spark).readStream.options(
        **files.stream_options(spark, batch_bytes)
    )
    return _with_file_metadata(reader.text(path, recursiveFileLookup=True))


def non_blank(lines_df: DataFrame) -> DataFrame:
    return lines_df.where(~is_blank(F.col(LINE))).select(PATH, LINE)


def mark_first_lines(lines_df: DataFrame) -> DataFrame:
    """Add ``_is_first``. The input must come directly from a batch or micro-batch file scan."""
    is_first_in_task = F.monotonically_increasing_id() % _ROWS_PER_TASK == 0
    return lines_df.withColumn(IS_FIRST, is_first_in_task & F.col("in_first_block"))


def first_lines(lines_df: DataFrame) -> DataFrame:
    return mark_first_lines(lines_df).where(IS_FIRST).select(PATH, LINE)


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop blank lines and each file's first line. Repeated headers are kept as records."""
    return non_blank(mark_first_lines(lines_df).where(~F.col(IS_FIRST)))


def with_source_file(df: DataFrame) -> DataFrame:
    """Add ``_source_file``: the row's file name, or the delivery name for a part file."""
    # Names are percent-encoded in the URI; delivery names are encoded again in the directory name.
    delivery_name = _unescape(F.substring_index("_below", "/", 1))
    file_name = F.substring_index(PATH, "/", -1)
    source_name = F.when(F.col("_below") == F.col(PATH), file_name).otherwise(
        delivery_name
    )
    return (
        df.withColumn("_below", F.substring_index(PATH, f"/{DELIVERY}=", -1))
        .withColumn(SOURCE_FILE, source_name)
        .withColumn(SOURCE_FILE, _unescape(F.col(SOURCE_FILE)))
        .drop("_below")
    )


def _create_read_session(spark: SparkSession) -> SparkSession:
    """Create a session whose file scans read at most one block per task.

    Setting the file open cost to a full block stops Spark from packing a second block into a
    partition. A scan is split using the config of the session that created it, wherever it is used.
    """
    settings = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    return with_settings(spark, settings)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        f"_metadata.file_path AS {PATH}",
        "_metadata.file_block_start = 0 AS in_first_block",
        f"value AS {LINE}",
    )


def _unescape(text: Column) -> Column:
    """Decode percent-encoded text. Unlike form decoding, this preserves plus signs."""
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)
