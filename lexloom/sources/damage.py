"""Distinguish permanent Parquet file corruption from transient read failures."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

# Packages that decode file contents, as opposed to those that perform I/O.
_DECODER_PACKAGES = (
    "org.apache.parquet.",
    "shaded.parquet.",
    "org.xerial.snappy.",
    "com.github.luben.zstd.",
    "org.apache.spark.sql.execution.datasources.parquet.",
    "org.apache.spark.sql.execution.vectorized.",
)
_JDK_PACKAGES = ("java.", "jdk.", "sun.")


class CorruptTableError(Exception):
    """Raised when the stored data doesn't match what was written."""


# Errors that reading a table can raise. Use `is_corruption_error` to decide whether a retry could help.
READ_ERRORS = (CorruptTableError, Py4JJavaError)


def is_corruption_error(error: CorruptTableError | Py4JJavaError) -> bool:
    """Return whether a job failed because of a missing file, a checksum mismatch or undecodable data."""
    if isinstance(error, CorruptTableError):
        return True
    cause = error.java_exception
    while next_cause := cause.getCause():
        cause = next_cause
    error_class = cause.getClass().getName()
    frame_classes = (frame.getClassName() for frame in cause.getStackTrace())
    origin_class = next(
        (name for name in frame_classes if not name.startswith(_JDK_PACKAGES)), ""
    )
    return error_class == "org.apache.hadoop.fs.ChecksumException" or (
        origin_class.startswith(_DECODER_PACKAGES) and "Error" not in error_class
    )


def is_damaged(table: DataFrame) -> bool:
    """Scan every value of `table` and return whether it is corrupt. Other failures are re-raised."""
    try:
        table.write.format("noop").mode("overwrite").save()
    except Py4JJavaError as error:
        if is_corruption_error(error):
            return True
        raise
    return False
