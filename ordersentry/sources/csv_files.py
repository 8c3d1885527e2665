"""Read and write standard CSV: a header row, comma delimiters and quotes escaped by doubling."""

from pyspark.sql import DataFrame, SparkSession

from ordersentry.functions.sql import with_columns, quoted
from ordersentry.sources.storage import exists

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a CSV file or directory with headers as string columns; empty strings become null.

    Multiline CSV files are not splittable, so large exports should consist of many part files.
    With ``line_breaks=False`` Spark can also split individual files. A part file with a mismatched
    header raises an error instead of silently misaligning columns.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"The export {path} is absent")
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=line_breaks, enforceSchema=False
    )
    if line_breaks:
        # Set lineSep explicitly; auto-detection would also rewrite CRLF inside quoted values.
        header = spark.read.text(path, lineSep="\n").first()
        uses_crlf = header is not None and header.value.endswith("\r")
        reader = reader.option("lineSep", "\r\n" if uses_crlf else "\n")
    df = reader.csv(path)
    return with_columns(
        df, {name: f"nullif({quoted(name)}, '')" for name in df.columns}
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, preserving strings and overwriting existing output."""
    df.write.options(**CSV_OPTIONS).mode("overwrite").csv(path)
