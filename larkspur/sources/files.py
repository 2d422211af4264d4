"""CSV and JSON files: the invoice CSV reader and the append-only sinks for link records.

CSV written by :func:`append_csv` keeps NULL distinct from empty text (NULL is written as
``\\N``, the text ``\\N`` with one more backslash, empty text as ``""``), keeps outer spaces, and quotes fields holding the separator,
quotes or line breaks; :func:`read_csv_sink` reads such files back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL_TOKEN = r"\N"


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             sep: str = ",") -> DataFrame:
    """Comma CSV with a header line; malformed rows are dropped.

    With no ``schema`` the types are inferred (an extra pass over the files); give a schema
    for large inputs.  ``""`` inside a quoted field stands for one quote.
    """
    reader = (spark.read.option("header", "true").option("sep", sep)
              .option("escape", '"').option("mode", "DROPMALFORMED"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def _replace_in_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = {f.name for f in df.schema if isinstance(f.dataType, StringType)}
    return df.select(*[F.regexp_replace(df[c], pattern, replacement).alias(c) if c in texts
                       else df[c] for c in df.columns])


def escape_null_token(df: DataFrame) -> DataFrame:
    """Add a backslash to texts that would be read back as NULL (``\\N``) or as such an escape."""
    return _replace_in_texts(df, r"\A(\\+N)\z", r"\\$1")


def unescape_null_token(df: DataFrame) -> DataFrame:
    """Undo :func:`escape_null_token`."""
    return _replace_in_texts(df, r"\A\\(\\+N)\z", "$1")


def _csv_writer(df: DataFrame, sep: str):
    return (escape_null_token(df).write.mode("append").option("header", "true").option("sep", sep)
            .option("escape", '"').option("nullValue", NULL_TOKEN).option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false"))


def append_csv(df: DataFrame, path: str, sep: str = ";",
               partition_by: list[str] | None = None) -> bool:
    """Append ``df`` as CSV with a header; writes nothing for an empty input.

    Returns whether anything was written.  Write errors propagate to the caller."""
    if df.isEmpty():
        return False
    writer = _csv_writer(df, sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return True


def append_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Append ``df`` as JSON lines; writes nothing for an empty input."""
    if df.isEmpty():
        return False
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)
    return True


def append_records(df: DataFrame, path: str, fmt: str = "csv",
                   partition_by: list[str] | None = None) -> bool:
    """Append link records in ``csv`` (``;``-separated) or ``json`` format."""
    if fmt == "csv":
        return append_csv(df, path, partition_by=partition_by)
    if fmt == "json":
        return append_json(df, path, partition_by=partition_by)
    raise ValueError(f"unsupported record format: {fmt!r}")


def append_single_csv(df: DataFrame, path: str) -> bool:
    """Append one comma CSV file, for one micro-batch of a stream whose trigger limits
    (``maxFilesPerTrigger``, ``maxOffsetsPerTrigger``) bound the batch size.

    The rows are shuffled into one partition at the end only, so the work upstream keeps its
    parallelism, but one task writes them all: for output that grows with a table, use
    :func:`append_csv`, which writes one file per partition."""
    if df.isEmpty():
        return False
    _csv_writer(df.repartition(1), ",").csv(path)
    return True


def read_csv_sink(spark: SparkSession, path: str, schema: StructType | str,
                  sep: str = ";") -> DataFrame:
    """Read files written by :func:`append_csv` back with NULLs and empty text intact."""
    return unescape_null_token(
        spark.read.schema(schema).option("header", "true").option("sep", sep)
        .option("escape", '"').option("nullValue", NULL_TOKEN).option("emptyValue", "")
        .option("multiLine", "true").option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None,
                    corrupt_column: str = "_corrupt_record") -> DataFrame:
    """JSON-lines files; with no schema it is inferred (an extra pass).  Lines that do not
    parse are kept, with their text in ``corrupt_column``, instead of failing the read."""
    reader = (spark.read.option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", corrupt_column))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
