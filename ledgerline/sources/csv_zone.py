"""CSV datasets of the raw zone: written with RFC 4180 quoting and read back by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',              # a quote inside a value is doubled, as in RFC 4180
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",   # keep microseconds
}
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
                "mode": "PERMISSIVE", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV dataset into the new folder ``path`` (one folder of part files).

    Datasets are replaced by writing a new version folder (see
    :class:`ledgerline.operators.upsert.VersionedTable`), never by deleting.
    """
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV dataset and bind its columns by header name, then cast to the declared types.

    Values are read as text first, so a file whose columns come in another
    order, or with an extra leading index column, still lands in the right
    fields.  ``multiLine`` keeps newlines inside quoted values.
    """
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    present = set(raw.columns)
    return raw.select(*[(F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in schema.fields])
