"""Lossless CSV import and export for exchanging tables with warehouses and clients.

Client names can contain commas, quotes, newlines and surrounding whitespace, and an empty name is
distinct from null. Spark's default options preserve none of these. Here null is written as an
empty field and an empty string as a pair of quotes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# The reader maps empty fields to this sentinel, then the sentinel to null. It must differ from
# every real value; with the default, quoted empty strings would also be read as null.
NULL_SENTINEL = "\0no value\0"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files to a new directory.

    Multiline CSV files are not splittable, so the rows are first rebalanced to produce files of
    even, moderate size.
    """
    rows.hint("rebalance").write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files, failing on a malformed row or a header that does not match the schema."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, nullValue=NULL_SENTINEL, multiLine=True
    )
    return reader.options(enforceSchema=False, mode="FAILFAST").csv(path)
