"""Read and write CSV files that round-trip without data loss.

Fields are quoted according to RFC 4180. Null is written as an empty field and an empty string as a
pair of quotes, matching how databases load CSV.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, url_encode, when
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so limit the number of rows per file.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, folder: str, split_by: str, label: str) -> None:
    """Write all columns to a new folder, partitioned by `split_by` into ``<label>=<value>`` subfolders."""
    value = col(split_by)
    # URL encoding escapes parentheses, so real values cannot collide with the two sentinel partitions.
    partition_value = (
        when(value.isNull(), "(none)")
        .when(value == "", "(empty)")
        .otherwise(url_encode(value))
    )
    writer = df.withColumn(label, partition_value).write.partitionBy(label)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    # By default Spark also reads quoted empty strings as null; a unique nullValue sentinel prevents this.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", recursiveFileLookup=True
    ).csv(folder)
