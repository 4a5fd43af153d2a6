"""The stored table in a relational database, through Spark's JDBC source and sink.

Writes append in insert batches (`batchsize`), one connection per partition;
the table is created with the 46 declared columns when absent. Reads split
the key range of a numeric column into parallel range queries; Spark's
ranges cover the whole column, the first and last open-ended, so no row is
dropped or read twice. Times are read as wall-clock values.

These need a reachable database and its JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from impressa.schema import FACT_NAMES


def write_table_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                     properties: dict[str, str] | None = None) -> None:
    """Append `df`'s 46 columns to `table`, at most `batch_size` rows per insert."""
    (df.select(*FACT_NAMES).write.format("jdbc")
     .options(**(properties or {}))
     .option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size))
     .mode("append").save())


def read_table_jdbc(spark: SparkSession, url: str, table: str, column: str = "orderid",
                    lower: int | None = None, upper: int | None = None, partitions: int = 8,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read `table` in `partitions` parallel ranges of `column`.

    Without bounds, the column's minimum and maximum are asked of the database
    first (one small query).
    """
    opts = {"url": url, **(properties or {}), "preferTimestampNTZ": "true"}
    if lower is None or upper is None:
        bounds = (spark.read.format("jdbc").options(**opts)
                  .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
                  .load().first())
        lower, upper = int(bounds["lo"] or 0), int(bounds["hi"] or 0)
    return (spark.read.format("jdbc").options(**opts)
            .option("dbtable", table).option("partitionColumn", column)
            .option("lowerBound", str(lower)).option("upperBound", str(upper + 1))
            .option("numPartitions", str(partitions))
            .load().select(*FACT_NAMES))
