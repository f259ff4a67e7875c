"""Reading the count changelog back from a SQL database over JDBC.

Large tables are read in parallel slices of ``batch_id``; a predicate on the
batch number is pushed into each slice's query. Credentials come from the
caller and are never logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def newest_batch_query(table: str) -> str:
    """The rows of the greatest ``batch_id`` as a subquery, so the database picks them and sends no others."""
    return f"(SELECT * FROM {table} WHERE batch_id = (SELECT max(batch_id) FROM {table})) newest"


def batch_bounds_query(table: str) -> str:
    """The least and greatest ``batch_id`` as a subquery of one row."""
    return f"(SELECT min(batch_id) AS low, max(batch_id) AS high FROM {table}) bounds"


def read_newest_batch_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """The changelog rows of the newest micro-batch, as a dashboard refresh needs them."""
    return spark.read.jdbc(url, newest_batch_query(table), properties=properties)


def read_changelog_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    lower_batch: int | None = None,
    upper_batch: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """The whole changelog in ``num_partitions`` slices; bounds that are not given are asked of the database."""
    if lower_batch is None or upper_batch is None:
        low, high = spark.read.jdbc(url, batch_bounds_query(table), properties=properties).first()
        lower_batch = low if lower_batch is None else lower_batch
        upper_batch = high if upper_batch is None else upper_batch
    if lower_batch is not None and upper_batch is not None and upper_batch > lower_batch:
        return spark.read.jdbc(
            url,
            table,
            column="batch_id",
            lowerBound=lower_batch,
            upperBound=upper_batch + 1,
            numPartitions=num_partitions,
            properties=properties,
        )
    return spark.read.jdbc(url, table, properties=properties)
