"""Message-topic records: ``topic, partition, offset, timestamp, key, value``
with binary key and value, as a message broker delivers them.

``broker_stream`` subscribes to a live topic through Spark's Kafka source
(the connector package must be on the classpath).  ``record_stream`` reads
the same record layout from a folder of Parquet files, one micro-batch per
file or per ``max_files`` files, for replays and archives.  Both feed the
same decoding and jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from logflow.functions import decode_utf8

RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)


def broker_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str,
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to comma-separated ``topics``; rows have the record layout."""
    settings = broker_options(bootstrap_servers, topics, starting_offsets, **options)
    return spark.readStream.format("kafka").options(**settings).load().select(*RECORD_SCHEMA.fieldNames())


def broker_options(bootstrap_servers: str, topics: str, starting_offsets: str = "latest", **options: str) -> dict[str, str]:
    """What the subscription tells the source; ``options`` add to it or
    override it."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topics,
        "startingOffsets": starting_offsets,
    } | options


def record_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the record files under ``path`` (a folder or a pattern), oldest
    first, ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes become U+FFFD; null stays
    null); position and timestamp unchanged."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )
