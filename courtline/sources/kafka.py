"""The three message topics read from Kafka.  Needs Spark's Kafka connector on the class path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtline.sources.messages import Topic
from courtline.sources.schemas import MESSAGES


def topic_options(topic: Topic, servers: str, max_messages: int | None = None, **client: str) -> dict[str, str]:
    """Reader options for one topic, from its earliest message on.

    ``max_messages`` bounds a micro-batch.  ``client`` holds settings of the Kafka client,
    with ``_`` for each dot: ``security_protocol="SSL"``.  Messages that expired before
    they were read stop the job instead of going missing unnoticed.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic.name,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if max_messages is not None:
        options["maxOffsetsPerTrigger"] = str(max_messages)
    return options | {f"kafka.{name.replace('_', '.')}": value for name, value in client.items()}


def topic_stream(spark: SparkSession, topic: Topic, servers: str, max_messages: int | None = None, **client: str) -> DataFrame:
    """A topic's messages as a stream with the columns that the ingest jobs read."""
    messages = spark.readStream.format("kafka").options(**topic_options(topic, servers, max_messages, **client)).load()
    return messages.select(*T.StructType.fromDDL(MESSAGES).names)
