"""Message sinks: where published requests go."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_messages(messages: DataFrame, path: str) -> None:
    """Write one JSON message per line into a folder that stands in for the topic.

    Rerunning replaces the folder, so a retried publish does not duplicate
    messages.
    """
    messages.select("value").write.mode("overwrite").text(path)


def write_messages_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish one unkeyed message per row to a Kafka topic (needs the Kafka connector)."""
    (
        messages.selectExpr("CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def upsert_to_cassandra(responses: DataFrame, keyspace: str, table: str) -> None:
    """Write responses to a Cassandra table whose primary key is the request id.

    Cassandra writes are upserts by primary key, so a replayed micro-batch
    overwrites its own rows. Needs the Cassandra connector on the classpath.
    """
    (
        responses.write.format("org.apache.spark.sql.cassandra")
        .option("keyspace", keyspace)
        .option("table", table)
        .mode("append")
        .save()
    )


def append_to_mongodb(responses: DataFrame, uri: str, database: str, collection: str) -> None:
    """Insert responses as documents; a repeated request id becomes another document.

    Needs the MongoDB connector on the classpath.
    """
    (
        responses.write.format("mongodb")
        .option("connection.uri", uri)
        .option("database", database)
        .option("collection", collection)
        .mode("append")
        .save()
    )
