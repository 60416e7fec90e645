"""Streaming sources of ad-click messages.

Both sources yield the columns of the ``ad_click_log`` table
(topic_partition, log_offset, received_at, value): a Kafka topic in
production, or Parquet files of the log replayed as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clicklens.schemas import AD_CLICK_LOG

AD_TOPIC = "ad_real_time_log"


def log_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay Parquet files of the log (a folder, or one file) as a stream, one or more files per batch."""
    reader = spark.readStream.schema(AD_CLICK_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(jpath):
        # The file source watches folders: watch the file's folder for that one name.
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = AD_TOPIC,
                 starting_offsets: str = "earliest", options: dict[str, str] | None = None) -> DataFrame:
    """The ad-click topic as a stream of log rows; needs the Spark Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(F.col("partition").cast("int").alias("topic_partition"),
                      F.col("offset").cast("long").alias("log_offset"),
                      F.col("timestamp").cast("timestamp_ntz").alias("received_at"),
                      F.col("value").cast("string").alias("value"))
