"""Streaming ingestion of listens into a date-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earshot.columns import LISTENED_AT
from earshot.functions.dates import utc_date
from earshot.operators.counts import has_ids, id_status
from earshot.sources import files
from earshot.sources.logs import check_size
from earshot.sources.scratch import output_folder
from earshot.streaming.runner import TriggerConfig, await_all, read_log_stream, start


def stream_ingest_listens(
    spark: SparkSession,
    folder: str,
    size: str = "all",
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append listens to ``listens/`` by UTC date, routing rows missing an ID to ``quarantine/``.

    Both tables are file sinks, whose commit logs guarantee exactly-once writes.
    """
    output = output_folder(spark, output, "stream_ingest_listens")
    listens_df = read_log_stream(spark, folder, check_size(size), pace)
    invalid_df = listens_df.filter(~has_ids()).withColumn("status", id_status())
    valid_df = listens_df.filter(has_ids()).withColumn(
        "listen_date", utc_date(LISTENED_AT)
    )
    # Rebalance to write one file per date per batch, while splitting skewed dates across tasks.
    partitioned_writer = valid_df.hint(
        "rebalance", "listen_date"
    ).writeStream.partitionBy("listen_date")

    sinks = {"listens": partitioned_writer, "quarantine": invalid_df.writeStream}
    queries = [
        start(
            spark,
            writer.format("parquet").option("path", files.join(output, name)),
            files.join(output, "checkpoints", name),
            pace,
        )
        for name, writer in sinks.items()
    ]
    await_all(*queries)
    return spark.read.schema(valid_df.schema).parquet(files.join(output, "listens"))
