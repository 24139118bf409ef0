"""Ingest a feed into its landing table, assigning the stable line IDs that downstream jobs rely on."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskfeeds.sources import landing
from riskfeeds.sources.commits import CommitPartitionedTable
from riskfeeds.streaming.runner import Schedule, for_each_batch

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_INDEX_BITS = 33


def start_landing(
    spark: SparkSession, folder: str, table: str, schedule: Schedule
) -> StreamingQuery:
    """Stream lines from a directory into a landing table, assigning consecutive IDs starting at 0."""
    output_table = CommitPartitionedTable(spark, table)

    def get_next_line_id(batch_id: int) -> int:
        for previous_batch_id in reversed(range(batch_id)):
            max_id = (
                landing.read_table(spark, output_table.path_of(previous_batch_id))
                .agg(F.max("line_id"))
                .first()[0]
            )
            if max_id is not None:
                return max_id + 1
        return 0

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        output_table.commit(
            batch_id,
            lambda path: landing.write_table(
                _assign_line_ids(batch_df, get_next_line_id(batch_id)), path
            ),
        )

    return for_each_batch(
        landing.stream_folder(spark, folder, schedule.max_files), write_batch, schedule
    )


def _assign_line_ids(lines: DataFrame, first_id: int) -> DataFrame:
    """Assign consecutive IDs using cumulative partition offsets, without shuffling the lines."""
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    indexed_df = lines.withColumns({"task": F.spark_partition_id(), "place": row_index})
    partition_offset = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    # Small enough to broadcast: one row per partition.
    offsets_df = F.broadcast(
        indexed_df.groupBy("task")
        .count()
        .select("task", partition_offset.alias("before"))
    )
    return indexed_df.join(offsets_df, "task").withColumn(
        "line_id", first_id + F.col("before") + F.col("place")
    )
