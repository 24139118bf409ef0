"""Replay historical data through a streaming job to backfill its output or test a change."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.operators.records import union_all
from riskfeeds.session import map_concurrently, overridden, get_shuffle_partitions
from riskfeeds.sources import landing
from riskfeeds.streaming.runner import Query, await_all

_LINES_PER_STATE_PARTITION = 25_000
_MIN_STATE_PARTITIONS = 4


def replay(
    spark: SparkSession,
    history_by_path: Mapping[str, DataFrame],
    start_job: Callable[[], Query | Sequence[Query]],
    land: Callable[[DataFrame, str], None] = landing.write_table,
    num_intervals: int = 2,
    then_quiet_for: timedelta | None = None,
    fit_partitions: bool = True,
) -> None:
    """Write historical lines to their landing paths in chronological intervals, running the job after each one.

    ``start_job`` must use an ``availableNow`` trigger. It is called once per interval, so the job stops and
    resumes from its checkpoint between intervals. If ``then_quiet_for`` is set, a heartbeat timestamped that long
    after the last line advances the watermark to flush pending state.

    Every state partition writes files in every micro-batch, so ``fit_partitions`` reduces the shuffle partition
    count for small inputs. Disable it for jobs that also join a static table.
    """
    timestamps_df = union_all(
        lines.select("landed_at") for lines in history_by_path.values()
    )
    min_time, max_time, row_count = timestamps_df.agg(
        F.min("landed_at"), F.max("landed_at"), F.count("*")
    ).first()
    min_time, max_time = min_time or datetime(1970, 1, 1), max_time or datetime(
        1970, 1, 1
    )
    duration = max_time + timedelta(seconds=1) - min_time
    boundaries = [
        min_time + duration * index / num_intervals
        for index in range(num_intervals + 1)
    ]

    def write_interval(
        path: str, since: datetime, until: datetime, should_flush: bool
    ) -> None:
        land(landing.filter_by_landing_time(history_by_path[path], since, until), path)
        if should_flush:
            landing.write_heartbeat(spark, path, max_time + then_quiet_for)

    num_partitions = get_shuffle_partitions(spark)
    if fit_partitions:
        num_partitions = min(
            num_partitions,
            max(_MIN_STATE_PARTITIONS, row_count // _LINES_PER_STATE_PARTITION),
        )
    for since, until in pairwise(boundaries):
        should_flush = then_quiet_for is not None and until == boundaries[-1]
        map_concurrently(
            spark,
            partial(
                write_interval, since=since, until=until, should_flush=should_flush
            ),
            history_by_path,
        )
        conf_overrides = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            # No-data micro-batches only apply the watermark, which the next interval's run does anyway.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(should_flush).lower(),
        }
        with overridden(spark, conf_overrides):
            queries = start_job()
        await_all(queries if isinstance(queries, Sequence) else [queries])
