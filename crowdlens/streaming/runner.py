"""Running triggered streams: append to a streamed table, or hand each
micro-batch to a function that writes it."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crowdlens.streaming.tables import BatchTable, StreamTable


@dataclass
class RunResult:
    batches: int
    input_rows: int


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Change session settings for the length of a block."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _finish(q: StreamingQuery, stop_after: Callable[[StreamingQuery], bool] | None) -> RunResult:
    """Wait until everything new is processed; errors of the query are raised."""
    if stop_after is None:
        q.awaitTermination()
    else:
        while q.isActive and not stop_after(q):
            q.awaitTermination(0.2)
        q.stop()
        if q.exception():
            raise q.exception()
    progress = [p for p in q.recentProgress if p and p.get("numInputRows", 0)]
    return RunResult(len(progress), sum(int(p["numInputRows"]) for p in progress))


def run_append(stream: DataFrame, table: StreamTable,
               stop_after: Callable[[StreamingQuery], bool] | None = None) -> RunResult:
    """Append everything new in ``stream`` to ``table``, then stop.

    ``stop_after`` (optional) is polled while the query runs; when it returns
    True the query is stopped early, as an operator or a failure would.
    """
    table.prepare_run()
    return _finish(stream.writeStream.format("parquet").outputMode("append")
                   .option("checkpointLocation", table.checkpoint).trigger(availableNow=True)
                   .start(table.sink), stop_after)


def run_foreach_batch(stream: DataFrame, table: BatchTable, handler: Callable[[DataFrame, int], None],
                      output_mode: str = "append",
                      stop_after: Callable[[StreamingQuery], bool] | None = None,
                      settings: dict[str, str] | None = None) -> RunResult:
    """Run ``handler(batch_df, batch_id)`` for everything new, then stop.

    The handler writes to ``table``, whose checkpoint is used, and must be
    idempotent per batch id: a batch re-run after a failure gets the same id
    and must leave the same result. ``settings`` hold for this query only.
    """
    table.prepare_run()
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", table.checkpoint).trigger(availableNow=True))
    with session_settings(table.ws.spark, settings or {}):
        query = writer.start()  # takes the session's settings as they are now
    return _finish(query, stop_after)
