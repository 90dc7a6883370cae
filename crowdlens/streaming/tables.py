"""Streamed tables: a Parquet sink and its checkpoint, in generations.

Sink and checkpoint belong together. A full refresh starts a new generation
of both and switches readers to it; the old generation is left untouched.
Tables that are fed from a refreshed one are flagged, and their next run
starts a new generation as well, so a refresh reaches everything downstream.

``StreamTable`` uses Spark's file sink, which commits each micro-batch in its
own log. ``BatchTable`` is written by ``foreachBatch``: a re-run batch replaces
its own folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from crowdlens.workspace import Workspace

# Which streamed tables are fed from which.
FEEDS = {
    "silver.silver_match_context": ("gold.gold_risk_stream", "gold.live_match_predictions"),
    "gold.gold_risk_stream": ("gold.risk_level_counts_live", "gold.first_high_alert_live", "gold.latest_risk_live",
                              "gold.kickoff_window_risk_live"),
}

# Tables that one stream writes, under one checkpoint.
WRITTEN_TOGETHER = (("silver.clean_readings_live", "silver.quarantined_readings_live"),)


class CheckpointMismatchError(RuntimeError):
    """A new stream position was about to be started over a non-empty sink."""


class Generations:
    """Where the current sink and checkpoint of a streamed table are."""

    def __init__(self, ws: Workspace, layer: str, name: str):
        self.ws, self.layer, self.name = ws, layer, name
        self.base = ws.stream_path(layer, name)

    @property
    def generation(self) -> int:
        text = self.ws.read_text(f"{self.base}/_GENERATION")
        return int(text.strip()) if text else 1

    @property
    def sink(self) -> str:
        return f"{self.base}/gen={self.generation}"

    @property
    def checkpoint(self) -> str:
        return self.ws.checkpoint_path(f"{self.layer}.{self.name}/gen={self.generation}")

    def has_position(self) -> bool:
        """True once the checkpoint has planned a batch, committed or not."""
        return bool(self.ws.list_names(f"{self.checkpoint}/offsets"))

    def has_rows(self) -> bool:
        return any(not n.startswith((".", "_")) for n in self.ws.list_names(self.sink))

    def prepare_run(self) -> None:
        """Start anew if an upstream table was refreshed; refuse to start a
        fresh checkpoint over a sink that holds rows."""
        if self.needs_refresh():
            self.reset()
        if not self.has_position() and self.has_rows():
            raise CheckpointMismatchError(
                f"{self.layer}.{self.name}: sink {self.sink} holds rows but checkpoint "
                f"{self.checkpoint} is new; call reset() to start both anew")

    def _written_together(self) -> list[Generations]:
        own = f"{self.layer}.{self.name}"
        names = next((group for group in WRITTEN_TOGETHER if own in group), (own,))
        return [Generations(self.ws, *name.split(".")) for name in names]

    def reset(self) -> int:
        """Start a new, empty generation of sink and checkpoint, also of tables
        that the same stream writes, and flag what is fed from them."""
        for table in self._written_together():
            self.ws.touch(f"{table.base}/_GENERATION", str(table.generation + 1))
            self.ws.touch(f"{table.base}/_REFRESH", "clear")
            for name in FEEDS.get(f"{table.layer}.{table.name}", ()):
                Generations(self.ws, *name.split(".")).flag_for_refresh()
        return self.generation

    def clear(self) -> None:
        """Start anew and empty what earlier generations hold."""
        self.reset()
        nothing = self.ws.spark.createDataFrame([], "emptied boolean")
        for table in self._written_together():
            for name in self.ws.list_names(table.base):
                if name.startswith("gen=") and f"{table.base}/{name}" != table.sink:
                    nothing.write.mode("overwrite").parquet(f"{table.base}/{name}")

    def flag_for_refresh(self) -> None:
        """Mark this table stale, if it has been started: its source was rebuilt."""
        if self.has_position():
            self.ws.touch(f"{self.base}/_REFRESH", "pending")

    def needs_refresh(self) -> bool:
        return self.ws.read_text(f"{self.base}/_REFRESH") == "pending"


class StreamTable(Generations):
    def read(self, schema: StructType) -> DataFrame:
        self.ws.mkdirs(self.sink)
        return self.ws.spark.read.schema(schema).parquet(self.sink)

    def read_stream(self, schema: StructType, max_files: int | None = None) -> DataFrame:
        reader = self.ws.spark.readStream.schema(schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", str(max_files))
        self.ws.mkdirs(self.sink)
        return reader.parquet(self.sink)


class BatchTable(Generations):
    """Rows under ``batch_id=<b>``, optionally in further partitions."""

    def write(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{self.sink}/batch_id={batch_id}")

    def batches(self, schema: StructType) -> DataFrame:
        """All rows with their ``batch_id``; ``schema`` includes partition columns."""
        self.ws.mkdirs(self.sink)
        full = StructType([*schema.fields, StructField("batch_id", IntegerType())])
        return self.ws.spark.read.schema(full).parquet(self.sink)

    def read(self, schema: StructType) -> DataFrame:
        return self.batches(schema).select(*schema.names)

    def read_latest(self, schema: StructType, key: str) -> DataFrame:
        """Per key, the row that the newest batch wrote."""
        rest = [c for c in schema.names if c != key]
        newest = self.batches(schema).groupBy(key).agg(F.max_by(F.struct(*rest), "batch_id").alias("r"))
        return newest.select(*[F.col(key) if c == key else F.col(f"r.{c}").alias(c) for c in schema.names])
