"""Landing jobs: lookups replaced whole, readings appended under a strict schema.

Readings arrive as files in a delivery folder, which is read as a stream with
its own checkpoint: each file is landed once, however many are added between
runs. Every landed batch has a folder of its own inside the table. A batch that
is run again after a failure finds its folder finished, or replaces it.
"""

from __future__ import annotations

import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crowdlens.sources import bronze
from crowdlens.sources.tables import (SchemaMismatchError, check_schema, create_layers, create_table,
                                      overwrite_table, read_table)
from crowdlens.workspace import Workspace

FILES_A_BATCH, FILES_CHECKED_AT_ONCE = 1000, 16


def land_dimensions_from(ws: Workspace, stadiums: DataFrame, matches: DataFrame,
                         rivalries: DataFrame) -> DataFrame:
    """Replace the three bronze lookups whole, keys cast to declared types.

    Returns one row per landed table with its row and column counts.
    """
    create_layers(ws)
    spark = ws.spark
    rows = []
    for name, df in ((bronze.STADIUMS, stadiums), (bronze.MATCHES, matches),
                     (bronze.RIVALRIES, rivalries)):
        landed = overwrite_table(bronze.conform(df, bronze.SCHEMAS[name]), ws, "bronze", name)
        rows.append((name, landed.count(), len(landed.columns)))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int")


def land_dimension_tables(spark: SparkSession, bronze_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Land the stadium, match and rivalry lookups delivered in ``bronze_dir``."""
    ws = workspace or Workspace.for_source(spark, bronze_dir)

    def delivered(name: str) -> DataFrame:
        return spark.read.parquet(bronze.table_path(bronze_dir, name))

    return land_dimensions_from(ws, delivered(bronze.STADIUMS), delivered(bronze.MATCHES),
                                delivered(bronze.RIVALRIES))


def unfit_files(spark: SparkSession, paths: list[str], schema: StructType) -> list[str]:
    """Those of ``paths`` whose own columns differ from ``schema``, with what they hold.

    Every file is asked by a small Spark job, several at a time.
    """
    def problem(path: str) -> str | None:
        try:
            check_schema(spark.read.parquet(path), schema)
        except SchemaMismatchError as error:
            return f"{path}: {error}"
        return None

    with ThreadPoolExecutor(FILES_CHECKED_AT_ONCE) as pool:
        return [text for text in pool.map(problem, paths) if text]


def land_files(ws: Workspace, name: str, folder: str) -> int:
    """Append the rows of all files new in ``folder`` (or of that one file) to an append-only bronze
    table; returns how many.

    Every file is checked by itself. If one doesn't have the declared column
    names and types, no row of it lands and nothing is cast; the other files
    land, and then an error names what was rejected. A corrected file has to be
    delivered under a new name.
    """
    spark, schema = ws.spark, bronze.SCHEMAS[name]
    rejected: list[str] = []
    landed_rows: list[int] = []
    create_table(ws, "bronze", name, schema)
    position = ws.read_text(f"{ws.checkpoint_path(f'landing.{name}')}/_POSITION") or "1"
    source = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]

    def append(batch: DataFrame, batch_id: int) -> None:
        path = f"{ws.table_path('bronze', name)}/from-{source}-{batch_id}"
        # A batch holds up to FILES_A_BATCH files, so their names fit the driver.
        files = [unquote(r.file_path) for r in batch.select("file_path").distinct().collect()]
        unfit = unfit_files(spark, files, schema)
        rejected.extend(unfit)
        sound = [f for f in files if not any(text.startswith(f"{f}: ") for text in unfit)]
        if sound and not ws.exists(f"{path}/_SUCCESS"):
            spark.read.schema(schema).parquet(*sound).write.mode("overwrite").parquet(path)
            landed_rows.append(spark.read.schema(schema).parquet(path).count())

    # Files of any age count: a delivery may hold years of readings.
    reader = (spark.readStream.schema(schema).option("maxFileAge", "36500d")
              .option("maxFilesPerTrigger", str(FILES_A_BATCH)))
    parent, _, file = folder.rstrip("/").rpartition("/")
    delivered = (reader.parquet(folder) if ws.is_folder(folder)
                 else reader.option("pathGlobFilter", file).parquet(parent))
    query = (delivered.select("_metadata.file_path").writeStream.foreachBatch(append).trigger(availableNow=True)
             .option("checkpointLocation", ws.checkpoint_path(f"landing.{name}/{position}/{source}")).start())
    query.awaitTermination()
    if rejected:
        raise SchemaMismatchError("rejected " + "; ".join(rejected))
    return sum(landed_rows)


def forget_landed(ws: Workspace, name: str) -> None:
    """Have the next run land every delivered file of a table again."""
    ws.touch(f"{ws.checkpoint_path(f'landing.{name}')}/_POSITION", uuid.uuid4().hex)


def append_bronze(ws: Workspace, name: str, batch: DataFrame) -> int:
    """Append one batch to an append-only bronze table; returns its rows. The
    batch must already have the declared column names and types."""
    schema = bronze.SCHEMAS[name]
    check_schema(batch, schema)
    create_table(ws, "bronze", name, schema)
    path = f"{ws.table_path('bronze', name)}/batch-{uuid.uuid4().hex}"
    batch.write.parquet(path)
    return ws.spark.read.schema(schema).parquet(path).count()


def append_readings(ws: Workspace, batch: DataFrame) -> int:
    """Append one batch of crowd readings (see ``append_bronze``)."""
    return append_bronze(ws, bronze.READINGS, batch)


def land_crowd_readings(spark: SparkSession, bronze_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Append the readings delivered in ``bronze_dir`` since the last run to
    the bronze stream table and return the landed table."""
    ws = workspace or Workspace.for_source(spark, bronze_dir)
    create_layers(ws)
    land_files(ws, bronze.READINGS, bronze.table_path(bronze_dir, bronze.READINGS))
    return read_table(ws, "bronze", bronze.READINGS)


def landed(ws: Workspace, name: str) -> DataFrame:
    """A landed bronze table, read under its declared schema."""
    return (ws.spark.read.schema(bronze.SCHEMAS[name]).option("recursiveFileLookup", "true")
            .parquet(ws.table_path("bronze", name)))


def landed_stream(ws: Workspace, name: str, max_files: int | None = None) -> DataFrame:
    """The appends to a landed bronze table, as a stream."""
    reader = (ws.spark.readStream.schema(bronze.SCHEMAS[name]).option("recursiveFileLookup", "true")
              .option("maxFileAge", "36500d"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(ws.table_path("bronze", name))


# Check SQL: what landing the three lookups reports.
LAND_DIMENSION_TABLES_SQL = """
SELECT 'bronze_stadiums' AS table_name, COUNT(*) AS row_count, CAST(4 AS INTEGER) AS column_count
FROM bronze_stadiums
UNION ALL SELECT 'bronze_matches', COUNT(*), CAST(6 AS INTEGER) FROM bronze_matches
UNION ALL SELECT 'bronze_rivalries', COUNT(*), CAST(3 AS INTEGER) FROM bronze_rivalries
"""
