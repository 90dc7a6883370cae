"""Layer namespaces and Parquet tables: create, replace, query, drop.

Batch tables live at workspace paths, and any table can be read by name in
SQL. Every workspace has catalog namespaces of its own, one per layer, so the
same table name in two workspaces never mixes. Streamed tables are registered
as views of their current generation. Readers inside crowdlens go by path,
which works in any session without a persistent metastore.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from crowdlens.streaming.tables import Generations
from crowdlens.workspace import LAYERS, Workspace


class SchemaMismatchError(ValueError):
    """A batch does not have the declared column names and types."""


def create_layers(ws: Workspace, layers: tuple[str, ...] = LAYERS) -> list[str]:
    """Create the workspace's layer namespaces if missing; return their names."""
    for layer in layers:
        ws.spark.sql(f"CREATE DATABASE IF NOT EXISTS {ws.namespace(layer)} LOCATION '{ws.layer_path(layer)}'")
    return [ws.namespace(layer) for layer in layers]


def register_table(ws: Workspace, layer: str, table: str) -> str:
    """Make the workspace table known by name, streamed or not; return the name.

    Where a stream and a batch job both wrote a table of that name, it means
    the streamed one.
    """
    create_layers(ws, (layer,))
    forget_name(ws, layer, table)
    name, stream = f"{ws.namespace(layer)}.{table}", Generations(ws, layer, table)
    if stream.has_rows():
        ws.spark.sql(f"CREATE VIEW {name} AS SELECT * FROM parquet.`{stream.sink}`")
    else:
        ws.spark.sql(f"CREATE TABLE {name} USING parquet "
                     f"OPTIONS (path '{ws.table_path(layer, table)}', recursiveFileLookup 'true')")
    return name


def forget_name(ws: Workspace, layer: str, table: str) -> None:
    """Take a table's name out of the catalog, whatever it was registered as."""
    name = f"{ws.namespace(layer)}.{table}"
    if ws.spark.catalog.tableExists(name):
        kind = "VIEW" if ws.spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        ws.spark.sql(f"DROP {kind} {name}")


def query_tables(ws: Workspace, sql: str) -> DataFrame:
    """Run a caller's SQL over layer tables written as ``layer.table``."""
    def named(match: re.Match) -> str:
        layer, table = match.groups()
        known = table_exists(ws, layer, table) or Generations(ws, layer, table).has_rows()
        return register_table(ws, layer, table) if known else match[0]

    return ws.spark.sql(re.sub(rf"\b({'|'.join(LAYERS)})\.(\w+)\b", named, sql))


def drop_tables(ws: Workspace, names: Iterable[str]) -> list[str]:
    """Empty several ``layer.table`` tables and forget them in the catalog;
    missing ones are no error. Of a streamed table the stream position goes
    too. A table created again under the name has no old rows."""
    for name in names:
        layer, table = name.split(".", 1)
        if table_exists(ws, layer, table):
            empty = ws.spark.createDataFrame([], read_table(ws, layer, table).schema)
            empty.write.mode("overwrite").parquet(ws.table_path(layer, table))
        if ws.exists(ws.stream_path(layer, table)):
            Generations(ws, layer, table).clear()
        forget_name(ws, layer, table)
    return list(names)


def read_table(ws: Workspace, layer: str, table: str) -> DataFrame:
    return ws.spark.read.option("recursiveFileLookup", "true").parquet(ws.table_path(layer, table))


def table_exists(ws: Workspace, layer: str, table: str) -> bool:
    return ws.exists(ws.table_path(layer, table))


def create_table(ws: Workspace, layer: str, table: str, schema: StructType) -> bool:
    """Create an empty typed table if missing; True when it was created."""
    if table_exists(ws, layer, table):
        return False
    ws.spark.createDataFrame([], schema).write.mode("errorifexists").parquet(ws.table_path(layer, table))
    return True


def check_schema(df: DataFrame, schema: StructType) -> None:
    """Reject a batch unless its column names and types equal ``schema``.

    Types are compared without nullability; nothing is cast, so a double is
    never silently truncated into an integer column.
    """
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if got != want:
        raise SchemaMismatchError(f"batch schema {got} differs from declared {want}")


def overwrite_table(df: DataFrame, ws: Workspace, layer: str, table: str) -> DataFrame:
    """Replace a table's contents whole and return the table as written."""
    df.write.mode("overwrite").parquet(ws.table_path(layer, table))
    return read_table(ws, layer, table)
