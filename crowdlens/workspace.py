"""Where a crowdlens deployment keeps its tables, checkpoints and models.

A workspace is one folder on shared storage (HDFS, an object store, or a
local folder in tests)::

    <root>/warehouse/<layer>/<table>/...   Parquet tables of each layer
    <root>/streams/<layer>/<table>/...     tables that streams write
    <root>/checkpoints/<query>/...         Structured Streaming checkpoints
    <root>/models/<name>/v<version>/...    saved pipeline models
    <root>/runs/<experiment>/...           training run log

Paths go through Hadoop's FileSystem API, so the same code works on any
storage the cluster can reach.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

from crowdlens.session import storage_root

LAYERS = ("bronze", "silver", "gold")


class Workspace:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, name: str = "crowdlens") -> "Workspace":
        """The session's shared workspace, under ``spark.checkpoint.dir``."""
        return cls(spark, f"{storage_root(spark)}/{name}")

    @classmethod
    def for_source(cls, spark: SparkSession, bronze_dir: str) -> "Workspace":
        """The session workspace of one bronze source folder.

        Models and tables derived from different sources never mix.
        """
        tag = hashlib.sha1(bronze_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
        return cls(spark, f"{storage_root(spark)}/crowdlens/source-{tag}")

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "run") -> "Workspace":
        """A new, empty workspace under the session's shared folder."""
        return cls(spark, f"{storage_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}")

    # -- paths ---------------------------------------------------------------
    def layer_path(self, layer: str) -> str:
        return f"{self.root}/warehouse/{layer}"

    def table_path(self, layer: str, table: str) -> str:
        return f"{self.layer_path(layer)}/{table}"

    def stream_path(self, layer: str, table: str) -> str:
        """Home of a table that a stream writes, apart from batch tables."""
        return f"{self.root}/streams/{layer}/{table}"

    def namespace(self, layer: str) -> str:
        """Catalog namespace of a layer; every workspace has its own."""
        return f"{layer}_{hashlib.sha1(self.root.encode('utf-8')).hexdigest()[:10]}"

    def checkpoint_path(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    def models_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def runs_path(self, experiment: str) -> str:
        return f"{self.root}/runs/{experiment}"

    # -- file system ---------------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def is_folder(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def list_names(self, path: str) -> list[str]:
        """Names of the entries directly under ``path`` (empty if missing)."""
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._fs_path(path)
        fs.mkdirs(p)

    def touch(self, path: str, text: str = "") -> None:
        """Write a small marker file (replacing it)."""
        fs, p = self._fs_path(path)
        out = fs.create(p, True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def rename(self, source: str, target: str) -> bool:
        """Move a folder that this run has made; False if ``target`` exists."""
        fs, p = self._fs_path(source)
        _, to = self._fs_path(target)
        return not fs.exists(to) and bool(fs.rename(p, to))

    def read_text(self, path: str) -> str | None:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return None
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(p)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(str(line))
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()
