"""Reading input tables and storing pipeline datasets.

A ``Warehouse`` is a root location plus a format.  Every write replaces the
dataset (rows and schema) at ``<root>/<name>``; optionally it is also published
to the session catalog as an external table of the same name, so SQL reports
can address it by name; names that begin with an underscore are for the
library's own use and are not published.  Reads go through ``spark.read`` so Parquet scans get
column pruning and predicate pushdown.
"""

from __future__ import annotations

import hashlib
from typing import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: Formats whose datasets are just the files in their folder.
PLAIN_FORMATS = {"parquet", "orc"}


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet input table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored datasets: the cluster's checkpoint folder, else the warehouse.

    ``spark.checkpoint.dir`` names a location every executor can reach; when a
    session has none, the session's SQL warehouse folder is used.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")


def job_root(spark: SparkSession, job: str, tables_dir: str) -> str:
    """A stable folder for one job over one input folder, under the shared root.

    Reruns of the same job on the same input replace the same datasets rather
    than accumulating new copies.
    """
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/rowgate/{job}-{digest}"


class Warehouse:
    """Named datasets under one root, each replaced as a whole on write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] | None = None,
        mode: str = "overwrite",
        dynamic: bool = False,
        placing: bool = False,
    ) -> None:
        """Store ``df`` as ``name``, replacing rows and schema.

        With ``dynamic`` and ``partition_by``, only the partitions present in
        ``df`` are replaced (dynamic partition overwrite), others are kept.
        What a stopped rewrite of ``name`` has left is out of date then, unless
        this write is ``placing`` it.
        """
        if mode == "overwrite" and not (placing or dynamic or name.startswith("_")) and self._rewrite_state(name) in ("stored", "emptied"):
            self._note_rewrite(name, "outdated")
        writer = df.write.format(self.fmt).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        if self.database and not name.startswith("_"):
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.database}`")
            writer.option("path", self.path(name)).saveAsTable(f"`{self.database}`.`{name}`")
        else:
            writer.save(self.path(name))

    def rewrite(self, name: str, change: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the dataset ``name`` by what ``change`` makes of its rows.

        The new rows are stored beside the old ones before they take their
        place.  After a stop in between, the next call or ``finish_rewrite``
        completes the exchange, so no row is lost.
        """
        self.finish_rewrite(name)
        self.write(change(self.read(name)), f"_next/{name}")
        self._note_rewrite(name, "stored")
        self.finish_rewrite(name)

    def finish_rewrite(self, name: str) -> None:
        """Let the rows that a rewrite has stored take their place, if it stopped before that.

        Files of rows are moved there, so they are written once.  Tables of a
        catalog, and formats that keep a list of their files, get a copy instead.
        """
        state = self._rewrite_state(name)
        if state == "stored":
            following = self.read(f"_next/{name}")
            none = self.spark.createDataFrame([], following.schema)
            if self.fmt in PLAIN_FORMATS and not self.database:
                self.write(none, name, placing=True)
                self._note_rewrite(name, state := "emptied")
            else:
                self.write(following, name, placing=True)
                self._note_rewrite(name, "placed")
                self.write(none, f"_next/{name}")
        if state == "emptied":
            self._move_files(f"_next/{name}", name)
            self._note_rewrite(name, "placed")

    def _move_files(self, source: str, target: str) -> None:
        """Move the files of rows that are left in ``source`` to ``target``."""
        context = self.spark.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path
        store = path(self.path(source)).getFileSystem(context._jsc.hadoopConfiguration())
        for found in store.listStatus(path(self.path(source))):
            file = found.getPath().getName()
            if not file.startswith(("_", ".")) and not store.rename(found.getPath(), path(self.path(target), file)):
                raise OSError(f"cannot move {found.getPath()} to {self.path(target)}")

    def _rewrite_state(self, name: str) -> str | None:
        return self.read(f"_rewrites/{name}").first()["state"] if self.exists(f"_rewrites/{name}") else None

    def _note_rewrite(self, name: str, state: str) -> None:
        self.write(self.spark.createDataFrame([(state,)], "state string"), f"_rewrites/{name}")

    def read(self, name: str, schema: str | StructType | None = None) -> DataFrame:
        """Read the stored dataset ``name``; with ``schema``, an empty dataset reads as no rows."""
        reader = self.spark.read.format(self.fmt)
        if schema:
            reader = reader.schema(schema)
        return reader.load(self.path(name))

    def exists(self, name: str) -> bool:
        """Whether a complete dataset is stored under ``name``."""
        try:
            self.spark.read.format(self.fmt).load(self.path(name)).schema
        except AnalysisException:
            return False
        return True

    def view(self, name: str) -> str:
        """Register the stored dataset as a temporary view named ``name`` and return the name."""
        self.read(name).createOrReplaceTempView(name)
        return name
