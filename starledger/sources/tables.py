"""Stored tables addressed by layer and name under one warehouse root.

Every write goes to a run folder of its own, `<root>/<layer>/<name>/stored_run=<id>`, as Parquet. A
table is what its latest version file names: run folders, or single partitions of them. That file is
put in place last and in one step, so a write that stops anywhere leaves the table as it was, and a
DataFrame that reads a table may be written back to it. One writer at a time may change a table.

Appends may widen the schema (new columns read back as NULL for older rows); overwrites replace rows
and schema, of the whole table or of chosen partitions. Partitioned writes are rebalanced on the
partition columns first, so adaptive execution sizes the output into fewer, larger files per
partition and splits a hot partition across tasks. Columns that a row's own values determine can be
added after that, so that they are not moved. A table that was never written reads as empty with
its declared schema. Files are compressed with Zstandard, which halves hexadecimal keys.

Nothing is deleted. `superseded` lists the run folders that no longer belong to a table, for whoever
clears storage once their readers have ended.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

STAGING = "staging"
TRANSFORMED = "transformed"
CURATED = "curated"
CONTROL = "control"

RUN = "stored_run"
VERSIONS = "_versions"


@dataclass(frozen=True)
class Version:
    """What a table consists of: folders below its own, and a note that its writers keep with it."""

    number: int = 0
    folders: tuple[str, ...] = ()
    note: str | None = None


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list[str]:
        """Names in a folder, none if there is no such folder."""
        p, fs = self._fs_path(path)
        return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []

    def version(self, layer: str, name: str) -> Version:
        """The table's present version; number 0 when it was never written."""
        folder = f"{self.path(layer, name)}/{VERSIONS}"
        numbers = [int(n) for n in self._names(folder) if n.isdigit()]
        if not numbers:
            return Version()
        p, fs = self._fs_path(f"{folder}/{max(numbers)}")
        stream = fs.open(p)
        try:
            held = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(max(numbers), tuple(held["folders"]), held["note"])

    def _switch(self, layer: str, name: str, old: Version, folders: Sequence[str], note: str | None) -> None:
        """Make `folders` the table, in the one step of giving the version file its name."""
        base = f"{self.path(layer, name)}/{VERSIONS}"
        draft, fs = self._fs_path(f"{base}/draft-{uuid.uuid4().hex}")
        final, _ = self._fs_path(f"{base}/{old.number + 1}")
        out = fs.create(draft)
        out.write(json.dumps({"folders": list(folders), "note": old.note if note is None else note}).encode())
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"table {layer}/{name} was changed by another writer")

    def exists(self, layer: str, name: str) -> bool:
        return self.version(layer, name).number > 0

    def superseded(self, layer: str, name: str) -> list[str]:
        """Run folders that hold nothing of the table's present version: earlier contents, and what
        stopped writes left behind."""
        used = {f.split("/")[0] for f in self.version(layer, name).folders}
        base = self.path(layer, name)
        return [f"{base}/{n}" for n in self._names(base) if n.startswith(f"{RUN}=") and n not in used]

    def read(self, layer: str, name: str, schema: StructType | None = None, merge_schema: bool = False) -> DataFrame:
        """Current contents of a table. With a declared schema, columns come back in that order
        and types (partition values included), and a missing table reads as empty."""
        version, base = self.version(layer, name), self.path(layer, name)
        if not version.folders:
            if schema is None:
                raise FileNotFoundError(f"table {layer}/{name} holds nothing and has no declared schema")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.option("basePath", base).option("mergeSchema", str(merge_schema).lower())
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(*[f"{base}/{f}" for f in version.folders])
        return df.select(*schema.fieldNames()) if schema is not None else df.drop(RUN)

    def _write(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str], observe, complete=None) -> str:
        """Write the rows into a new run folder and return its name."""
        if partition_by:
            # Without adaptive execution, as in micro-batches of streams, the hint does nothing, and
            # every task would write a file for each partition.
            adaptive = df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            df = df.hint("rebalance", *partition_by) if adaptive else df.repartition(*partition_by)
        if complete is not None:
            df = complete(df)
        if observe is not None:
            observation, metrics = observe
            df = df.observe(observation, *metrics)
        run = f"{RUN}=r{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(f"{self.path(layer, name)}/{run}")
        return run

    def append(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (), observe=None, note: str | None = None) -> None:
        """Append rows; a batch with extra columns widens the stored schema. `observe` = (Observation,
        metric columns) measures the written rows during the write, also when there are none. `note`
        replaces the table's note in the same step."""
        run, old = self._write(df, layer, name, partition_by, observe), self.version(layer, name)
        self._switch(layer, name, old, [*old.folders, run], note)

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        replace: Sequence | None = None,
        observe=None,
        note: str | None = None,
        complete: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Replace the table's rows and schema. With `replace`, values of the first partition column, only
        those partitions are replaced, and `df` must hold no others; one without rows in `df` is gone
        afterwards. `observe` and `note` as for `append`. `complete` turns the rows of `df`, once they are
        dealt out to the tasks that write them, into those of the table, one by one."""
        run, old = self._write(df, layer, name, partition_by, observe, complete), self.version(layer, name)
        kept = [] if replace is None else self._other_partitions(layer, name, old, partition_by[0], replace)
        self._switch(layer, name, old, [*kept, run], note)

    def _other_partitions(self, layer: str, name: str, version: Version, column: str, values: Sequence) -> list[str]:
        """The version's partitions whose `column` has none of the values."""
        folder_name = self.spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
        gone, kept = {folder_name(column, None if v is None else str(v)) for v in values}, []
        for folder in version.folders:
            run, _, part = folder.partition("/")
            parts = [part] if part else [n for n in self._names(f"{self.path(layer, name)}/{run}") if "=" in n]
            kept += [f"{run}/{p}" for p in parts if p not in gone]
        return kept


def materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage of `df` by writing it to the session's shared checkpoint folder, so a lost executor
    does not force recomputation from the sources. Requires `spark.checkpoint.dir` (see `starledger.session`)."""
    from starledger.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
