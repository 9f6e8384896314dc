"""A folder of Parquet tables that a streaming job changes batch by batch.

``foreachBatch`` may deliver a micro-batch again after a failure, and a job
that maintains several tables must still apply it once.  ``commit`` writes the
new rows of every table and then one manifest that names the batch and all
files that count.  Until that manifest exists, none of the new rows is visible,
so the tables change together or not at all.

A table is a list of *runs*, each written by one commit.  A commit either
replaces the table or adds a run of increments, so the cost of a batch follows
the batch and not the size of the table.  ``merge_runs`` keeps the list short:
sixteen runs of a kind become one of the next larger kind, so a row is
rewritten a few times in all.

Everything goes through Spark and the Hadoop file system, so the root can be
any shared path visible to every executor.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "run"  # the column that tells which commit a row came with; later runs sort higher
FAN_IN = 16


class TableStore:
    """Tables under ``root`` that belong to the job ``query``.

    One job has one writer at a time.  The manifest holds a few entries for
    each table, however many batches there have been.  Runs and manifests that
    this object wrote are removed at the second commit after they were
    superseded, and a DataFrame from ``read`` can be used until then; those of
    earlier sessions stay in the folder unused.
    """

    def __init__(self, spark: SparkSession, root: str, query: str = "default"):
        self.spark = spark
        self.folder = f"{root.rstrip('/')}/{query}"
        self._current: dict | None = None
        self._made: set[str] = set()
        self._stale: list[str] = []

    def _path(self, path: str):
        """A Hadoop path and its file system."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder, folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _manifest(self) -> dict:
        if self._current is None:
            folder, fs = self._path(f"{self.folder}/manifests")
            names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
            names = sorted(name for name in names if name.endswith(".json"))
            self._current = {"number": 0, "tables": {}}
            if names:
                path, fs = self._path(f"{self.folder}/manifests/{names[-1]}")
                stream = fs.open(path)
                try:
                    self._current = json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
                finally:
                    stream.close()
        return self._current

    def refresh(self) -> None:
        """Forget the cached manifest (to see commits of another process)."""
        self._current = None

    def last_batch(self) -> int | None:
        """The largest batch id applied to any table."""
        return max((t["batch"] for t in self._manifest()["tables"].values()), default=None)

    def is_committed(self, batch_id: int, table: str | None = None) -> bool:
        """Whether the batch, or a later one, was applied to ``table`` or to any table."""
        tables = self._manifest()["tables"]
        return any(t["batch"] >= batch_id for name, t in tables.items() if table in (None, name))

    def read(self, name: str, with_run: bool = False) -> DataFrame | None:
        """All rows of table ``name``, increments as they were added (None before its first commit).

        ``with_run`` adds the column ``run``.
        """
        table = self._manifest()["tables"].get(name)
        return None if table is None else self._read(name, table, [run for run, _ in table["runs"]], with_run)

    def _read(self, name: str, table: dict, runs: list[str], with_run: bool) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(table["schema"]))
        base = f"{self.folder}/{name}"
        rows = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])).option(
            "basePath", base).parquet(*[f"{base}/{RUN}={run}" for run in runs])
        return rows.select(*schema.fieldNames(), *([RUN] if with_run else []))

    def _write(self, name: str, rows: DataFrame, number: int, column: str | None) -> str:
        run = f"{number:012d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder}/{name}/{RUN}={run}"
        self._made.add(path)
        if column is None:
            rows.write.parquet(path)
        else:
            # Small values share a task and large ones are spread over several.
            rows.hint("rebalance", F.col(column)).write.partitionBy(column).parquet(path)
        return run

    def commit(self, batch_id: int, tables: dict[str, DataFrame], add: Collection[str] = (),
               partition_by: dict[str, str] | None = None) -> bool:
        """Apply a batch: the tables named in ``add`` gain the given rows, the others are replaced.

        Batch ids must not fall.  Tables to which the batch was applied before
        are left as they are; False if that holds for all of them.  Tables in
        ``partition_by`` are stored by that column, so readers that filter on
        it open only the files they need.
        """
        tables = {name: rows for name, rows in tables.items() if not self.is_committed(batch_id, name)}
        if not tables:
            return False
        manifest, columns = self._manifest(), partition_by or {}
        number = manifest["number"] + 1
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            runs = list(pool.map(lambda item: self._write(*item, number, columns.get(item[0])), tables.items()))
        changed = {}
        for (name, rows), run in zip(tables.items(), runs):
            old = manifest["tables"].get(name)
            earlier = old["runs"] if old and name in add else []
            changed[name] = {"batch": int(batch_id), "schema": rows.schema.json(), "column": columns.get(name),
                             "runs": [*earlier, [run, 0]]}
        self._publish(changed)
        return True

    def _publish(self, changed: dict[str, dict]) -> None:
        """Make ``changed`` tables visible in one step."""
        old = self._manifest()
        new = {"number": old["number"] + 1, "tables": old["tables"] | changed}
        path = f"{self.folder}/manifests/{new['number']:012d}.json"
        draft, fs = self._path(f"{path}.{uuid.uuid4().hex[:8]}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps(new).encode()))
        stream.close()
        if not fs.rename(draft, self._path(path)[0]):
            raise RuntimeError(f"another writer has committed {path}")
        self._made.add(path)
        self._current = new
        superseded = [f"{self.folder}/manifests/{old['number']:012d}.json"]
        for name in changed.keys() & old["tables"].keys():
            kept = {run for run, _ in changed[name]["runs"]}
            superseded += [f"{self.folder}/{name}/{RUN}={run}" for run, _ in old["tables"][name]["runs"] if run not in kept]
        for gone in self._stale:
            folder, fs = self._path(gone)
            fs.delete(folder, True)
            self._made.discard(gone)
        self._stale = [path for path in superseded if path in self._made]

    def merge_runs(self, name: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows.drop(RUN),
                   fan_in: int = FAN_IN) -> bool:
        """Write the newest runs as one once ``fan_in`` of the same kind have gathered.

        ``combine`` gets their rows with the column ``run`` and returns rows
        that say the same, such as one sum for each key.  Uses up no batch id.
        Returns whether anything was merged.
        """
        merged = False
        while table := self._manifest()["tables"].get(name):
            kind = table["runs"][-1][1]
            newest = [run for run, level in table["runs"] if level == kind]
            if len(newest) < max(2, fan_in):
                break
            rows = combine(self._read(name, table, newest, with_run=True))
            run = self._write(name, rows, self._manifest()["number"] + 1, table["column"])
            self._publish({name: table | {"runs": [*table["runs"][:-len(newest)], [run, kind + 1]]}})
            merged = True
        return merged
