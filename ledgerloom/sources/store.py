"""Layer tables as versioned Parquet folders with an atomic publish step.

A table ``name`` under ``root`` is a set of immutable version folders.  A step
stages all of its tables, each in a fresh folder, and then commits them: one tiny
marker file lists the current version of every table in the store, and a finished
marker is renamed into place.  Readers follow the newest marker, so they see
either all tables of a step or none, and a failed or interrupted load never touches
what they read.

The work root comes from the session's ``spark.checkpoint.dir``: on a
cluster that is shared storage every executor can reach.  Only when the
setting is absent and Spark runs in local mode does this module pick a local
folder of its own.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from decimal import Decimal
from typing import Iterable, Optional, Sequence

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMITS = "_commits"


@dataclass(frozen=True)
class Staged:
    """A fully written table version waiting to be made current in place of ``before``."""

    name: str
    version: str
    properties: dict
    before: Optional[str]


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and streaming progress: the session's checkpoint folder."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors")
    root = tempfile.mkdtemp(prefix="ledgerloom-")
    sc.setCheckpointDir(root)
    return root


def fresh_store(spark: SparkSession, label: str) -> "TableStore":
    """A new, empty store under the work root, private to one run."""
    return TableStore(spark, f"{work_root(spark)}/ledgerloom/{label}-{uuid.uuid4().hex[:12]}")


class TableStore:
    """Named tables under one root folder, each published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- markers ---------------------------------------------------------------
    def _read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine()
        finally:
            stream.close()

    def _newest(self) -> tuple[int, dict]:
        """Number of the newest marker, and every table's current version there."""
        path = self._Path(f"{self.root}/{_COMMITS}")
        names = [s.getPath().getName() for s in self._fs.listStatus(path)] if self._fs.exists(path) else []
        last = max((int(n) for n in names if n.isdigit()), default=0)
        return last, json.loads(self._read_text(f"{self.root}/{_COMMITS}/{last:09d}")) if last else {}

    def _create_marker(self, path: str, text: str) -> bool:
        """The marker appears whole or not at all: it is written under another name first."""
        target = self._Path(path)
        draft = self._Path(f"{target.getParent()}/draft-{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            self._fs.delete(draft, False)
            return False
        return True

    def commit(self, *staged: Staged) -> None:
        """Make staged versions current, all at once.  Call only after every write of a step succeeded.

        Another writer may commit other tables meanwhile; one that changed a staged
        table since it was staged makes the commit fail.
        """
        for _ in range(100):
            last, tables = self._newest()
            for st in staged:
                if tables.get(st.name, {}).get("version") != st.before:
                    raise FileExistsError(f"{st.name} was committed by another writer")
                tables[st.name] = {"version": st.version, **st.properties}
            if self._create_marker(f"{self.root}/{_COMMITS}/{last + 1:09d}", json.dumps(tables)):
                return
        raise FileExistsError(f"other writers keep committing under {self.root}")

    # -- what is current -------------------------------------------------------
    def current_commit(self, name: str) -> Optional[dict]:
        return self._newest()[1].get(name)

    def exists(self, name: str) -> bool:
        return self.current_commit(name) is not None

    def version_path(self, name: str) -> Optional[str]:
        commit = self.current_commit(name)
        return None if commit is None else f"{self.root}/{name}/{commit['version']}"

    def properties(self, name: str) -> dict:
        commit = self.current_commit(name) or {}
        return {k: v for k, v in commit.items() if k not in ("version", "parts", "schema", "path", "where")}

    def parts(self, name: str) -> list[str]:
        """Keys of a part-versioned table's parts."""
        return sorted((self.current_commit(name) or {}).get("parts", {}))

    # -- read ------------------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        commit = self.current_commit(name)
        if commit is None:
            raise FileNotFoundError(f"table {name!r} has no published version under {self.root}")
        return self._read(name, commit)

    def read_staged(self, staged: Staged, keys: Optional[Sequence[str]] = None) -> DataFrame:
        """A staged version as readers will see it once committed, or only some of its parts."""
        if keys is not None:
            return self._read_parts(staged.properties, keys)
        return self._read(staged.name, {"version": staged.version, **staged.properties})

    def restage(self, name: str, **properties) -> Staged:
        """The current version of a table with some properties changed."""
        commit = self.current_commit(name)
        kept = {k: v for k, v in commit.items() if k != "version"}
        return Staged(name, commit["version"], {**kept, **properties}, commit["version"])

    def read_parts(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Only the listed parts of a part-versioned table (absent parts contribute nothing)."""
        return self._read_parts(self.current_commit(name) or {}, keys)

    def _read(self, name: str, commit: dict) -> DataFrame:
        if "parts" in commit:
            return self._read_parts(commit, commit["parts"])
        if "where" in commit:
            names = T.StructType.fromJson(json.loads(commit["schema"])).fieldNames()
            return self.spark.read.parquet(f"{self.root}/{commit['path']}").where(commit["where"]).select(*names)
        return self.spark.read.parquet(f"{self.root}/{name}/{commit['version']}")

    def _read_parts(self, commit: dict, keys: Iterable[str]) -> DataFrame:
        parts = commit.get("parts", {})
        chosen = sorted(parts[k] for k in keys if k in parts)
        schema = T.StructType.fromJson(json.loads(commit["schema"]))
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{p}" for p in chosen])

    # -- write -----------------------------------------------------------------
    def stage(self, name: str, df: DataFrame, *, partition_by: Sequence[str] = (), sort_within: Iterable[str] = (),
              cluster_by: Sequence[str] = (), totals: Optional[dict[str, Column]] = None,
              properties: Optional[dict] = None) -> Staged:
        """Write ``df`` as a new, not yet visible version of ``name``.

        ``sort_within`` orders rows inside each output file (no global sort, so
        no range shuffle) to keep Parquet min/max statistics tight for later
        filters.  ``cluster_by`` does shuffle: each file covers a range of its own, and a
        value with very many rows spans several files.  ``totals`` are aggregates
        taken while the rows are written and kept as the property ``totals``.
        Nothing changes for readers until ``commit``.
        """
        before = (self.current_commit(name) or {}).get("version")
        version = f"v-{uuid.uuid4().hex[:12]}"
        order = [*partition_by, *cluster_by, *sort_within]
        # Rows of a folder are brought together first, else every task would write a file to each.
        out = df.hint("rebalance", *partition_by) if partition_by else df
        if cluster_by:
            out = df.repartitionByRange(*cluster_by, F.xxhash64(*df.columns))
        out = out.sortWithinPartitions(*order) if len(order) > len(partition_by) else out
        found = self._write(f"{name}/{version}", out, partition_by, totals)
        return Staged(name, version, {**(properties or {}), **({"totals": found} if totals else {})}, before)

    def _write(self, path: str, rows: DataFrame, partition_by: Sequence[str], totals: Optional[dict[str, Column]],
               mode: str = "errorifexists") -> dict:
        """Writes rows below the root and returns what their totals came to."""
        seen = Observation()
        if totals:
            rows = rows.observe(seen, *[c.alias(k) for k, c in totals.items()])
        # Tables are rewritten more often than they are read whole: zstd takes about a third less space than the default.
        writer = rows.write.mode(mode).option("compression", "zstd")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(f"{self.root}/{path}")
        return {k: str(v) if isinstance(v, Decimal) else v for k, v in seen.get.items()} if totals else {}

    def _folders(self, name: str, version: str, part_col: str) -> dict[str, str]:
        """The parts that a partitioned write produced, by the column's value; paths below the root."""
        prefix = f"{part_col}="
        names = [s.getPath().getName() for s in self._fs.listStatus(self._Path(f"{self.root}/{name}/{version}"))]
        return {n[len(prefix):]: f"{name}/{version}/{n}" for n in names if n.startswith(prefix)}

    def stage_parts(self, name: str, df: DataFrame, part_col: str, touched: Optional[Sequence[str]] = None,
                    properties: Optional[dict] = None, sort_within: Iterable[str] = (),
                    kept: Optional[dict[str, DataFrame]] = None) -> Staged:
        """Write ``df`` partitioned by ``part_col``; carry every untouched part forward unchanged.

        The new version's parts map is the current one with each ``touched``
        part replaced by what this write produced (a touched part that came
        out empty disappears).  ``touched=None`` replaces all parts.  Parts
        not touched are referenced from their earlier version folders, not
        rewritten, so a merge costs I/O in proportion to what it changes.

        ``kept`` holds, by part, rows that stay in it beside those of ``df``.  Each
        part's are written by the tasks that read them, in their order: no shuffle and no sort.
        """
        current = self.current_commit(name) or {}
        parts = dict(current.get("parts", {})) if touched is not None else {}
        for key in touched or ():
            parts.pop(key, None)
        staged = self.stage(name, df, partition_by=[part_col], sort_within=sort_within, properties=properties)
        parts |= self._folders(name, staged.version, part_col)
        folders = {key: f"{name}/{staged.version}/{part_col}={key}" for key in kept or {}}

        def copy(key: str) -> int:
            return self._write(folders[key], kept[key], (), {"rows": F.count(F.lit(1))}, "append")["rows"]

        # Several parts at a time, since one may have too few files to keep all tasks busy.
        with ThreadPoolExecutor(8) as pool:
            rows = list(pool.map(inheritable_thread_target(self.spark)(copy), folders))
        parts |= {key: folder for (key, folder), n in zip(folders.items(), rows) if n}
        schema = df.drop(part_col).schema.json()
        return replace(staged, properties={**staged.properties, "parts": parts, "schema": schema})

    def stage_split(self, df: DataFrame, tables: dict[str, tuple[str, T.StructType]], sort_within: Sequence[str] = (),
                    totals: Optional[dict[str, Column]] = None) -> list[Staged]:
        """Write ``df`` once and make several tables of it: by name, which rows (an SQL condition) and which columns.

        The rows lie together in one folder, as they come, and each table selects its
        own; Parquet keeps apart what the columns of the others take.  The tables
        share the write's totals.
        """
        path = f"{next(iter(tables))}/v-{uuid.uuid4().hex[:12]}"
        before = {name: (self.current_commit(name) or {}).get("version") for name in tables}
        found = self._write(path, df.sortWithinPartitions(*sort_within) if sort_within else df, (), totals)
        return [Staged(name, path.split("/")[1], {"totals": found, "schema": schema.json(), "path": path, "where": where}, before[name])
                for name, (where, schema) in tables.items()]

    def publish(self, name: str, df: DataFrame, *, partition_by: Sequence[str] = (),
                sort_within: Iterable[str] = (), totals: Optional[dict[str, Column]] = None,
                properties: Optional[dict] = None) -> DataFrame:
        """Stage and commit one table; returns the published table as a DataFrame."""
        self.commit(self.stage(name, df, partition_by=partition_by, sort_within=sort_within, totals=totals,
                               properties=properties))
        return self.read(name)

    # -- logs ------------------------------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a log table (each append is one committed write job)."""
        df.write.mode("append").parquet(f"{self.root}/{name}/log")

    def has_log(self, name: str) -> bool:
        return self._fs.exists(self._Path(f"{self.root}/{name}/log"))

    def read_log(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}/log")
