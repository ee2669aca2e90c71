"""A versioned Parquet table store with publish-after-write.

Each table is a folder holding data segments (plain Parquet folders written by
Spark) and a ``_manifests`` folder of numbered JSON manifests. A manifest lists
the segments of one table version and its schema; a partitioned version instead
maps each partition value to the folder holding it, so a rewrite of a few
partitions writes only those and reuses the rest. Readers take the highest
manifest, so a version becomes visible only when its manifest is created, after
every segment is fully written and checked; a failed write leaves the previous
version readable. Appends add a segment; replacements start a new segment list.
Existing Parquet folders can be registered as a first version without copying.

File operations go through the Hadoop FileSystem of the session, so the store
works on any filesystem Spark can write to. It assumes one writer per table;
two writers racing for a version number fail on the manifest create instead of
overwriting each other, on filesystems whose create-if-absent is atomic (HDFS,
local disks, Azure and Google storage; S3 with conditional writes).
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.operators.quality import NullKeyError

_MANIFEST = re.compile(r"^v(\d{8})\.json$")
# Hive-style name of a segment folder, so that partition folders of several
# segments read back together under the table folder.
SEGMENT_COL = "table_segment"
# Size that compaction gives the files of an unpartitioned table.
FILE_BYTES = 256 * 1024 * 1024


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path_cls(self.root).getFileSystem(self._conf)
        self._written: set[str] = set()  # segments and manifests of this object

    # -- paths and manifests -------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _manifest_dir(self, name: str) -> str:
        return f"{self.table_path(name)}/_manifests"

    def versions(self, name: str) -> list[int]:
        p = self._path_cls(self._manifest_dir(name))
        if not self._fs.exists(p):
            return []
        out = []
        for st in self._fs.listStatus(p):
            m = _MANIFEST.match(st.getPath().getName())
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def manifest(self, name: str, version: int | None = None) -> dict | None:
        vs = self.versions(name)
        if not vs:
            return None
        v = vs[-1] if version is None else version
        stream = self._fs.open(self._path_cls(f"{self._manifest_dir(name)}/v{v:08d}.json"))
        try:
            raw = bytes(self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()
        return json.loads(raw.decode("utf-8"))

    def _commit(self, name: str, segments: list[str], schema: StructType, **meta) -> int:
        vs = self.versions(name)
        v = (vs[-1] + 1) if vs else 1
        body = json.dumps({"version": v, "segments": segments,
                           "schema": json.loads(schema.json()), **meta}, default=str).encode("utf-8")
        path = f"{self._manifest_dir(name)}/v{v:08d}.json"
        out = self._fs.create(self._path_cls(path), False)
        try:
            out.write(bytearray(body))
        finally:
            out.close()
        self._written.add(path)
        return v

    def _remove_own(self, path: str) -> None:
        """Delete a segment this store wrote in the current call and never published."""
        self._fs.delete(self._path_cls(path), True)

    # -- reads ---------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str, version: int | None = None, hidden: bool = False) -> DataFrame:
        """The table at ``version`` (default: current).

        Hidden partition columns (such as a hash bucket) are dropped unless
        ``hidden`` is set.
        """
        m = self.manifest(name, version)
        if m is None:
            raise FileNotFoundError(f"table {name} has no published version under {self.root}")
        schema = StructType.fromJson(m["schema"])
        shown = [f for f in schema.fieldNames() if hidden or f not in m.get("hidden", [])]
        if "parts" in m:
            paths = list(m["parts"].values())
            if not paths:
                return self.spark.createDataFrame([], schema).select(*shown)
            pcols = _as_list(m["partition_by"])
            read_schema = StructType([f for f in schema.fields if f.name not in pcols]
                                     + [StructField(SEGMENT_COL, StringType())]
                                     + [schema[c] for c in pcols])
            df = (self.spark.read.option("basePath", self.table_path(name)).schema(read_schema)
                  .parquet(*paths))
            return df.select(*shown)
        if not m["segments"]:
            return self.spark.createDataFrame([], schema).select(*shown)
        return self.spark.read.schema(schema).parquet(*m["segments"]).select(*shown)

    def partition_by(self, name: str) -> list[str] | None:
        """The partition columns of the current version, or None if not partitioned."""
        m = self.manifest(name)
        return _as_list(m["partition_by"]) if m and m.get("partition_by") else None

    # -- writes --------------------------------------------------------------
    def register(self, name: str, paths: list[str]) -> int:
        """Publish existing Parquet folders or files as the table's next version, uncopied."""
        schema = self.spark.read.option("mergeSchema", "true").parquet(*paths).schema
        return self._commit(name, list(paths), schema, mode="register")

    def _write_segment(self, name: str, df: DataFrame, required: tuple[str, ...]) -> tuple[str, int]:
        seg = f"{self.table_path(name)}/seg-{uuid.uuid4().hex}"
        self._written.add(seg)
        obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
        checks = [F.count(F.lit(1)).alias("_rows")]
        checks += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(required)]
        df.observe(obs, *checks).write.mode("errorifexists").parquet(seg)
        stats = obs.get
        bad = [c for i, c in enumerate(required) if stats.get(f"_null_{i}", 0)]
        if bad:
            self._remove_own(seg)
            raise NullKeyError(f"{name}: NULL in required column(s) {', '.join(bad)}; not published")
        return seg, int(stats.get("_rows", 0))

    def _write_partitioned(self, name: str, df: DataFrame, columns: list[str],
                           required: tuple[str, ...]) -> tuple[dict[str, str], int]:
        seg = f"{self.table_path(name)}/{SEGMENT_COL}={uuid.uuid4().hex}"
        self._written.add(seg)
        obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
        checks = [F.count(F.lit(1)).alias("_rows")]
        checks += [F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(required)]
        # Rebalancing on the partition column gives each write task rows of one
        # value; adaptive execution splits a large value into advisory-sized
        # tasks and merges small ones, so files stay few and evenly sized.
        out = df.observe(obs, *checks).hint("rebalance", *columns)
        out.write.mode("errorifexists").partitionBy(*columns).parquet(seg)
        stats = obs.get
        bad = [c for i, c in enumerate(required) if stats.get(f"_null_{i}", 0)]
        if bad:
            self._remove_own(seg)
            raise NullKeyError(f"{name}: NULL in required column(s) {', '.join(bad)}; not published")
        return self._list_parts(seg, columns), int(stats.get("_rows", 0))

    def _list_parts(self, folder: str, columns: list[str]) -> dict[str, str]:
        """Leaf partition folders under ``folder``, keyed by their values joined with '/'."""
        found = {"": folder}
        for col in columns:
            deeper = {}
            for key, path in found.items():
                for st in self._fs.listStatus(self._path_cls(path)):
                    dname = st.getPath().getName()
                    if st.isDirectory() and dname.startswith(f"{col}="):
                        value = dname[len(col) + 1:]
                        deeper[f"{key}/{value}" if key else value] = f"{path}/{dname}"
            found = deeper
        return found

    @staticmethod
    def _cast(df: DataFrame, schema: StructType | None, keep: list[str] = ()) -> DataFrame:
        """Cast to the declared schema; ``keep`` columns outside it (hidden ones) stay."""
        if schema is None:
            return df
        extra = [c for c in keep if c not in schema.fieldNames()]
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *extra)

    def replace(self, name: str, df: DataFrame, schema: StructType | None = None,
                required: tuple[str, ...] = (), partition_by: str | list[str] | None = None,
                hidden: list[str] = (), **meta) -> int:
        """Write ``df`` as the whole next version; publish only if ``required`` has no NULL.

        ``schema`` casts the columns to the declared types and order first;
        ``partition_by`` stores one folder per value (or value combination) of
        those columns; ``hidden`` columns are stored and partitioned on but left
        out of reads. Returns the number of rows written.
        """
        df = self._cast(df, schema, list(hidden))
        if partition_by:
            cols = _as_list(partition_by)
            parts, rows = self._write_partitioned(name, df, cols, required)
            self._commit(name, [], df.schema, mode="replace", rows=rows, partition_by=cols,
                         parts=parts, hidden=list(hidden), **meta)
            return rows
        seg, rows = self._write_segment(name, df, required)
        self._commit(name, [seg], df.schema, mode="replace", rows=rows, **meta)
        return rows

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str | list[str],
                           schema: StructType | None = None, required: tuple[str, ...] = (),
                           **meta) -> int:
        """Publish a version in which the partitions present in ``df`` hold exactly its rows.

        Other partitions are carried over without being read or written. A table
        not yet partitioned on ``partition_by`` must be replaced whole first.
        """
        cols = _as_list(partition_by)
        old = self.manifest(name)
        if old is None or _as_list(old.get("partition_by") or []) != cols:
            raise ValueError(f"{name} is not partitioned by {cols}; replace it whole first")
        hidden = old.get("hidden", [])
        df = self._cast(df, schema, hidden)
        parts, rows = self._write_partitioned(name, df, cols, required)
        merged = {**old["parts"], **parts}
        keep = {k: v for k, v in old.items() if k not in (
            "version", "segments", "schema", "mode", "rows", "partition_by", "parts", "hidden")}
        self._commit(name, [], df.schema, mode="replace_partitions", rows=rows,
                     partition_by=cols, parts=merged, hidden=hidden, **{**keep, **meta})
        return rows

    def append(self, name: str, df: DataFrame, **meta) -> int:
        """Append ``df`` as a new segment; creates the table, widens its schema.

        Columns the table lacks are added (older rows read NULL). An empty batch
        publishes nothing. Returns the number of rows appended.
        """
        seg, rows = self._write_segment(name, df, ())
        if rows == 0:
            self._remove_own(seg)
            if meta and self.exists(name):
                old = self.manifest(name)
                self._commit(name, old["segments"], StructType.fromJson(old["schema"]),
                             mode="append", rows=0, **meta)
            return 0
        old = self.manifest(name)
        segments = (old["segments"] if old else []) + [seg]
        schema = widen(StructType.fromJson(old["schema"]) if old else StructType([]), df.schema)
        self._commit(name, segments, schema, mode="append", rows=rows, **meta)
        return rows

    def compact(self, name: str) -> int:
        """Rewrite the current version as one segment (or one folder per partition).

        Appends leave a segment of small files per batch; compaction publishes the
        same rows in fewer, larger files as a new version. Older versions and their
        files stay readable. Returns the number of rows written.
        """
        m = self.manifest(name)
        if m is None:
            raise FileNotFoundError(f"table {name} has no published version under {self.root}")
        rows = self.read(name, hidden=True)
        if not m.get("partition_by"):
            size = sum(self._fs_of(p).getContentSummary(self._path_cls(p)).getLength() for p in m["segments"])
            # Merging read tasks needs no shuffle. It never raises their number.
            rows = rows.coalesce(max(1, -(-size // FILE_BYTES)))
        return self.replace(name, rows, partition_by=m.get("partition_by"),
                            hidden=m.get("hidden", []), compacted_from=m["version"])

    def _fs_of(self, path: str):
        return self._path_cls(path).getFileSystem(self._conf)

    def expire(self, name: str, keep: int) -> list[int]:
        """Drop all versions but the newest ``keep`` and delete the files only they used.

        A version that a kept one names as its ``base_version`` stays too. Only
        versions and files written through this object are deleted: registered
        folders and the versions of earlier runs stay. Returns the versions dropped.
        """
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        manifests = {v: self.manifest(name, v) for v in self.versions(name)}
        kept = set(sorted(manifests)[-keep:])
        kept |= {manifests[v].get("base_version") for v in kept}
        gone = [v for v in manifests if v not in kept and f"{self._manifest_dir(name)}/v{v:08d}.json" in self._written]
        used = {p for v, m in manifests.items() if v not in gone for p in _paths(m)}
        for v in gone:
            # Without its manifest a version can no longer be read, so its files are free.
            self._fs.delete(self._path_cls(f"{self._manifest_dir(name)}/v{v:08d}.json"), False)
        for path in {p for v in gone for p in _paths(manifests[v])} - used:
            segment = next((s for s in self._written if path == s or path.startswith(s + "/")), None)
            if segment:
                alone = not any(p == segment or p.startswith(segment + "/") for p in used)
                self._fs.delete(self._path_cls(segment if alone else path), True)
        return gone

    def read_added(self, name: str, since: int) -> DataFrame:
        """Rows of segments added to ``name`` after version ``since``, in the current schema."""
        now = self.manifest(name)
        old = set(self.manifest(name, since)["segments"])
        schema = StructType.fromJson(now["schema"])
        added = [s for s in now["segments"] if s not in old]
        if not added:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*added)


def _paths(manifest: dict) -> list[str]:
    return [*manifest["segments"], *manifest.get("parts", {}).values()]


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def widen(old: StructType, new: StructType) -> StructType:
    """``old``'s fields followed by the fields only ``new`` has."""
    names = {f.name for f in old.fields}
    extra = [StructField(f.name, f.dataType, True) for f in new.fields if f.name not in names]
    return StructType(list(old.fields) + extra)
