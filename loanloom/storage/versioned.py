"""Versioned Parquet tables with atomic commits that stay consistent if a job fails mid-write.

Each change is written to a new folder under ``data/`` and becomes visible only once its manifest
exists in ``commits/<version>/``. A manifest lists all data folders of that version, so opening a
table reads one manifest regardless of the length of its history. Each change has a label, such as
a micro-batch ID, that serves as an idempotency key: retries with the same label are applied once.

A table supports one writer at a time. An instance sees the commits that existed when it was
opened, plus its own.
"""

import bisect
import re
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from loanloom.operators.combine import null_safe_anti_join
from loanloom.storage import files
from loanloom.storage.tables import create_report_table

_LABEL = re.compile(r"[A-Za-z0-9][\w-]*", re.ASCII)
_VERSION = "_version"
_DELETED = "_deleted"
_BUCKET = "key_bucket"
_MAX_BUCKETS = 4096


class Part(NamedTuple):
    """A data folder. ``tier`` is its compaction level; ``buckets`` lists its active buckets."""

    name: str
    tier: int
    buckets: Sequence[int] = ()


class Commit(NamedTuple):
    """The manifest of one table version. ``written`` is the part holding this commit's changes."""

    label: str
    schema: dict
    written: Part
    parts: list[Part]
    n_buckets: int = 0


class _VersionedTable:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = folder
        upper = 1
        while self._labels_at(upper):
            upper *= 2
        # The latest committed version, or 0 if the table has no commits.
        self.version = bisect.bisect_left(
            range(1, upper),
            True,
            upper // 2,
            key=lambda version: not self._labels_at(version),
        )
        self.latest = self._commit_at(self.version) if self.version else None

    def has(self, label: str) -> bool:
        return self._version_of(label) is not None

    def _labels_at(self, version: int) -> list[str]:
        return files.list_folder(self._spark, f"{self.folder}/commits/{version}")

    def _version_of(self, label: str) -> int | None:
        if not _LABEL.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits, '_' and '-', not {label!r}"
            )
        versions = map(
            int, files.list_folder(self._spark, f"{self.folder}/labels/{label}")
        )
        return next(
            (v for v in versions if v <= self.version and label in self._labels_at(v)),
            None,
        )

    def _commit_at(self, version: int) -> Commit:
        labels = self._labels_at(version)
        if not labels:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        manifest_path = f"{self.folder}/commits/{version}/{labels[0]}"
        commit = Commit(**files.read_json(self._spark, manifest_path))
        parts = [Part(*part) for part in commit.parts]
        return commit._replace(written=Part(*commit.written), parts=parts)

    def _new_name(self) -> str:
        """Generate a unique part name to avoid colliding with failed writes of the same change."""
        return f"{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def _publish(self, commit: Commit) -> None:
        version = self.version + 1
        if self._labels_at(version):
            raise RuntimeError(
                f"another writer has changed {self.folder} since it was opened"
            )
        # Index the version by label. The entry is ignored unless the manifest is also written.
        index_path = f"{self.folder}/labels/{commit.label}/{version}"
        if not files.exists(self._spark, index_path):
            files.write_bytes_atomically(self._spark, index_path, b"")
        manifest_path = f"{self.folder}/commits/{version}/{commit.label}"
        files.publish_json(self._spark, manifest_path, commit._asdict())
        self.version, self.latest = version, commit

    def _scan(self, schema: StructType, names: Sequence[str]) -> DataFrame:
        if not names:
            return create_report_table(self._spark, [], schema.toDDL())
        return self._spark.read.schema(schema).parquet(
            *(f"{self.folder}/data/{n}" for n in names)
        )


class AppendTable(_VersionedTable):
    """A table that supports appends and full overwrites, with tiered compaction.

    Once ``compact_after`` parts accumulate in a tier, they are compacted into one part of the
    next tier. This keeps the part count low while rewriting each row only once per tier.
    """

    def __init__(self, spark: SparkSession, folder: str, compact_after: int = 32):
        super().__init__(spark, folder)
        self._compact_after = compact_after

    def append(self, rows: DataFrame, label: str) -> None:
        if not self.has(label):
            self._add(rows, label, self.latest.parts if self.latest else [])

    def replace(self, rows: DataFrame, label: str) -> None:
        self._add(rows, label, [])

    def read(self) -> DataFrame:
        commit = self._commit_at(self.version)
        return self._scan(
            StructType.fromJson(commit.schema), [part.name for part in commit.parts]
        )

    def _add(self, rows: DataFrame, label: str, retained_parts: list[Part]) -> None:
        new_part = self._write(rows, tier=0)
        parts = [*retained_parts, new_part]
        threshold = self._compact_after
        while len(parts) >= threshold and parts[-threshold].tier == parts[-1].tier:
            merged_df = self._scan(
                rows.schema, [part.name for part in parts[-threshold:]]
            )
            parts[-threshold:] = [self._write(merged_df, parts[-1].tier + 1)]
        self._publish(Commit(label, rows.schema.jsonValue(), new_part, parts))

    def _write(self, rows: DataFrame, tier: int) -> Part:
        part = Part(self._new_name(), tier)
        rows.write.parquet(f"{self.folder}/data/{part.name}")
        return part


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, hash-bucketed by the first key column.

    An upsert writes only the changed rows, and readers merge these deltas into each bucket's
    latest snapshot. A bucket is compacted into a new snapshot after ``compact_after`` deltas. The
    cost of a lookup or upsert therefore depends on the affected buckets, not on the whole table.
    A new table has one bucket per shuffle partition, up to 4,096.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        compact_after: int = 32,
    ):
        super().__init__(spark, folder)
        self.key = list(key)
        self._compact_after = compact_after
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._n_buckets = (
            self.latest.n_buckets if self.latest else min(n_partitions, _MAX_BUCKETS)
        )

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        deleted_keys: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` and delete ``deleted_keys``. Keys must be unique across both inputs."""
        label = label or uuid.uuid4().hex
        if self.has(label):
            return
        schema = rows.schema.jsonValue()
        if not self.latest:
            snapshot = self._write(rows, tier=1)
            self._publish(Commit(label, schema, snapshot, [snapshot], self._n_buckets))
            return
        changes = rows.withColumn(_DELETED, lit(False))
        if deleted_keys is not None:
            tombstones = deleted_keys.withColumn(_DELETED, lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        delta = self._write(changes.withColumn(_VERSION, lit(self.version + 1)), tier=0)
        parts = [*self.latest.parts, delta]
        self._publish(
            self._compacted(Commit(label, schema, delta, parts, self._n_buckets))
        )

    def read(
        self, only: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest.

        ``only`` filters the result to matching keys. It must contain the first key column and may
        contain others. It is evaluated twice: first for bucket pruning, then to filter the rows.
        """
        commit = self._commit_at(version or self.version)
        if only is None:
            return self._rows(commit, range(self._n_buckets))
        buckets = {
            bucket for (bucket,) in only.select(self._bucket()).distinct().collect()
        }
        return self._rows(commit, buckets, only)

    def written_under(self, label: str) -> DataFrame:
        """Return the changes committed with ``label``. Deleted rows contain only their key."""
        return self._written([self._commit_at(self._version_of(label))])

    def written_since(self, version: int) -> DataFrame:
        """Return all changes committed after ``version``. Deleted rows contain only their key."""
        return self._written(
            [self._commit_at(v) for v in range(version + 1, self.version + 1)]
        )

    def _bucket(self) -> Column:
        """Return the bucket ID. The key is cast to string so all integer types hash the same."""
        return pmod(xxhash64(col(self.key[0]).cast("string")), lit(self._n_buckets))

    def _write(self, rows: DataFrame, tier: int) -> Part:
        name = self._new_name()
        path = f"{self.folder}/data/{name}"
        bucketed_df = rows.withColumn(_BUCKET, self._bucket()).repartition(_BUCKET)
        bucketed_df.write.partitionBy(_BUCKET).parquet(path)
        bucket_ids = (
            folder.partition("=")[2] for folder in files.list_folder(self._spark, path)
        )
        return Part(name, tier, sorted(map(int, bucket_ids)))

    def _written(self, commits: Sequence[Commit]) -> DataFrame:
        folders = _bucket_folders(
            [commit.written for commit in commits], range(self._n_buckets)
        )
        return self._scan(StructType.fromJson(self.latest.schema), folders)

    def _rows(
        self, commit: Commit, buckets: Collection[int], only: DataFrame | None = None
    ) -> DataFrame:
        def read_parts(schema: StructType, parts: Sequence[Part]) -> DataFrame:
            rows = self._scan(schema, _bucket_folders(parts, buckets))
            if only is None:
                return rows
            return rows.join(only, only.columns, "left_semi").select(rows.columns)

        schema = StructType.fromJson(commit.schema)
        snapshot = read_parts(schema, [part for part in commit.parts if part.tier])
        deltas = [
            p
            for p in commit.parts
            if not p.tier and any(b in buckets for b in p.buckets)
        ]
        if not deltas:
            return snapshot
        metadata_schema = StructType.fromDDL(f"{_DELETED} boolean, {_VERSION} int")
        changes = read_parts(StructType([*schema, *metadata_schema]), deltas)
        unchanged = null_safe_anti_join(snapshot, changes.select(self.key))
        if len(deltas) > 1:
            row_num = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc(_VERSION))
            )
            changes = (
                changes.withColumn("_age", row_num).filter("_age = 1").drop("_age")
            )
        return unchanged.unionByName(
            changes.filter(f"NOT {_DELETED}").drop(_VERSION, _DELETED)
        )

    def _compacted(self, commit: Commit) -> Commit:
        """Compact the buckets that reached the delta threshold and return the updated commit."""
        delta_counts = Counter(
            bucket for p in commit.parts if not p.tier for bucket in p.buckets
        )
        to_compact = {
            bucket for bucket, n in delta_counts.items() if n >= self._compact_after
        }
        parts = [
            p._replace(buckets=sorted(set(p.buckets) - to_compact))
            for p in commit.parts
        ]
        if to_compact:
            parts.append(self._write(self._rows(commit, to_compact), tier=1))
        return commit._replace(parts=[part for part in parts if part.buckets])


def _bucket_folders(parts: Sequence[Part], buckets: Collection[int]) -> list[str]:
    return [
        f"{part.name}/{_BUCKET}={b}"
        for part in parts
        for b in part.buckets
        if b in buckets
    ]
