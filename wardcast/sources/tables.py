"""Versioned Parquet tables with atomic overwrite, upsert and append."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardcast.operators.keyed import get_last_per_key
from wardcast.sources.folders import Location
from wardcast.sources.versions import Version, VersionStore

BUCKET_BYTES_SETTING = "spark.wardcast.bucketBytes"
DEFAULT_BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16

# Compaction thresholds. The newest layers are compacted once MAX_CHANGE_SETS delta layers exist.
# Upserts add a join to every read, so keyed tables are fully compacted once their deltas are large
# both in bytes and relative to the base layer.
MAX_CHANGE_SETS = 24
LARGE_CHANGE_BYTES = 64 << 20
LARGE_CHANGE_FRACTION = 0.1

_DELETED = "_deleted"
_CHANGE_SET = "_change_set"
_BUCKET = "_bucket"


@dataclass(frozen=True)
class _Layer:
    """The data files of one version, covering writes starting at ``revision``."""

    version: int
    revision: int
    bucket_by: list[str]
    buckets: int
    size: int


class StoredTable:
    """A merge-on-read table that supports overwrite, upsert and append.

    Incremental writes store only the changed rows in a delta layer, which is merged with older
    layers at read time. A layer is compacted only once newer layers reach a significant fraction
    of its size. A table with a declared ``schema`` reads as empty until its first write.

    Large layers are hash-partitioned on the ``bucket_by`` columns, which must be immutable for a
    key. The cost of :meth:`near` then scales with the keys looked up rather than the table size.
    """

    def __init__(
        self,
        root: Location,
        schema: StructType | None = None,
        bucket_by: Sequence[str] = (),
    ):
        self._spark = root.spark
        self._versions = VersionStore(root)
        self._schema = schema
        self._bucket_by = list(bucket_by)

    def exists(self) -> bool:
        return self._versions.exists()

    def note(self, name: str) -> Any:
        """Return a metadata value from the latest write, or None if it is not set."""
        return self._versions.current().details.get(name) if self.exists() else None

    def revision(self) -> int:
        """Return the number of writes to the table, excluding compactions."""
        return self.note("revision") or 0

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that stays valid for the next few writes."""
        return self.near(None)

    def read_with_deleted(self) -> DataFrame:
        """Return the current rows and tombstones, to distinguish late changes from new ones."""
        return self.near(None, with_deleted=True)

    def near(self, keys_df: DataFrame | None, with_deleted: bool = False) -> DataFrame:
        """Read current rows, pruned to the buckets of ``keys_df``. May include other keys."""
        if self._schema is not None and not self.exists():
            return self._scan(self._schema, [])
        current = self._versions.current()
        df = self._rows(current, self._folders(_get_layers(current), keys_df))
        if _DELETED in df.columns and not with_deleted:
            df = df.filter(~F.col(_DELETED).eqNullSafe(True))
        return df.drop(_DELETED)

    def history_since(self, revision: int) -> DataFrame | None:
        """Return the old and new rows for all keys merged after ``revision``.

        Returns None if the table has since been overwritten, or compacted across that revision.
        """
        current = self._versions.current()
        layers = _get_layers(current)
        schema = _schema(current)
        newer_layers = [layer for layer in layers[1:] if layer.revision > revision]
        if not newer_layers or newer_layers[0].revision != revision + 1:
            return None
        changes_df = self._scan(schema, self._folders(newer_layers))
        history_df = self._scan(schema, self._folders(layers, changes_df))
        return history_df.join(changes_df, current.details["key"], "semi")

    def replace(
        self, df: DataFrame, expected_rows: int | None = None, **metadata: Any
    ) -> None:
        """Overwrite the table. Fails without committing if ``expected_rows`` does not match."""
        details = self._next_revision(df.schema, metadata)
        self._write(df, [], details, details["revision"], expected_rows=expected_rows)

    def clear(self) -> None:
        """Truncate the table, resetting it to its declared schema."""
        self.replace(self._scan(self._schema, []))

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        deleted: str | None = None,
        **metadata: Any,
    ) -> None:
        """Upsert ``df`` on ``key``, which must be unique and non-null.

        ``deleted`` names a boolean column of ``df`` that marks keys for deletion.
        Columns missing from either the table or ``df`` are filled with null.
        """
        is_deleted = F.col(deleted) if deleted else F.lit(False)
        columns = [name for name in df.columns if name != deleted]
        self._add(
            df.select(*columns, is_deleted.alias(_DELETED)),
            {"key": list(key), **metadata},
        )

    def append(self, df: DataFrame, batch_id: int | str, **metadata: Any) -> None:
        """Append a batch to an unkeyed table. Replaying the latest ``batch_id`` is a no-op."""
        if self.note("batch_id") != batch_id:
            self._add(df, {"batch_id": batch_id, **metadata})

    def compact_if_due(self) -> None:
        """Compact the newest layers into one if they have become expensive to read."""
        if not self.exists():
            return
        current = self._versions.current()
        layers = _get_layers(current)
        start = self._first_to_rewrite(layers, is_keyed="key" in current.details)
        if layers_to_compact := layers[start:]:
            df = self._rows(current, self._folders(layers_to_compact))
            size = sum(layer.size for layer in layers_to_compact)
            self._write(
                df, layers[:start], current.details, layers_to_compact[0].revision, size
            )

    def free_replaced(self) -> None:
        """Delete this run's superseded versions immediately, even if they are still being read."""
        self._versions.expire(kept=1)

    def unused(self) -> list[Location]:
        return self._versions.unused()

    def _first_to_rewrite(self, layers: list[_Layer], is_keyed: bool) -> int:
        sizes = [layer.size for layer in layers]
        if is_keyed and sum(sizes[1:]) > max(
            LARGE_CHANGE_BYTES, LARGE_CHANGE_FRACTION * sizes[0]
        ):
            return 0
        start = len(layers)
        if len(layers) > MAX_CHANGE_SETS:
            start -= 2
            while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
                start -= 1
        oversized = (
            i
            for i, layer in enumerate(layers)
            if layer.buckets == 1 < self._buckets(layer.size)
        )
        return min(start, next(oversized, start))

    def _buckets(self, size: int) -> int:
        """Return a power-of-two bucket count, so larger layers' buckets nest in smaller layers'."""
        target_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
        )
        return (
            min(1 << (size // target_bytes).bit_length(), MAX_BUCKETS)
            if self._bucket_by
            else 1
        )

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self._bucket_by), F.lit(buckets))

    def _add(self, changes_df: DataFrame, metadata: dict[str, Any]) -> None:
        layers, fields = [], {}
        if self.exists():
            self.compact_if_due()
            current = self._versions.current()
            layers = _get_layers(current)
            fields = {field.name: field for field in _schema(current)}
        fields |= {field.name: field for field in changes_df.schema}
        details = self._next_revision(StructType([*fields.values()]), metadata)
        self._write(changes_df, layers, details, details["revision"])

    def _next_revision(
        self, schema: StructType, metadata: dict[str, Any]
    ) -> dict[str, Any]:
        revision_info = {
            "revision": self.revision() + 1,
            "fingerprint": uuid.uuid4().hex,
        }
        return {"schema": schema.jsonValue(), **revision_info, **metadata}

    def _write(
        self,
        df: DataFrame,
        below: list[_Layer],
        details: dict[str, Any],
        revision: int,
        estimated_bytes: int = 0,
        expected_rows: int | None = None,
    ) -> None:
        num_buckets = self._buckets(estimated_bytes)
        new_layer = {
            "revision": revision,
            "bucket_by": self._bucket_by,
            "buckets": num_buckets,
        }
        layout = {
            "below": list(map(asdict, below)),
            "builds_on": [layer.version for layer in below],
        }
        output_df = df.withColumn(_CHANGE_SET, F.lit(len(below))) if below else df
        if num_buckets > 1:
            output_df = output_df.withColumn(_BUCKET, self._bucket(num_buckets)).hint(
                "rebalance", _BUCKET
            )
        with self._versions.publishing(
            **details | layout | {"layer": new_layer}
        ) as folder:
            output_df.write.parquet(
                folder.path, partitionBy=_BUCKET if num_buckets > 1 else None
            )
            new_layer["size"] = folder.size()
            if expected_rows is not None:
                row_count = self._scan(df.schema, [[folder]]).count()
                if row_count != expected_rows:
                    raise ValueError(
                        f"{folder.path} holds {row_count} rows, not {expected_rows}"
                    )

    def _folders(
        self, layers: list[_Layer], keys_df: DataFrame | None = None
    ) -> list[list[Location]]:
        """Return the folders to scan per layer, pruning buckets by ``keys_df`` where possible."""
        bucketed_layers = [
            layer
            for layer in layers
            if layer.buckets > 1 and layer.bucket_by == self._bucket_by
        ]
        folders = {
            layer.version: [self._versions.folder(layer.version)] for layer in layers
        }
        if bucketed_layers and keys_df is not None:
            bucket_expr = self._bucket(max(layer.buckets for layer in bucketed_layers))
            bucket_ids = [
                bucket for (bucket,) in keys_df.select(bucket_expr).distinct().collect()
            ]
            for layer in bucketed_layers:
                [root] = folders[layer.version]
                partitions = {
                    f"{_BUCKET}={bucket % layer.buckets}" for bucket in bucket_ids
                }
                folders[layer.version] = [
                    root / name for name in root.names() if name in partitions
                ]
        return list(folders.values())

    def _rows(self, version: Version, folders: list[list[Location]]) -> DataFrame:
        schema = _schema(version)
        key = version.details.get("key")
        base, *deltas = folders
        if not (key and deltas):
            return self._scan(schema, folders)

        changes_df = self._scan(
            StructType([*schema]).add(_CHANGE_SET, "integer"), deltas
        )
        unchanged_df = (
            self._scan(schema, [base])
            .join(changes_df, key, "anti")
            .select(*schema.names)
        )
        if len(deltas) > 1:
            changes_df = get_last_per_key(changes_df, key, [_CHANGE_SET])
        return unchanged_df.unionByName(changes_df.drop(_CHANGE_SET))

    def _scan(self, schema: StructType, folders: list[list[Location]]) -> DataFrame:
        if paths := [
            folder.path for layer_folders in folders for folder in layer_folders
        ]:
            return self._spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        null_row_df = self._spark.range(1).select(F.lit(None).cast(schema).alias("row"))
        return null_row_df.select("row.*").limit(0)


def _get_layers(version: Version) -> list[_Layer]:
    older_layers = [_Layer(**layer) for layer in version.details["below"]]
    return [*older_layers, _Layer(version.number, **version.details["layer"])]


def _schema(version: Version) -> StructType:
    return StructType.fromJson(version.details["schema"])
