"""A Parquet table with one row per key, maintained by upserting batches of changes."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafline.functions.layout import Schema, as_struct
from leafline.sources.appender import write_noop, get_stream_id
from leafline.sources.files import Folder
from leafline.sources.tables import create_local_dataframe

CombineFn = Callable[[DataFrame], DataFrame]

_MANIFEST = "_merged.json"


def latest_per_key(
    key_columns: Sequence[str], version_columns: Sequence[str]
) -> CombineFn:
    """Return a combine function that keeps the latest row per key, ordered by ``version_columns``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*key_columns, *version_columns)
        ]
        latest_df = df.groupBy(*key_columns).agg(
            F.max(F.struct(*version_columns, *value_columns)).alias("_latest")
        )
        return latest_df.select(*key_columns, "_latest.*").select(*df.columns)

    return deduplicate


class KeyedTable:
    """A merge-on-read table that supports one writer at a time.

    Each merge writes only its changes, as a new part. Reads combine the rows per key with ``combine``,
    which must be commutative and associative. Whenever ``fold_after`` parts cover the same number of
    merges, they are compacted into one, so both the part count and the write amplification grow
    logarithmically with the number of merges. A run deletes only the superseded parts that it wrote
    itself; those from earlier runs remain in storage but are no longer read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        combine: CombineFn,
        fold_after: int = 16,
    ):
        if fold_after < 2:
            raise ValueError(f"A fold needs at least two parts, not {fold_after}")
        self._spark = spark
        self._root = Folder(spark, path)
        self._schema = as_struct(schema)
        self._combine = combine
        self._fold_after = fold_after
        self._written: dict[range, Folder] = {}

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        parts = self._parts()
        return (
            self._combined(parts)
            if parts
            else create_local_dataframe(self._spark, [], self._schema)
        )

    def has_merged(self, token: str) -> bool:
        return token in self._merged(self._parts()).values()

    def merge(self, changes_df: DataFrame, token: str) -> None:
        """Atomically upsert a batch of changes. Replaying a token leaves the table unchanged."""
        parts = self._parts()
        manifest = self._merged(parts)
        if token in manifest.values():
            write_noop(changes_df)
            return
        # Spark replays only a stream's latest batch, so its earlier tokens don't need to be retained.
        manifest[get_stream_id(token)] = token
        merge_id = parts[-1].stop if parts else 0
        parts.append(self._write(range(merge_id, merge_id + 1), changes_df, manifest))
        compaction_span = 1
        while (merge_id + 1) % (compaction_span * self._fold_after) == 0:
            compaction_span *= self._fold_after
        parts_to_compact = [
            part for part in parts if part.start > merge_id - compaction_span
        ]
        if len(parts_to_compact) > 1:
            # Parts superseded by the previous compaction were retained until now for in-flight readers.
            for part in self._written.keys() - set(parts):
                self._written.pop(part).discard()
            self._write(
                range(parts_to_compact[0].start, merge_id + 1),
                self._combined(parts_to_compact),
                manifest,
            )

    def _parts(self) -> list[range]:
        """Return the merge ID range of each part not superseded by compaction, oldest first."""
        all_parts = (
            range(*map(int, folder.name.split("-")[1:]))
            for folder in self._root.children()
        )
        active_parts = []
        for part in sorted(all_parts, key=lambda part: (part.start, -part.stop)):
            if not active_parts or part.start >= active_parts[-1].stop:
                active_parts.append(part)
        return active_parts

    def _folder(self, part: range) -> Folder:
        return self._root / f"merges-{part.start:010d}-{part.stop:010d}"

    def _merged(self, parts: Sequence[range]) -> dict[str, str]:
        return (
            json.loads((self._folder(parts[-1]) / _MANIFEST).read_text())
            if parts
            else {}
        )

    def _combined(self, parts: Sequence[range]) -> DataFrame:
        return self._combine(
            self._spark.read.schema(self._schema).parquet(
                *[str(self._folder(p)) for p in parts]
            )
        )

    def _write(self, part: range, df: DataFrame, manifest: dict[str, str]) -> range:
        def write_part(temp_path: str) -> None:
            df.to(self._schema).write.parquet(temp_path)
            (Folder(self._spark, temp_path) / _MANIFEST).write_text(
                json.dumps(manifest)
            )

        folder = self._folder(part)
        folder.write_atomically(write_part)
        self._written[part] = folder
        return part
