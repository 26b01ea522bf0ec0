"""Replay an archived topic log through a streaming job in its original arrival order."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from leafline.sources.files import Folder
from leafline.sources.topics import ALL_TOPICS, FolderTopic


class Replay:
    """Replays a log into a folder-backed topic, one batch at a time.

    The log is partitioned by batch in a single parallel write, without a shuffle. Each batch is
    delivered by renaming its folder, so all of its files become visible to the stream atomically.
    Use as a context manager to delete the staged log on exit. ``folder`` must not already exist.
    """

    def __init__(
        self,
        log_df: DataFrame,
        folder: str,
        batch_number: Column,
        subscribe: str = ALL_TOPICS,
    ):
        self._root = root = Folder(log_df.sparkSession, folder)
        writer = log_df.withColumn("batch", batch_number).write.partitionBy("batch")
        root.write_atomically(
            lambda staging_dir: writer.parquet(f"{staging_dir}/waiting")
        )
        batch_dirs = {
            int(child.name.removeprefix("batch=")): child
            for child in (root / "waiting").children()
        }
        self._waiting = sorted(batch_dirs.items())
        self._arrived = (root / "topic").create()
        self.topic = FolderTopic(str(self._arrived), subscribe, stamped=True)

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *error: object) -> None:
        self._root.discard()

    def feed(
        self, start_query: Callable[[], StreamingQuery], end_batch: int | None = None
    ) -> StreamingQuery:
        """Start a query, process pending batches up to the optional ``end_batch`` (exclusive), then stop it.

        Query errors propagate to the caller. Subsequent calls resume with the remaining batches.
        """
        self._deliver(end_batch)
        query = start_query()
        try:
            query.processAllAvailable()
            while self._deliver(end_batch):
                query.processAllAvailable()
        finally:
            query.stop()
        return query

    def _deliver(self, end_batch: int | None) -> bool:
        if not self._waiting or (
            end_batch is not None and self._waiting[0][0] >= end_batch
        ):
            return False
        _, batch_dir = self._waiting.pop(0)
        batch_dir.rename(self._arrived / batch_dir.name)
        return True
