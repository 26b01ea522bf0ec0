"""Streaming jobs that keep book tables up to date."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafline.books import RECORD, RECORD_SCHEMA, parse_book_records, normalize_isbn
from leafline.functions.text import digest
from leafline.functions.utc import HOUR, to_micros
from leafline.operators.columns import trim_strings
from leafline.operators.flatten import check_documents
from leafline.runtime import Scratch
from leafline.sources.appender import IdempotentAppender, read_append_table
from leafline.sources.keyed_table import KeyedTable, latest_per_key
from leafline.sources.tables import read_or_build
from leafline.streaming.runner import StreamOptions, start_stream
from leafline.streaming.state import STREAM_DEDUP_CONF, deduplicate_stream

# By default, Spark applies a watermark one batch late to support chained stateful operators.
_EAGER_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


class CurrentCatalog:
    """Maintains the latest record for each ISBN, ordered by event time.

    Withdrawals are stored as tombstones, so an older message that arrives out of order cannot
    restore the book. The highest version always wins, so late data and replayed batches are safe.
    """

    _SCHEMA = (
        f"isbn string, {RECORD_SCHEMA}, withdrawn boolean, "
        "as_of timestamp, from_feed boolean, partition_id bigint, serial bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._latest = latest_per_key(
            ["isbn"], ["as_of", "from_feed", "partition_id", "serial"]
        )
        self._table = KeyedTable(spark, path, self._SCHEMA, self._latest)

    def seed(self, books: DataFrame) -> None:
        """Seed the table from the publisher's catalog, keeping the most recently updated row per ISBN."""
        seed_df = books.select(
            normalize_isbn("isbn").alias("isbn"),
            "title",
            F.col("author.fname").alias("author_fname"),
            F.col("author.lname").alias("author_lname"),
            F.lit(False).alias("withdrawn"),
            F.col("updated_at").alias("as_of"),
            F.lit(False).alias("from_feed"),
            F.lit(None).cast("bigint").alias("partition_id"),
            F.col("book_id").alias("serial"),
        )
        self._merge(seed_df, "seed")

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Upsert the latest message per ISBN from each micro-batch into the table."""
        changes = parse_book_records(messages, "isbn", "status").select(
            normalize_isbn("isbn").alias("isbn"),
            *RECORD,
            F.col("status").eqNullSafe("withdrawn").alias("withdrawn"),
            F.col("msg_time").alias("as_of"),
            F.lit(True).alias("from_feed"),
            "partition_id",
            F.col("msg_offset").alias("serial"),
        )
        return start_stream(changes, self._merge, options)

    def read(self) -> DataFrame:
        """Return the books that are not withdrawn."""
        return (
            self._table.read()
            .filter(~F.col("withdrawn"))
            .select("isbn", *RECORD, "as_of")
        )

    def _merge(self, changes: DataFrame, token: str) -> None:
        self._table.merge(
            self._latest(changes.filter(F.col("isbn").isNotNull())), token
        )


class UnseenRecords:
    """Collects a feed's trimmed, deduplicated records that are not already in the processed zone."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def start(
        self, messages: DataFrame, history: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        """Start the stream. The first run saves the digests of ``history`` (the processed zone) with the table.

        The state store holds only the digests of streamed records. Each deduplicated batch is materialized
        so that Spark knows its size and can join a small batch without shuffling the history.
        """
        dedup_key = digest(*RECORD)
        append = IdempotentAppender(self._spark, self._path)
        digests = trim_strings(history.select(*RECORD)).select(
            dedup_key.alias("digest")
        )
        seen_df = read_or_build(self._spark, f"{self._path}/_history", digests.distinct)

        def write_batch(batch_df: DataFrame, token: str) -> None:
            with Scratch(batch_df.sparkSession) as scratch:
                new_df = scratch.store(
                    batch_df.select(*RECORD, dedup_key.alias("digest"))
                )
                append(
                    new_df.join(
                        seen_df.join(new_df, "digest", "semi"), "digest", "anti"
                    ).select(*RECORD),
                    token,
                )

        records = trim_strings(parse_book_records(messages).select(*RECORD, "msg_time"))
        return start_stream(
            deduplicate_stream(records, dedup_key, "msg_time", None),
            write_batch,
            options,
            needs=STREAM_DEDUP_CONF,
        )

    def read(self) -> DataFrame:
        return read_append_table(self._spark, self._path, RECORD_SCHEMA)


class WatermarkedRecords:
    """Deduplicates a feed's records within an event-time watermark of ``delay``.

    Messages at least ``delay`` older than the latest in earlier batches are dropped and counted by ``dropped_as_late``.
    """

    def __init__(self, spark: SparkSession, path: str, delay: timedelta = HOUR):
        self._spark = spark
        self._path = path
        self._delay = delay
        agg_exprs = [F.sum("late").alias("late"), F.max("newest_ms").alias("newest_ms")]
        schema = "late bigint, newest_ms bigint"
        self._tally = KeyedTable(
            spark, f"{path}/_tally", schema, lambda df: df.agg(*agg_exprs)
        )

    def start(self, messages: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Append deduplicated records to the table and update the persisted late-message count on each batch."""
        records = parse_book_records(messages).select(*RECORD, "msg_time")
        deduped_df = deduplicate_stream(
            records, digest(*RECORD), "msg_time", self._delay
        ).withColumn("passed", F.lit(True))
        # Spark's late-row metric is lost on restart, so event times bypass the watermark to be counted separately.
        event_times = check_documents(messages, "msg_value", "skip").select(
            "msg_time", F.lit(False).alias("passed")
        )
        append = IdempotentAppender(self._spark, self._path)

        def write_batch(batch_df: DataFrame, token: str) -> None:
            batch_df.persist()
            try:
                append(batch_df.filter("passed").drop("passed"), token)
                self._tally.merge(
                    self._count_late(batch_df.filter("not passed")), token
                )
            finally:
                batch_df.unpersist()

        combined_df = deduped_df.unionByName(event_times, allowMissingColumns=True)
        return start_stream(
            combined_df,
            write_batch,
            options,
            needs=STREAM_DEDUP_CONF | _EAGER_WATERMARK_CONF,
        )

    def read(self) -> DataFrame:
        return read_append_table(
            self._spark, self._path, f"{RECORD_SCHEMA}, msg_time timestamp"
        )

    def dropped_as_late(self) -> int:
        """Return the number of valid messages dropped as late across all runs."""
        return sum(late_count for late_count, _ in self._tally.read().collect())

    def _count_late(self, event_times: DataFrame) -> DataFrame:
        (max_event_time_ms,) = self._tally.read().select("newest_ms").first() or [None]
        watermark = F.lit(max_event_time_ms).cast("bigint") * 1000 - to_micros(
            self._delay
        )
        late_count = F.count_if(F.unix_micros("msg_time") <= watermark)
        return event_times.agg(
            late_count.alias("late"),
            F.max(F.unix_millis("msg_time")).alias("newest_ms"),
        )
