"""Publish documents from a batch or streaming DataFrame to a topic, as unkeyed XML or keyed JSON."""

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leafline.operators.encode import is_encodable, encode_rows, build_row_content
from leafline.operators.flatten import convert_to_json
from leafline.settings import require_settings
from leafline.sources.appender import IdempotentAppender, BatchWriter, new_token
from leafline.sources.topics import Topic
from leafline.streaming.runner import StreamOptions, start_stream

logger = logging.getLogger(__name__)

PUBLISH_INTERVAL = timedelta(seconds=10)


def publish_documents(
    documents: DataFrame,
    topic: Topic,
    options: StreamOptions | None = None,
    column: str = "xml_content",
) -> StreamingQuery | None:
    """Publish already serialized documents unchanged, as UTF-8.

    Batch input is published immediately. Streaming input requires ``options`` and returns the running query.
    """
    require_settings(topic=topic)
    send = topic.sender(documents.sparkSession)
    return _write_batch_or_stream(_to_messages(documents, column), send, options)


def publish_rows(
    df: DataFrame,
    topic: Topic,
    root: str,
    rejects: str,
    content: Column | None = None,
    options: StreamOptions | None = None,
) -> StreamingQuery | None:
    """Encode each row as XML and publish it. Rows that cannot be encoded go to the ``rejects`` table."""
    require_settings(topic=topic, root=root, rejects=rejects)
    send = topic.sender(df.sparkSession)
    append_rejects = IdempotentAppender(df.sparkSession, rejects)
    content = build_row_content(df) if content is None else content
    is_valid = is_encodable(df, content)

    def write_batch(batch_df: DataFrame, token: str) -> None:
        reject_metrics = Observation()
        append_rejects(
            batch_df.filter(~is_valid).observe(
                reject_metrics, F.count("*").alias("rows")
            ),
            token,
        )
        if reject_count := reject_metrics.get.get("rows"):
            logger.warning(
                "Set aside %d rows that XML cannot hold in %s", reject_count, rejects
            )
        send(
            _to_messages(
                encode_rows(batch_df.filter(is_valid), root, content), "xml_content"
            ),
            token,
        )

    return _write_batch_or_stream(df, write_batch, options)


def relay_as_json(
    documents: DataFrame,
    topic: Topic,
    rejects: str,
    options: StreamOptions | None = None,
) -> StreamingQuery | None:
    """Publish valid ``xml_content`` as JSON keyed by ``message_id``. Invalid rows go to ``rejects`` with their error."""
    require_settings(topic=topic, rejects=rejects)
    send = topic.sender(documents.sparkSession)
    append_rejects = IdempotentAppender(documents.sparkSession, rejects)
    message_cols = [
        F.col("message_id").cast("string").alias("msg_key"),
        F.col("json").cast("binary").alias("msg_value"),
    ]

    def write_batch(batch_df: DataFrame, token: str) -> None:
        json_df = convert_to_json(batch_df, "xml_content", "mark").persist()
        try:
            append_rejects(json_df.filter("xml_error is not null").drop("json"), token)
            send(json_df.filter("xml_error is null").select(*message_cols), token)
        finally:
            json_df.unpersist()

    return _write_batch_or_stream(documents, write_batch, options)


def _to_messages(documents: DataFrame, column: str) -> DataFrame:
    return documents.select(F.col(column).cast("binary").alias("msg_value"))


def _write_batch_or_stream(
    df: DataFrame, batch_writer: BatchWriter, options: StreamOptions | None
) -> StreamingQuery | None:
    if not df.isStreaming:
        return batch_writer(df, new_token())
    require_settings(checkpoint=options)
    return start_stream(
        df, batch_writer, replace(options, every=options.every or PUBLISH_INTERVAL)
    )
