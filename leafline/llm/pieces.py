"""SentencePiece encoding and decoding. Encoding segments each distinct word in the corpus only once.

A chunk is a word with its leading whitespace markers. As long as no piece in the model crosses a chunk
boundary, a text's token ids are the concatenation of its chunks' ids. Encoding has three steps:

1. Dictionary-encode each block of texts into its distinct chunks and one code per position.
2. Shuffle the chunks by hash. Each hash bucket deduplicates its partition of the corpus's chunks,
   segments them, and returns the token ids to every block that requested them.
3. Join the responses to their blocks and reassemble the token ids in position order.

A frequent word is sent only once per block, so there are no hot keys. A block's chunks for each bucket
are packed into one compressed row, which keeps the total shuffle size below the size of the texts.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema
from sentencepiece import SentencePieceProcessor

from leafline.functions.names import quoted
from leafline.llm.arrays import (
    split_before_delimiters,
    to_list_array,
    counts_to_offsets,
    slice_by_size,
    slice_by_text_bytes,
)
from leafline.llm.words import normalize_text
from leafline.runtime import Scratch, get_shuffle_partitions

_SPACE_MARKER = "▁"
_SPACE_MASK = np.arange(256) == ord(" ")
# This byte never occurs in valid UTF-8.
_CHUNK_SEPARATOR = b"\xff"
_ITEMS_PER_BATCH = 2**18
# Each bucket must fit in one task's memory; its chunks take up only a fraction of this input size.
_TEXT_BYTES_PER_BUCKET = 2**28


def load_piece_model(path: str) -> SentencePieceProcessor:
    """Load a SentencePiece model, rejecting it if chunk-wise encoding would change the token ids."""
    model = SentencePieceProcessor(model_file=path)
    if any(
        re.search(f"[^{_SPACE_MARKER}]{_SPACE_MARKER}", model.id_to_piece(piece_id))
        for piece_id in range(model.vocab_size())
    ):
        raise ValueError(f"{path} has pieces that cross white space")
    probe = " A  ﬁ\téé\n "
    if model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER):
        raise ValueError(
            f"{path} must add a leading marker and otherwise leave texts as they are"
        )
    if model.eos_id() < 0:
        raise ValueError(f"{path} has no end id")
    return model


def encode_pieces(
    documents: DataFrame,
    model: SentencePieceProcessor,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 2**25,
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's document id and ``ids``, the token ids of its full text followed by the EOS id.

    With ``round_trip``, also add ``decoded``, which matches ``decode_pieces`` but avoids a second Python worker per task.

    Null and empty texts encode to just the EOS id. Document ids are passed through, so rows with null or
    duplicate ids are preserved. A text larger than ``block_bytes`` gets its own block. Other columns
    are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    total_bytes = (
        documents.agg(F.sum(F.octet_length(quoted(text_column)))).first()[0] or 0
    )
    scratch = Scratch(spark)
    num_buckets = max(
        get_shuffle_partitions(spark), total_bytes // _TEXT_BYTES_PER_BUCKET
    )
    texts = documents.select(
        quoted(id_column).alias("id"),
        normalize_text(text_column).alias("text"),
        F.monotonically_increasing_id().alias("row"),
    )
    id_type = texts.schema["id"].dataType
    layout_type = StructType.fromDDL(
        "counts array<bigint>, codes binary, buckets binary"
    ).add("ids", ArrayType(id_type))
    schema = StructType.fromDDL(
        "kind string, block bigint, bucket int, chunks binary"
    ).add("layout", layout_type)

    def split_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_text_bytes(batch["text"], block_bytes):
                yield pa.RecordBatch.from_pylist(
                    list(_split_block(batch[row_slice], num_buckets)),
                    to_arrow_schema(schema),
                )
                pa.default_memory_pool().release_unused()

    def assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for layout, block_responses in zip(batch["layout"], batch["answers"]):
                for rows in _assemble_block(
                    layout, block_responses.as_py() or [], model
                ):
                    yield (
                        rows.append_column("decoded", _decode(rows["ids"], model))
                        if round_trip
                        else rows
                    )
                pa.default_memory_pool().release_unused()

    # Block boundaries depend on nondeterministic batching, so materialize the blocks before using them.
    blocks_dir = scratch.folder / "blocks"
    texts.mapInArrow(split_blocks, schema).write.partitionBy("kind").parquet(
        str(blocks_dir)
    )
    blocks = spark.read.schema(schema).parquet(str(blocks_dir))
    requests = (
        blocks.where("kind = 'request'")
        .select("block", "bucket", "chunks")
        .groupBy("bucket")
    )
    responses = requests.applyInArrow(
        lambda group: _encode_bucket(group, model),
        "block bigint, bucket int, ids binary",
    )
    responses = scratch.store(responses)
    (blocks_dir / "kind=request").discard()
    responses = responses.groupBy("block").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "ids"))).ids.alias("answers")
    )
    joined = (
        blocks.where("kind = 'layout'")
        .select("block", "layout")
        .join(responses.hint("merge"), "block", "left")
    )
    output_fields = StructType.fromDDL(
        "ids array<int>, decoded string" if round_trip else "ids array<int>"
    )
    encoded = joined.mapInArrow(
        assemble_blocks, StructType([StructField("id", id_type), *output_fields])
    )
    return encoded.toDF(id_column, *output_fields.names)


def decode_pieces(ids: Column, model: SentencePieceProcessor) -> Column:
    """Decode an array of token ids to text. Control tokens produce no output, and null input returns null."""

    @F.arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        return _decode(sequences, model)

    return decode(ids)


def get_token_id_dtype(model: SentencePieceProcessor) -> np.dtype:
    """Return the smallest little-endian dtype, uint16 or uint32, that fits every token id."""
    return np.dtype("<u2" if model.vocab_size() <= 2**16 else "<u4")


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct chunks (markers as spaces), the dictionary code per position, and the chunk count per text."""
    parts, counts = [], []
    for row_slice in slice_by_text_bytes(texts):
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts[row_slice], _SPACE_MARKER, " "), 0, 0, " "
        )
        chunks, batch_counts = split_before_delimiters(
            pc.if_else(pc.equal(texts[row_slice], ""), texts[row_slice], prefixed),
            _SPACE_MASK,
        )
        parts.append(chunks.cast(pa.binary()).dictionary_encode())
        counts.append(batch_counts)
    chunks = pa.concat_arrays(parts)
    return chunks.dictionary, chunks.indices.to_numpy(), np.concatenate(counts)


def segment_chunks(chunks: pa.Array, model: SentencePieceProcessor) -> pa.ListArray:
    """Return the token ids of each chunk."""
    # The model adds the leading marker back itself, except for empty input.
    marker_only_ids = [model.piece_to_id(_SPACE_MARKER)]
    segmented = [pa.array([], pa.list_(pa.int32()))]
    for row_slice in slice_by_text_bytes(chunks, _ITEMS_PER_BATCH):
        unprefixed = (
            pc.binary_slice(chunks[row_slice], 1, 2**31)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        token_ids = [
            ids or marker_only_ids for ids in model.encode(unprefixed, num_threads=1)
        ]
        segmented.append(pa.array(token_ids, pa.list_(pa.int32())))
    return pa.concat_arrays(segmented)


def concat_chunk_ids(
    chunk_ids: pa.ListArray, codes: np.ndarray, counts: np.ndarray, eos_id: int
) -> Iterator[pa.ListArray]:
    """Concatenate the token ids of each text's chunks, append ``eos_id``, and yield the results in bounded batches."""
    lookup_table = pa.concat_arrays([chunk_ids, pa.array([[eos_id]], chunk_ids.type)])
    offsets = counts_to_offsets(counts)
    for row_slice in slice_by_size(counts, _ITEMS_PER_BATCH):
        codes_with_eos = np.insert(
            codes[offsets[row_slice.start] : offsets[row_slice.stop]],
            np.cumsum(counts[row_slice]),
            len(chunk_ids),
        )
        token_ids = lookup_table.take(codes_with_eos)
        yield to_list_array(
            token_ids.offsets.to_numpy()[counts_to_offsets(counts[row_slice] + 1)],
            token_ids.values,
        )


def _decode(sequences: pa.ListArray, model: SentencePieceProcessor) -> pa.Array:
    texts = (
        (
            model.decode(ids.values.drop_null().to_numpy().tolist())
            if ids.is_valid
            else None
        )
        for ids in sequences
    )
    return pa.array(texts, pa.string(), size=len(sequences))


def _split_block(batch: pa.RecordBatch, num_buckets: int) -> Iterator[dict]:
    """Yield a block's layout record, then one request record for each bucket its chunks hash to."""
    block_id = batch["row"][0].as_py()
    chunks, codes, counts = split_into_chunks(batch["text"])
    chunks = chunks.to_numpy(zero_copy_only=False)
    buckets = (
        np.fromiter(map(xxhash.xxh32_intdigest, chunks), np.uint32, len(chunks))
        % num_buckets
    )
    # Assign the smallest codes to the most frequent chunks to improve compression.
    order = np.lexsort([buckets, -np.bincount(codes)])
    chunks = chunks[order]
    buckets = buckets[order]
    codes = np.argsort(order).astype(np.uint32)[codes]
    layout = {
        "ids": batch["id"].to_pylist(),
        "counts": counts,
        "codes": _compress_ints(codes),
        "buckets": _compress_ints(buckets),
    }
    yield {"kind": "layout", "block": block_id, "layout": layout}
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    for bucket, bucket_chunks in zip(
        bucket_ids.tolist(),
        np.split(chunks[np.argsort(buckets, kind="stable")], np.cumsum(sizes)),
    ):
        payload = zstandard.compress(_CHUNK_SEPARATOR.join(bucket_chunks))
        yield {
            "kind": "request",
            "block": block_id,
            "bucket": bucket,
            "chunks": payload,
        }


def _encode_bucket(requests: pa.Table, model: SentencePieceProcessor) -> pa.Table:
    """Segment a bucket's distinct chunks and return each request's token ids, with an EOS id after each chunk."""
    payloads = pa.array(
        [zstandard.decompress(payload.as_py()) for payload in requests["chunks"]],
        pa.large_binary(),
    )
    chunks = pc.split_pattern(payloads, _CHUNK_SEPARATOR)
    dict_array = chunks.values.dictionary_encode()
    ids = segment_chunks(dict_array.dictionary, model)
    offsets = ids.offsets.to_numpy()
    ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], model.eos_id()).astype(
        get_token_id_dtype(model)
    )
    ids_with_eos = to_list_array(offsets + np.arange(len(offsets)), ids_with_eos)
    ids_per_request = (
        ids_with_eos.take(codes.values).values.to_numpy()
        for codes in to_list_array(chunks.offsets.to_numpy(), dict_array.indices)
    )
    responses = pa.array(
        [zstandard.compress(token_ids.tobytes()) for token_ids in ids_per_request],
        pa.binary(),
    )
    return requests.select(["block", "bucket"]).append_column("ids", responses)


def _assemble_block(
    layout: pa.StructScalar, responses: list[bytes], model: SentencePieceProcessor
) -> Iterator[pa.RecordBatch]:
    flat_ids = np.frombuffer(
        b"".join(map(zstandard.decompress, responses)), get_token_id_dtype(model)
    ).astype(np.int32)
    eos_positions = np.flatnonzero(flat_ids == model.eos_id())
    ids_by_bucket = to_list_array(
        np.append(0, eos_positions - np.arange(len(eos_positions))),
        np.delete(flat_ids, eos_positions),
    )
    chunk_ids = ids_by_bucket.take(
        np.argsort(
            np.argsort(_decompress_ints(layout["buckets"].as_py()), kind="stable")
        )
    )
    row_offset = 0
    codes = _decompress_ints(layout["codes"].as_py())
    counts = layout["counts"].values.to_numpy()
    for ids in concat_chunk_ids(chunk_ids, codes, counts, model.eos_id()):
        yield pa.record_batch(
            {"id": layout["ids"].values.slice(row_offset, len(ids)), "ids": ids}
        )
        row_offset += len(ids)


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers before compressing them, since their high bytes are mostly zero."""
    return zstandard.compress(
        values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(4, -1)
        .T.flatten()
        .view("<u4")
    )
