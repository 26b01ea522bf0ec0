"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

Documents are concatenated into one token stream and split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a slot (its position in training order), and each shard stores a
contiguous slot range at a fixed stride. A trainer reads the shards sequentially and resumes by seeking
to the slot it had reached.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from leafline.functions.names import quoted
from leafline.functions.utc import floor_div
from leafline.llm.arrays import to_list_array, counts_to_offsets, slice_by_text_bytes
from leafline.llm.feistel import FeistelPermutation
from leafline.llm.offsets import deterministic_random, with_offsets
from leafline.llm.pieces import (
    split_into_chunks,
    get_token_id_dtype,
    concat_chunk_ids,
    segment_chunks,
)
from leafline.llm.task_files import create_file, create_output_folder, open_file
from leafline.llm.words import normalize_text
from leafline.runtime import Scratch, eager_shuffle_cleanup

_MANIFEST_FILE = "manifest.json"
_READ_BYTES = 2**22
_TOKENIZED_BYTES = 2**24


@dataclass(frozen=True)
class ShardSet:
    """A directory of token shards. ``tokens`` excludes the EOS padding in the stream's last sequence."""

    folder: str
    tokens: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    key: int

    @classmethod
    def open(cls, folder: str) -> "ShardSet":
        """Load the manifest without a Spark session. It is written last, so only complete sets can be opened."""
        with open_file(f"{folder}/{_MANIFEST_FILE}") as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        """Size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """Permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)

    def path(self, shard_id: int) -> str:
        return f"{self.folder}/shard-{shard_id:08d}.bin"

    def batches(
        self, batch_size: int, start: int = 0, stop: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield slots ``[start, stop)`` as matrices of ``batch_size`` sequences, or fewer at the end of a shard."""
        stop = self.sequences if stop is None else min(stop, self.sequences)
        while start < stop:
            shard_id, slot_in_shard = divmod(start, self.shard_sequences)
            end = min(stop, (shard_id + 1) * self.shard_sequences)
            with open_file(self.path(shard_id)) as file:
                file.seek(slot_in_shard * self.stride)
                for slot in range(start, end, batch_size):
                    count = min(batch_size, end - slot)
                    token_ids = np.frombuffer(
                        file.read(count * self.stride), self.dtype
                    )
                    yield token_ids.reshape(count, self.sequence_length)
            start = end

    def read(self, spark: SparkSession) -> DataFrame:
        """Read one row per ``slot``, with its ``shard``, ``sequence`` index in the stream and raw ``tokens``."""

        def read_shards(
            id_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_id in chain.from_iterable(
                batch["id"].to_pylist() for batch in id_batches
            ):
                slot = shard_id * self.shard_sequences
                for token_ids in self.batches(
                    1 + _READ_BYTES // self.stride, slot, slot + self.shard_sequences
                ):
                    slots = np.arange(slot, slot + len(token_ids))
                    tokens = [row.tobytes() for row in token_ids]
                    columns = [
                        slots,
                        slots // self.shard_sequences,
                        self.order.invert(slots),
                        tokens,
                    ]
                    yield pa.record_batch(
                        columns, ["slot", "shard", "sequence", "tokens"]
                    )
                    slot += len(token_ids)

        shard_ids_df = spark.range(self.shards, numPartitions=max(self.shards, 1))
        return shard_ids_df.mapInArrow(
            read_shards, "slot bigint, shard bigint, sequence bigint, tokens binary"
        )


def write_shards(
    documents: DataFrame,
    model: SentencePieceProcessor,
    folder: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence_length: int = 2048,
    shard_sequences: int = 8192,
    key: int = 0,
    waves: int = 2,
) -> ShardSet:
    """Tokenise each text in full, append an EOS token, and write shards to a new or empty directory.

    The output depends only on the rows and ``key``, not on the cluster or on retries. Shards are written
    in ``waves`` jobs, each of which shuffles only its own tokens and then cleans up its shuffle files.

    A null or empty text produces only the EOS token, and a long text spans as many sequences as needed.
    Every row is written, including those with null or duplicate ids; sort ties are broken by the tokens.
    Other columns are ignored, and empty input produces a manifest with no shards.
    """
    spark = documents.sparkSession
    dtype = get_token_id_dtype(model)
    folder = create_output_folder(spark, folder)
    tokens_df = documents.select(
        quoted(id_column).alias("id"),
        _tokenize_to_bytes(normalize_text(text_column), model).alias("tokens"),
    )
    with Scratch(spark) as scratch:
        tokens_df = tokens_df.withColumn("size", F.length("tokens"))
        stream_df = with_offsets(
            tokens_df,
            "size",
            deterministic_random(F.lit(key), "id", "tokens"),
            ["tokens"],
            scratch,
        )
        total_bytes = stream_df.agg(F.sum("size")).first()[0] or 0
        shard_set = ShardSet(
            folder,
            total_bytes // dtype.itemsize,
            sequence_length,
            shard_sequences,
            dtype.str,
            key,
        )
        padding = np.full(
            -shard_set.tokens % sequence_length, model.eos_id(), dtype
        ).tobytes()
        padded = F.when(
            F.col("offset") + F.col("size") == total_bytes,
            F.concat("tokens", F.lit(padding)),
        )
        segments_df = _split_at_sequence_boundaries(
            stream_df.withColumn("tokens", padded.otherwise(F.col("tokens"))), shard_set
        )
        for shard_ids in np.array_split(np.arange(shard_set.shards), waves):
            if len(shard_ids):
                _write_wave(
                    segments_df, shard_set, range(shard_ids[0], shard_ids[-1] + 1)
                )
    with create_file(f"{folder}/{_MANIFEST_FILE}") as manifest:
        manifest.write(json.dumps(asdict(shard_set), indent=2).encode())
    return shard_set


def _tokenize_to_bytes(text: Column, model: SentencePieceProcessor) -> Column:
    @F.arrow_udf("binary")
    def tokenize(texts: pa.Array) -> pa.Array:
        dtype, packed = get_token_id_dtype(model), []
        for row_slice in slice_by_text_bytes(texts, _TOKENIZED_BYTES):
            chunks, codes, counts = split_into_chunks(texts[row_slice])
            for token_ids in concat_chunk_ids(
                segment_chunks(chunks, model), codes, counts, model.eos_id()
            ):
                buffers = (
                    token_ids.offsets.to_numpy() * dtype.itemsize,
                    token_ids.values.to_numpy().astype(dtype),
                )
                packed.append(
                    pa.Array.from_buffers(
                        pa.binary(), len(token_ids), [None, *map(pa.py_buffer, buffers)]
                    )
                )
        return pa.concat_arrays(packed)

    return tokenize(text)


def _split_at_sequence_boundaries(
    stream_df: DataFrame, shard_set: ShardSet
) -> DataFrame:
    """Split documents at sequence boundaries and assign each segment its sequence's ``slot``."""

    @F.arrow_udf("array<bigint>")
    def assign_slots(sequence_ids: pa.Array) -> pa.Array:
        slots = shard_set.order.apply(sequence_ids.flatten().to_numpy())
        return to_list_array(
            counts_to_offsets(sequence_ids.value_lengths().to_numpy()), slots
        )

    offset, stride = F.col("offset"), shard_set.stride
    sequence_range = F.sequence(
        floor_div(offset, stride), floor_div(offset + F.col("size") - 1, stride)
    )
    # Run the UDF before exploding: Spark buffers whole input rows for a Python UDF, so running it
    # afterwards would buffer a long document once per segment.
    exploded_df = stream_df.select(
        "offset",
        "tokens",
        F.posexplode_outer(assign_slots(sequence_range)).alias("number", "slot"),
    )
    boundary = F.col("number").cast("bigint") * stride - offset % stride
    start = F.greatest(boundary, F.lit(0))
    segment = F.substring(
        "tokens", (start + 1).cast("int"), (boundary + stride - start).cast("int")
    )
    return exploded_df.select("slot", "offset", segment.alias("piece"))


def _write_wave(segments_df: DataFrame, shard_set: ShardSet, shard_ids: range) -> None:
    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            with create_file(shard_set.path(first_batch["shard"][0].as_py())) as file:
                for batch in chain([first_batch], batches):
                    file.writelines(segment.as_buffer() for segment in batch["piece"])
                file_size = file.tell()
            yield pa.record_batch({"size": [file_size]})

    shard = F.col("shard")
    segments_df = segments_df.withColumn(
        "shard", floor_div(F.col("slot"), shard_set.shard_sequences)
    )
    partitioned_df = segments_df.filter(
        shard.between(shard_ids[0], shard_ids[-1])
    ).repartitionById(len(shard_ids), (shard - shard_ids[0]).cast("int"))
    with eager_shuffle_cleanup(segments_df.sparkSession):
        sizes_df = partitioned_df.sortWithinPartitions("slot", "offset").mapInArrow(
            write_partition, "size bigint"
        )
        bytes_written = sizes_df.agg(F.sum("size")).first()[0]
    num_slots = (
        min(shard_ids.stop * shard_set.shard_sequences, shard_set.sequences)
        - shard_ids.start * shard_set.shard_sequences
    )
    if bytes_written != num_slots * shard_set.stride:
        raise OSError(
            f"Shards {shard_ids[0]} to {shard_ids[-1]} got {bytes_written} bytes instead of {num_slots * shard_set.stride}"
        )
