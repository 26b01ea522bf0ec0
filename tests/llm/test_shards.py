import random
from pathlib import Path

import numpy as np
import pytest

from leafline.llm import plans
from leafline.llm.feistel import FeistelPermutation
from leafline.llm.shards import ShardSet, write_shards
from leafline.llm.task_files import create_file
from leafline.runtime import session_settings
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_words
from tests.support.tables import assert_same_rows, collect_rows

RNG = random.Random(7)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(random_words(RNG, size)) for size in [*range(60), 9_000]),
]
ROWS = [*enumerate(TEXTS), (4, "one"), (4, "other"), (None, "nameless")]
SMALL_SHARD_OPTIONS = {"sequence_length": 37, "shard_sequences": 150}


def read_shard_bytes(shards):
    return [
        Path(shards.path(shard_id).removeprefix("file:")).read_bytes()
        for shard_id in range(shards.shards)
    ]


@pytest.fixture(scope="module")
def shards(spark, model, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("shards") / "with space")
    write_shards(documents(spark, ROWS), model, output_dir, **SMALL_SHARD_OPTIONS)
    return ShardSet.open(output_dir)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective(size):
    permutation = FeistelPermutation(size, key=-3)
    slots = permutation.apply(np.arange(size))
    assert sorted(slots) == list(range(size)) == list(permutation.invert(slots))
    with pytest.raises(ValueError):
        permutation.apply(np.array([size]))


def test_large_permutation_is_uncorrelated_across_keys_and_indexes():
    indexes = np.arange(20_000)
    first, second = (
        FeistelPermutation(3 * 10**12, key).apply(indexes) for key in (0, 1)
    )
    assert (
        np.abs(
            np.corrcoef([indexes, first, second, np.roll(first, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_unshuffling_recovers_all_documents(shards, model):
    shuffled_sequences = np.vstack(list(shards.batches(64)))
    stream = shuffled_sequences[shards.order.apply(np.arange(shards.sequences))].ravel()
    assert shards.shards > 3 and set(stream[shards.tokens :]) <= {model.eos_id()}
    end_offsets = np.flatnonzero(stream[: shards.tokens] == model.eos_id()) + 1
    expected = [model.encode(text or "", add_eos=True) for _, text in ROWS]
    assert_same_rows(
        [ids.tolist() for ids in np.split(stream, end_offsets)[:-1]], expected
    )
    assert {len(data) for data in read_shard_bytes(shards)[:-1]} == {150 * 37 * 2}


def test_reading_resumes_at_any_slot(spark, shards):
    all_bytes = b"".join(read_shard_bytes(shards))
    for start in (0, 1, 149, 150, 333, shards.sequences):
        assert (
            b"".join(batch.tobytes() for batch in shards.batches(7, start))
            == all_bytes[start * shards.stride :]
        )
    assert (
        b"".join(
            tokens
            for (tokens,) in collect_rows(
                shards.read(spark).orderBy("slot").select("tokens")
            )
        )
        == all_bytes
    )


def test_shard_bytes_depend_on_permutation_key_but_not_partitioning(
    spark, model, shards, tmp_path
):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert read_shard_bytes(
            write_shards(
                docs, model, str(tmp_path / "same"), **SMALL_SHARD_OPTIONS, waves=1
            )
        ) == read_shard_bytes(shards)
    assert read_shard_bytes(
        write_shards(docs, model, str(tmp_path / "other"), **SMALL_SHARD_OPTIONS, key=1)
    ) != read_shard_bytes(shards)


def test_long_document_is_not_copied_per_sequence(spark, model, tmp_path):
    shards = write_shards(
        documents(spark, [(1, "a " * 2_000_000)]),
        model,
        str(tmp_path),
        sequence_length=512,
    )
    assert (
        sum((batch == model.piece_to_id("▁a")).sum() for batch in shards.batches(1_000))
        == 2_000_000
    )


def test_empty_input_writes_manifest_and_overwrite_is_rejected(spark, model, tmp_path):
    assert (
        write_shards(documents(spark, []), model, str(tmp_path)).read(spark).isEmpty()
    )
    assert list(ShardSet.open(str(tmp_path)).batches(1)) == []
    with pytest.raises(FileExistsError):
        write_shards(documents(spark, []), model, str(tmp_path))


def test_create_file_is_atomic_on_task_failure_and_idempotent_on_retry(tmp_path):
    with pytest.raises(OSError), create_file(f"file://{tmp_path}/shard") as file:
        file.write(b"half")
        raise OSError("lost")
    assert not list(tmp_path.glob("[!_]*"))
    for _ in range(2):
        with create_file(f"{tmp_path}/shard") as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.glob("[!_]*")] == [b"whole"]


def test_training_shards_plan_shuffles_sequences_and_preserves_token_count(
    corpus, model
):
    schema = "slot bigint, shard bigint, byte_offset bigint, sequence bigint, n_tokens bigint, tokens_sha256 string"
    slots, _, _, sequences, token_counts, _ = zip(
        *corpus.run(plans.training_shards, schema)
    )
    assert (
        sorted(slots) == sorted(sequences) == list(range(len(slots)))
        and slots != sequences
    )
    assert sum(token_counts) == sum(
        len(model.encode(row.text or "")) + 1 for row in corpus.rows("documents")
    )
