"""Spark runtime utilities for jobs: shared scratch space and scoped session settings."""

import itertools
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from leafline.sources.files import Folder

_MAX_THREADS = 8


class Scratch:
    """A new folder under ``spark.checkpoint.dir`` for intermediate tables.

    It is removed at the end of a ``with`` block, or else when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.folder = Folder(spark, _get_checkpoint_dir(spark)).create_temporary(
            "leafline"
        )
        self._numbers = itertools.count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.folder.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame by writing it to Parquet and reading it back.

        This avoids recomputation, survives executor loss, and lets Spark plan downstream steps using the
        table's actual size instead of an estimate.
        """
        path = str(self.folder / f"table-{next(self._numbers)}")
        with eager_shuffle_cleanup(df.sparkSession):
            df.write.parquet(path, compression="zstd")
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def store_measured(
        self, df: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict]:
        """Like ``store``, but also return aggregate metrics observed during the write."""
        observation = Observation()
        stored_df = self.store(
            df.observe(
                observation, *[expr.alias(name) for name, expr in metrics.items()]
            )
        )
        return stored_df, observation.get


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir``, which is removed when the application ends."""
    return str(Scratch(spark).folder)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch space for the lifetime of the application."""
    return Scratch(df.sparkSession).store(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, but also return aggregate metrics observed during the write."""
    return Scratch(df.sparkSession).store_measured(df, **metrics)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Within a ``with`` block, delete each query's shuffle files when it ends instead of waiting for garbage collection."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def map_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent file listings or Spark jobs in a thread pool, and return the results in input order."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        # Each item gets its own copy of the caller's local properties, because Spark mutates them while a query runs.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leafline-"))
    return sc.getCheckpointDir()
