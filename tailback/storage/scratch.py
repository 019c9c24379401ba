"""Temporary storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Row, SparkSession

from tailback.storage.filesystem import NewFolder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[NewFolder] | None] = ContextVar("scratch scope", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder accessible to all executors and return its path.

    It is deleted when the innermost :func:`scratch_scope` ends, or otherwise at application exit.
    """
    folder = NewFolder(spark, _get_shared_root(spark), f"tailback-{purpose}")
    folder.remove_at_exit()
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created in this context and delete them on exit."""
    scope_folders: list[NewFolder] = []
    try:
        with _use_scope(scope_folders):
            yield
    finally:
        for folder in scope_folders:
            folder.remove()


def frees_scratch[**P](compute: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to :func:`materialize` its result and delete its intermediate data."""

    @wraps(compute)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_scope = _scope.get()
        with scratch_scope():
            result_df = compute(*args, **kwargs)
            with _use_scope(caller_scope):
                return materialize(result_df)

    return wrapper


def materialize(df: DataFrame, split_bytes: int | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so later steps survive executor loss.

    Parquet is used rather than ``checkpoint()`` because it supports column pruning and gives Spark
    size statistics for join planning. ``split_bytes`` sets the row group size so readers can split
    each file, which balances expensive downstream work when only a few tasks wrote the data.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    options = {"parquet.block.size": split_bytes} if split_bytes else {}
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def materialize_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
    """Return the result of :func:`materialize` and a row of named aggregates computed over it."""
    df = materialize(df)
    return df, df.agg(*[metric.alias(name) for name, metric in metrics.items()]).first()


@contextmanager
def _use_scope(scope: list[NewFolder] | None) -> Iterator[None]:
    token = _scope.set(scope)
    try:
        yield
    finally:
        _scope.reset(token)


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")
