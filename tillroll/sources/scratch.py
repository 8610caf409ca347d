"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_FOLDER_OF: WeakKeyDictionary[DataFrame, files.ManagedFolder] = WeakKeyDictionary()
_STEPS: ContextVar[list[files.ManagedFolder]] = ContextVar(
    "folders of the running job's steps"
)

Arguments = ParamSpec("Arguments")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def _create_managed_folder(spark: SparkSession) -> files.ManagedFolder:
    folder = files.ManagedFolder(spark, shared_folder(spark), "tillroll")
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder below ``spark.checkpoint.dir`` that lasts until the application ends."""
    return _create_managed_folder(spark).uri


def create_scratch_location(spark: SparkSession, name: str) -> str:
    """Create a scratch folder and return an unused URI inside it for one table or file."""
    return files.join_uri(create_scratch_folder(spark), name)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads the stored copy.

    Use this for results that are read more than once, or to truncate lineage in loops. Unlike a
    cache, the copy survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = _create_managed_folder(spark)
    _STEPS.get([]).append(folder)
    location = files.join_uri(folder.uri, "rows")
    rows.write.parquet(location)
    materialized_df = spark.read.schema(rows.schema).parquet(location)
    _FOLDER_OF[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results, which must not be read afterwards."""
    for df in dfs:
        _FOLDER_OF.pop(df).remove()


def materialized(job: Callable[Arguments, DataFrame]) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialize its result and then delete its materialized intermediates."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        intermediate_folders: list[files.ManagedFolder] = []
        token = _STEPS.set(intermediate_folders)
        try:
            df = job(*args, **kwargs)
        finally:
            _STEPS.reset(token)
        result = materialize(df)
        for folder in intermediate_folders:
            folder.remove()
        return result

    return wrapper
