"""Opening a table folder as a stream, and running a stream until it has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from pointscope.runtime import source_home


def table_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of ``table`` that land in ``folder``, in the order they arrive.

    ``<table>.parquet`` may be one file or a folder of files; with no ``table``, any parquet
    file counts.
    """
    if table:
        path = f"{folder.rstrip('/')}/{table}.parquet"
        whole = spark.read.parquet(path)
        if any(not f.endswith(f"/{table}.parquet") for f in whole.inputFiles()):
            folder, table = path, None
    pattern = f"{table}.parquet" if table else "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_home(spark: SparkSession, name: str, source: str) -> str:
    """Work folder of one stream over one source: its checkpoints and output tables."""
    return source_home(spark, f"streams/{name}", source)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start the stream with an available-now trigger, wait for it to finish, and re-raise
    its failure if it had one."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {checkpoint} failed: {query.exception()}")
