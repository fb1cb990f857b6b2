"""Write Parquet part files directly from Arrow batches within Spark tasks.

Spark's built-in writer converts each batch to rows and then back to columns, one value at a time. With hundreds of
columns, that conversion takes several times as long as computing them.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from panelkit.runtime import BatchFunction
from panelkit.sources import files

_LOCAL_FILE_SCHEME = "file:"
_ARROW_CODECS = {
    "snappy": "snappy",
    "gzip": "gzip",
    "zstd": "zstd",
    "none": "none",
    "uncompressed": "none",
}
_ROW_GROUP_BYTES = 64 << 20


def _get_arrow_codec(spark: SparkSession) -> str | None:
    return _ARROW_CODECS.get(
        spark.conf.get("spark.sql.parquet.compression.codec").lower()
    )


def can_write(spark: SparkSession, directory: str) -> bool:
    """Return whether Arrow supports the session's codec and the path is local. Other stores need Spark connectors."""
    return _get_arrow_codec(spark) is not None and files.qualify_path(
        spark, directory
    ).startswith(_LOCAL_FILE_SCHEME)


def _iter_row_groups(
    batches: Iterator[pa.RecordBatch], size: int = _ROW_GROUP_BYTES
) -> Iterator[pa.Table]:
    """Buffer batches and yield them as a table whenever they reach ``size`` bytes, then flush the remainder."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _open_part_writer(path: str, schema: pa.Schema, codec: str) -> pq.ParquetWriter:
    # Floating-point values rarely repeat, so dictionary encoding them would cost time and save little space.
    dictionary_cols = [
        field.name for field in schema if not pa.types.is_floating(field.type)
    ]
    return pq.ParquetWriter(
        path,
        schema,
        compression=codec,
        use_dictionary=dictionary_cols,
        store_schema=False,
    )


def append_part_files(
    df: DataFrame, batch_fn: BatchFunction, target_dir: str, staging_root: str
) -> None:
    """Apply ``batch_fn`` to each partition and append its output as one file to the existing ``target_dir``.

    Tasks write with the session's codec to a new directory under ``staging_root``, which must be on the same file
    system. Only files from task attempts that Spark accepts are moved to the target, so failed or duplicate attempts
    add no rows.
    """
    spark = df.sparkSession
    codec = _get_arrow_codec(df.sparkSession)
    with files.own_folder(spark, staging_root) as staging_dir:
        local_dir = files.qualify_path(spark, staging_dir).removeprefix(
            _LOCAL_FILE_SCHEME
        )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_name = (
                f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.parquet"
            )
            writer = None
            with ExitStack() as stack:
                for row_group in _iter_row_groups(batch_fn(batches)):
                    writer = writer or stack.enter_context(
                        _open_part_writer(
                            f"{local_dir}/{file_name}", row_group.schema, codec
                        )
                    )
                    writer.write_table(row_group)
            if writer:
                yield pa.record_batch({"name": [file_name]})

        for (file_name,) in df.mapInArrow(write_partition, "name string").collect():
            files.move(spark, f"{staging_dir}/{file_name}", f"{target_dir}/{file_name}")
