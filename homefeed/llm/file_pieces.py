"""Stream files of any size into tasks as bytes, from any file system that Spark can read.

Spark's binary file reader loads a whole file as one value, which fails at 2 GiB. Its text reader
streams and leaves the bytes unchanged. Hadoop's passthrough codec stops that reader from
decompressing or splitting a file, so a single task receives all of its chunks in order.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm.batches import iter_group_slices


def read_file_chunks(
    spark: SparkSession, path: str, extension: str, delimiter: str
) -> DataFrame:
    """Read files with `extension` under `path` as chunks ending in the ASCII byte `delimiter`.

    Call `mapInArrow` directly on the result, and pass its batches to `iter_files`.
    """
    options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": extension,
        # The same option, under the key used by Spark's bundled shaded Hadoop client.
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": extension,
    }
    chunks = spark.read.options(**options).text(
        path,
        lineSep=delimiter,
        pathGlobFilter=f"*{extension}",
        recursiveFileLookup=True,
    )
    return chunks.select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.concat("value", F.lit(delimiter)).cast("binary").alias("piece"),
    )


def iter_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each file's path and content stream. Advancing to the next file invalidates the stream."""
    for file_batches in iter_group_slices(batches, "file_path"):
        first = next(file_batches)
        file_size = first["file_size"][0].as_py()
        yield first["file_path"][0].as_py(), _iter_content(
            chain([first], file_batches), file_size
        )


def _iter_content(
    batches: Iterable[pa.RecordBatch], remaining_bytes: int
) -> Iterator[bytes]:
    """Yield content up to the file's size, dropping any extra delimiter added to the last chunk."""
    for batch in batches:
        content = b"".join(batch["piece"].to_numpy(zero_copy_only=False))[
            :remaining_bytes
        ]
        remaining_bytes -= len(content)
        yield content
