"""A console sink that shows the complete result of each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homefeed.sinks.versions import SnapshotTable


def print_rows(df: DataFrame, max_rows: int | None = None) -> None:
    """Print all rows, or the first `max_rows`, untruncated. Fetches one partition at a time."""
    cells = (F.coalesce(df[name].cast("string"), F.lit("NULL")) for name in df.columns)
    lines_df = df.select(F.concat_ws(" | ", *cells))
    print(" | ".join(df.columns))
    for (line,) in (
        lines_df.toLocalIterator() if max_rows is None else lines_df.take(max_rows)
    ):
        print(line)
    print(flush=True)


class ConsoleView:
    """Writes the complete result of each batch to a table and prints it, newest first.

    Spark's built-in console sink collects every row to the driver to print twenty of them. Here the
    executors write the result, and it is printed incrementally. `max_rows` limits the rows shown.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        max_rows: int | None = None,
    ):
        self._table = SnapshotTable(spark, path, schema)
        self._preview = max_rows

    def write(self, result_df: DataFrame, batch: str) -> None:
        snapshot_dir = self._table.write(result_df, batch)
        print(f"Batch {batch}: the whole result is in {snapshot_dir}")
        snapshot_df = self.read()
        print_rows(snapshot_df.orderBy(snapshot_df[0].desc()), self._preview)

    def read(self) -> DataFrame:
        return self._table.read()
