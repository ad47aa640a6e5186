"""The search index of rollup documents, backed by Elasticsearch or a Parquet table."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.numbers import finite_or_null
from homefeed.functions.times import utc_day
from homefeed.operators.grouping import last_per_key
from homefeed.schema import MEASURE_SCHEMA, TIME_WINDOW_TYPE
from homefeed.sinks.tiers import TieredTable

_STORED_SCHEMA = (
    f"doc_id string, time_window {TIME_WINDOW_TYPE}, city string, {MEASURE_SCHEMA}, "
    "source string, revision bigint, day date"
)


class Index(Protocol):
    def upsert(self, documents_df: DataFrame, batch: str | None = None) -> None:
        """Upsert documents by `doc_id`, creating the index if it does not exist."""

    def window(self) -> timedelta | None:
        """Return the duration of the indexed windows, or None if empty or unknown."""


class FolderIndex:
    """An index stored as Parquet, partitioned by day. `revision` counts writes per document.

    Closed windows are final, so most batches contain only new IDs and just append a file. A batch
    reads only the partitions it affects, and small files are compacted as they accumulate.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = TieredTable(
            spark, path, _STORED_SCHEMA, "day", "doc_id", _get_latest_by_id
        )

    def upsert(self, documents_df: DataFrame, batch: str | None = None) -> None:
        metadata = {
            "revision": F.lit(1).cast("bigint"),
            "day": utc_day("time_window.start_at"),
        }
        self._table.upsert(documents_df.withColumns(metadata))

    def read(self) -> DataFrame:
        return self._table.read().drop("day")

    def window(self) -> timedelta | None:
        documents_df = self._table.some_rows()
        if documents_df is None:
            return None
        duration = F.unix_micros("time_window.end_at") - F.unix_micros(
            "time_window.start_at"
        )
        row = documents_df.select(duration.alias("length")).dropna().first()
        return timedelta(microseconds=row[0]) if row else None


def _get_latest_by_id(versions: DataFrame) -> DataFrame:
    value_cols = [
        name for name in versions.columns if name not in ("doc_id", "revision", "tier")
    ]
    agg_exprs = [F.sum("revision").alias("revision"), F.max("tier").alias("tier")]
    return last_per_key(
        versions, ["doc_id"], [F.col("tier").isNull()], value_cols, agg_exprs
    )


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index. Requires the elasticsearch-spark connector on the classpath."""

    nodes: str
    name: str
    extra_options: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {
            "es.nodes": self.nodes,
            "es.nodes.wan.only": "true",
            "es.resource": self.name,
            "es.index.auto.create": "true",
            "es.mapping.id": "doc_id",
            "es.write.operation": "index",
            **self.extra_options,
        }

    def upsert(self, documents_df: DataFrame, batch: str | None = None) -> None:
        # Elasticsearch rejects NaN and infinity, and one non-finite price must not fail the job.
        clean_df = documents_df.withColumn(
            "average_price", finite_or_null(F.col("average_price"))
        )
        clean_df.write.format("org.elasticsearch.spark.sql").options(
            **self.options()
        ).save(mode="append")

    def window(self) -> None:
        """Return None: this sink is write-only, so the window duration is unknown."""


def open_index(spark: SparkSession, uri: str) -> SearchIndex | FolderIndex:
    """Open `es://host:port[,host:port]/index` in Elasticsearch, or any other URI as a directory.

    An `es://` URI may end in `?option=value&...` for the connector, such as `es.net.ssl=true`.
    """
    parts = urlsplit(uri)
    if parts.scheme != "es":
        return FolderIndex(spark, uri)
    if not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected es://host:port/index, not {uri!r}")
    return SearchIndex(
        parts.netloc, parts.path.strip("/"), dict(parse_qsl(parts.query))
    )
