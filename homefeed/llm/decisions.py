"""Apply an operator's keep, drop or replicate decisions to the source documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.llm.text import text_hash
from homefeed.operators.joins import broadcast_if_small
from homefeed.storage import materialize


def apply(
    docs: DataFrame,
    decisions: DataFrame,
    copies: Column,
    over_repeats: Callable[[Column], Column] = F.sum,
) -> DataFrame:
    """Return each row of `docs` unchanged, `copies` times, as evaluated on its `decisions` row.

    Rows with the same id and text, nulls included, share a join key. `over_repeats` aggregates
    their copy counts; if the result differs from their row count, the minimum row is used for
    every copy.

    Only documents whose count changes are matched in the join. If their keys are small enough to
    broadcast, no text is shuffled.
    """
    changes = materialize(
        decisions.groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(
            F.count("*").alias("n_rows"),
            over_repeats(copies.cast("int")).alias("copies"),
        )
        .filter(F.col("copies") != F.col("n_rows")),
        "changes",
    )
    keyed = docs.select(
        F.struct("doc_id", text_hash()).alias("key"), F.struct("*").alias("row")
    )
    joined = keyed.join(broadcast_if_small(changes), "key", "left")
    n_copies = F.coalesce("copies", F.lit(1)).cast("int")

    is_duplicate = F.coalesce(F.col("n_rows") > 1, F.lit(False))
    selected = joined.filter(~is_duplicate).select("row", "copies")
    if not changes.filter(is_duplicate & (n_copies > 0)).isEmpty():
        deduped = (
            joined.filter(is_duplicate)
            .groupBy("key", "copies")
            .agg(F.min("row").alias("row"))
        )
        selected = selected.unionByName(deduped.drop("key"))
    return selected.select("row", F.explode(F.array_repeat(F.lit(0), n_copies))).select(
        "row.*"
    )
