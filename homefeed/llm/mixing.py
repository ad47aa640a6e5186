"""Mix sources according to target weights using a low-discrepancy schedule.

Each source is read as a stream of words, with its documents shuffled each epoch, until it reaches
its target. The stream is split into fixed-size blocks. Slot i is assigned to a source by looking up
the i-th van der Corput point in the cumulative block counts, and a source's k-th slot holds its
k-th block. This preserves the source proportions in every range of slots as well as overall.
"""

from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.numbers import floor_div
from homefeed.llm.text import text_hash, sanitise_text, word_count, words
from homefeed.operators.joins import broadcast_if_small, join_lookup, join_salted
from homefeed.operators.running import (
    count_before,
    sum_before,
    with_running_aggregates_by_rank,
)
from homefeed.storage import materialize

Weights = Mapping[str | None, float] | Sequence[float]


class Mix(NamedTuple):
    """`documents` has one row per input row: `doc_id`, `size`, `source_size`, `target`, `taken`,
    `source`, `text_hash`, the `slots` containing its words, and `readings`, which lists the
    starting `slot` and `place` and the number of words sampled (`n_words`) for each epoch.

    `pieces` has one row per document span within a block: `slot`, `place` (offset in the block),
    `doc_id`, `text_hash`, `epoch`, `first_word` (zero-based) and `n_words`. Slots define the block
    order and are not consecutive.
    """

    documents: DataFrame
    pieces: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Sample `volume` times the word count of `docs`, allocated across sources by `weights`.

    `weights` is either a mapping from source to weight (default 0), or a list that is cycled over
    the sorted sources, nulls last. Each source is capped at `max_epochs` epochs, and any shortfall
    is redistributed to the others by weight. Each source supplies its exact target word count, so
    only its last block can be partial. The result is deterministic for a given input and `seed`.

    A null source is treated as its own source. Null or blank texts have size 0 and are never
    sampled; long texts span multiple blocks. Duplicate rows and rows with null ids are counted
    separately. Empty input gives empty output. Single-partition steps see only one row per source.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            text_hash(),
            F.struct("source").alias("origin"),
            word_count(sanitise_text()).alias("size"),
            F.monotonically_increasing_id().alias("record"),
        ),
        "sizes",
    )
    targets = _allocate_targets(doc_sizes, weights, volume, max_epochs)
    sources = materialize(_with_blocks(targets, max_epochs, block_words), "sources")
    docs_with_quotas = join_lookup(doc_sizes, sources, ["origin"], "record")
    spans = _split_into_blocks(docs_with_quotas, block_words, seed).join(
        _ranked_slots(sources), ["source_no", "block"]
    )
    sample = F.struct("slot", "place", F.col("words_read").alias("n_words"))
    doc_schedules = spans.groupBy("record").agg(
        F.sum("n_words").alias("taken"),
        F.sort_array(F.collect_set("slot")).alias("slots"),
        F.sort_array(F.collect_list(F.when(F.col("first_word") == 0, sample))).alias(
            "readings"
        ),
    )
    documents = docs_with_quotas.join(doc_schedules, "record", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "origin.source",
        "text_hash",
        *(F.coalesce(name, F.array()).alias(name) for name in ("slots", "readings")),
    )
    columns = ("slot", "place", "doc_id", "text_hash", "epoch", "first_word", "n_words")
    return Mix(documents, spans.select(*columns))


def mix_whole_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each row of `docs` once per time it is sampled, ordered by starting slot.

    A document truncated by its source's target is included in full if at least half was sampled.
    Rows with the same id and text are indistinguishable, so the minimum row represents them all.
    """
    join_key = F.struct("doc_id", "text_hash").alias("key")
    included = F.filter(
        "readings", lambda sample: 2 * sample["n_words"] >= F.col("size")
    )
    schedule = materialize(
        mix.documents.select(join_key, included.alias("readings")), "readings"
    )
    samples = schedule.select("key", F.inline("readings")).drop("n_words")
    rows = docs.select(
        F.struct("doc_id", text_hash()).alias("key"), F.struct("*").alias("row")
    )
    if schedule.groupBy("key").count().filter(F.col("count") > 1).isEmpty():
        sampled_rows = rows.join(broadcast_if_small(samples), "key")
    else:
        deduplicated = rows.groupBy("key").agg(F.min("row").alias("row"))
        sampled_rows = join_salted(samples, deduplicated, ["key"], "slot")
    return sampled_rows.orderBy("slot", "place").select("row.*")


def with_storage_order(docs: DataFrame) -> DataFrame:
    """Add a consecutive, zero-based `slot` that follows the Parquet file and row order of `docs`.

    Spark does not guarantee file read order, so this column preserves the order of a stored mix.
    Input that is not read directly from files is first materialized in its current order.
    """
    try:
        stored = docs.alias("stored")
        stored.metadataColumn("_metadata")
    except AnalysisException:
        stored = materialize(docs, "unnumbered")
    rows = stored.select(
        F.struct("*").alias("row"), "_metadata.file_path", "_metadata.row_index"
    )
    row_counts = rows.groupBy("file_path").count()
    aggregates = {"before": sum_before(F.col("count"))}
    file_offsets = materialize(
        with_running_aggregates_by_rank(
            row_counts, [], ["file_path", "count"], aggregates
        ),
        "files",
    )
    return join_lookup(rows, file_offsets, ["file_path"], "row_index").select(
        *(
            F.col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() != "slot"
        ),
        (F.col("before") + F.col("row_index")).alias("slot"),
    )


def assemble_block_texts(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Build the `text` of each `slot`, joining words with single spaces and spans with newlines."""
    join_key = F.struct("doc_id", "text_hash").alias("key")
    spans_by_doc = spans.groupBy(join_key).agg(
        F.collect_list(F.struct("slot", "place", "first_word", "n_words")).alias(
            "pieces"
        )
    )
    texts = docs.select(
        F.struct("doc_id", text_hash()).alias("key"), sanitise_text().alias("text")
    )
    sampled_texts = texts.dropDuplicates(["key"]).join(spans_by_doc, "key")
    tokenized = sampled_texts.select(words(F.col("text")).alias("words"), "pieces")
    span = F.slice(
        "words", F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
    )
    lines = tokenized.select("words", F.inline("pieces")).withColumn(
        "run", F.array_join(span, " ")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("place", "run")))["run"]
    return lines.groupBy("slot").agg(F.array_join(sorted_lines, "\n").alias("text"))


def _source_weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if not isinstance(weights, Mapping):
        return F.lit([float(value) for value in values])[
            F.col("source_no") % len(values)
        ]
    entries = [
        (name, float(value)) for name, value in weights.items() if name is not None
    ]
    weight_map = F.create_map(*map(F.lit, chain.from_iterable(entries))).cast(
        "map<string, double>"
    )
    source = F.col("origin.source")
    mapped_weight = F.coalesce(F.try_element_at(weight_map, source), F.lit(0.0))
    return F.when(source.isNull(), float(weights.get(None, 0))).otherwise(mapped_weight)


def _allocate_targets(
    doc_sizes: DataFrame, weights: Weights, volume: float, max_epochs: int
) -> DataFrame:
    """Allocate word targets by weighted water-filling, capping each source at `max_epochs`."""
    global_window = Window.partitionBy()
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "source_no",
            F.row_number().over(Window.orderBy(F.asc_nulls_last("origin.source"))) - 1,
        )
        .withColumn("weight", _source_weight(weights))
    )
    weight = F.col("weight")
    capacity = F.when(weight > 0, max_epochs * F.col("source_size")).otherwise(0)
    sort_keys = (F.try_divide(capacity, weight), F.col("source_no"))
    allocated = F.sum(capacity).over(Window.orderBy(*sort_keys)) - capacity
    remaining_weight = F.sum(weight).over(
        Window.orderBy(*(column.desc() for column in sort_keys))
    )
    # Water level assuming exactly the preceding sources are saturated. The true level is the max.
    level = F.try_divide(
        volume * F.sum("source_size").over(global_window) - allocated, remaining_weight
    )
    target = F.least(
        capacity, weight * F.zeroifnull(F.max("level").over(global_window))
    )
    return sources.withColumn("level", level).select(
        "origin", "source_no", "source_size", target.cast("double").alias("target")
    )


def _with_blocks(targets: DataFrame, max_epochs: int, block_words: int) -> DataFrame:
    """Add each source's integer word `quota`, block count and cumulative block offset."""
    quota = F.least(F.round("target").cast("bigint"), max_epochs * F.col("source_size"))
    block_counts = targets.withColumn("quota", quota).withColumn(
        "blocks", floor_div(F.col("quota") + block_words - 1, block_words)
    )
    block_offset = F.sum("blocks").over(Window.orderBy("source_no")) - F.col("blocks")
    return block_counts.withColumn("first_point", block_offset)


def _ranked_slots(sources: DataFrame) -> DataFrame:
    """Assign each `slot` to a source, with its rank among that source's slots as `block`.

    The first 2^m van der Corput points are the multiples of 2^-m, so each source gets exactly one
    slot per block. Slots whose point is past the last source's range are left unassigned.
    """
    active_sources = sources.filter(F.col("blocks") > 0)
    n_blocks, n_sources = active_sources.agg(
        F.zeroifnull(F.sum("blocks")), F.count("*")
    ).first()
    n_bits = max(1, (n_blocks - 1).bit_length())
    bit_reversed = F.conv(F.reverse(F.lpad(F.bin("id"), n_bits, "0")), 2, 10).cast(
        "bigint"
    )
    slots = sources.sparkSession.range(1 << n_bits).select(
        F.col("id").alias("slot"), bit_reversed.alias("point")
    )

    # Turn the range join into an equi-join, using bins sized to the mean blocks per source.
    bin_size = max(1, n_blocks // max(1, n_sources))
    start = F.col("first_point")
    end = F.col("first_point") + F.col("blocks")
    bins = F.explode(
        F.sequence(floor_div(start, bin_size), floor_div(end - 1, bin_size))
    )
    source_ranges = active_sources.select(
        "source_no", "first_point", "blocks", bins.alias("cell")
    )
    binned_slots = slots.withColumn("cell", floor_div(F.col("point"), bin_size))
    assigned_slots = join_lookup(binned_slots, source_ranges, ["cell"], "slot").filter(
        (F.col("point") >= start) & (F.col("point") < end)
    )
    return with_running_aggregates_by_rank(
        assigned_slots.select("source_no", "slot"),
        ["source_no"],
        ["slot"],
        {"block": count_before()},
    )


def _split_into_blocks(
    docs_with_quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs and split the documents at block boundaries."""
    last_epoch = F.expr("(quota - 1) div source_size")
    samples = (
        docs_with_quotas.filter((F.col("size") > 0) & (F.col("quota") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "text_hash"))
        .select(
            "source_no",
            "epoch",
            "draw",
            "record",
            "doc_id",
            "text_hash",
            "size",
            "quota",
        )
    )
    samples_with_offsets = with_running_aggregates_by_rank(
        samples,
        ["source_no"],
        ["epoch", "draw", "record"],
        {"start": sum_before(F.col("size"))},
    )
    start = F.col("start")
    end = F.least(F.col("start") + F.col("size"), "quota")
    block_ids = F.sequence(
        floor_div(start, block_words), floor_div(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest(start, block_start)
    return (
        samples_with_offsets.filter(start < end)
        .withColumn("block", F.explode(block_ids))
        .withColumns(
            {
                "place": span_start - block_start,
                "first_word": span_start - start,
                "words_read": end - start,
                "n_words": F.least(end, block_start + block_words) - span_start,
            }
        )
    )
