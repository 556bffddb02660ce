"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix consists of blocks of equally many words. A source bids for its k-th block, counted from 0,
with the quotient ``target / (2k + 1)``, and the highest bids win. Shards take the winners in order,
so every shard has whole-number quotas, and any number of leading shards is itself in proportion.

A source's documents are then shuffled by the seed and laid end to end in a ring. Its blocks follow
each other from a point that the seed draws, and go around again if the source is repeated. Every
word of a source has the same chance, and at most two of its documents are taken in part.

Only sizes are shuffled. Sources and bids stay in DataFrames, so there may be any number of them.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.columns import floor_div
from airshed.llm.documents import (
    DOC_KEY,
    build_key_columns,
    materialize_with_cleanup,
    get_unused_column_name,
    join_doc_results,
    words,
)
from airshed.operators.joins import join_dimension
from airshed.operators.sequences import get_preceding_frame, with_global_row_number

MAX_BLOCK_WORDS = 2048
BLOCKS_PER_SHARD = 8192

# A ring is measured in 4,096 arcs, so that a source of any size is spread over many tasks.
_BUCKET_BITS = 12
_QUOTIENTS_PER_ROW = 1024
_CONTENT_COLUMNS = ("text", "source")


@dataclass(frozen=True)
class Mixture:
    """A planned mix.

    ``documents`` has a row per input row: ``doc_id``, ``source``, its ``size`` in words, its
    source's ``source_size`` and ``target``, and the words ``taken``, repeats counted.
    ``quotas`` has the ``blocks`` of each ``shard`` and ``source``. ``spans`` says what fills each
    ``block`` of a source in a shard: ``n_words`` of a ``doc_id`` from its ``first_word``.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame
    block_words: int


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_repeats: int = 1,
    block_words: int | None = None,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> Mixture:
    """Plan a mix of ``volume`` times the corpus' words, shared by each ``source``'s ``weight``.

    No source or document gives more than ``max_repeats`` times its words; what a source cannot give
    is shared among the others by weight. A source without a positive weight gives nothing. Unless
    ``block_words`` is set, blocks are made smaller than ``LARGEST_BLOCK_WORDS`` where a target
    would otherwise be missed by much.

    Null is a source like any other, and loses ties between equal bids, which otherwise go by name.
    Null and empty texts have size 0. Repeated rows are separate documents, an empty table gives an
    empty plan, and extra columns are ignored. The plan depends on the rows and the seed alone.
    """
    # Unlike a bare column, a struct joins null to null.
    origin = F.struct("source").alias("origin")
    size = F.size(words("text")).cast("long")
    sized = materialize_with_cleanup(
        docs.select(
            "doc_id", *build_key_columns(_CONTENT_COLUMNS), origin, size.alias("size")
        )
    )
    totals = sized.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n")
    )
    given = (
        weights.filter(F.col("weight") > 0)
        .groupBy(origin)
        .agg(F.sum("weight").alias("weight"))
    )
    sources = materialize_with_cleanup(
        totals.join(given, "origin", "left").fillna(0, ["weight"])
    )
    sources = _allocate_targets(sources, volume, max_repeats)

    wanted, smallest, n_docs = sources.agg(
        F.sum("target"), F.min(F.nullif("target", F.lit(0))), F.sum("n")
    ).first()
    block_words = block_words or _choose_block_size(wanted, smallest, n_docs)
    n_blocks = math.ceil((wanted or 0) / block_words)
    blocks = _apportion_blocks(sources, n_blocks, block_words, blocks_per_shard)
    won = blocks.groupBy("origin").agg((F.count("*") * block_words).alias("won"))
    rings = sources.join(won, "origin", "left").select(
        "origin",
        "source_size",
        "target",
        F.least(F.coalesce("won", F.lit(0)), "limit").alias("quota"),
        F.pmod(
            F.xxhash64(F.lit(seed), "origin"), F.greatest("source_size", F.lit(1))
        ).alias("cut"),
    )
    placed = join_dimension(
        _with_offsets(sized, seed), materialize_with_cleanup(rings), ["origin"], DOC_KEY
    )
    placed = placed.withColumn("laps", _compute_epoch_ranges(max_repeats))

    zero = F.lit(0).cast("long")
    taken = F.aggregate(
        "laps", zero, lambda total, lap: total + lap["end"] - lap["begin"]
    )
    return Mixture(
        placed.select(
            "doc_id",
            "origin.source",
            "size",
            "source_size",
            "target",
            taken.alias("taken"),
            *DOC_KEY,
        ),
        blocks.groupBy("shard", "origin.source").agg(F.count("*").alias("blocks")),
        _build_block_spans(placed, blocks, block_words),
        block_words,
    )


def resample_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Repeat each row of ``docs``, with all its columns, as often as their ``mixture`` takes it.

    Texts stay whole: a part of at least half counts as a copy. Texts without words are left out.
    Of the rows that agree in id, text and source, one stands for all their copies.
    """
    copies = F.sum(F.round(F.try_divide("taken", "size"))).cast("long").alias("copies")
    wanted = mixture.documents.groupBy(*DOC_KEY).agg(copies).filter(F.col("copies") > 0)
    name = get_unused_column_name(docs, "_mix")
    found = join_doc_results(
        docs,
        materialize_with_cleanup(wanted),
        name,
        "inner",
        _CONTENT_COLUMNS,
        one_per_key=True,
    )
    return found.withColumn(
        name, F.explode(F.sequence(F.lit(1), F.col(name)["copies"]))
    ).drop(name)


def _allocate_targets(sources: DataFrame, volume: float, max_repeats: int) -> DataFrame:
    """Raise the words per unit of weight until the sources below their ``limit`` fill the mix."""
    weight = F.col("weight").cast("double")
    limit = F.col("limit")
    sources = sources.withColumn("limit", F.col("source_size") * max_repeats)
    level = 0.0
    while True:
        is_open = weight * level < limit
        size, settled, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(~is_open, limit)),
            F.sum(F.when(is_open, weight)),
        ).first()
        if (
            not open_weight
            or (raised := (volume * size - (settled or 0)) / open_weight) <= level
        ):
            return sources.withColumn("target", F.least(weight * level, limit))
        level = raised


def _choose_block_size(
    wanted: float | None, smallest: float | None, n_docs: int | None
) -> int:
    """Aim at 200 blocks for the smallest target, but at no more than eight per document."""
    fitting = max(smallest / 200, wanted / (8 * n_docs)) if wanted else 1
    return max(1, min(MAX_BLOCK_WORDS, int(fitting)))


def _apportion_blocks(
    sources: DataFrame, n_blocks: int, block_words: int, blocks_per_shard: int
) -> DataFrame:
    """The ``origin``, ``block`` and ``shard`` of the ``n_blocks`` highest bids."""
    last_bid = F.least(F.ceil(F.col("limit") / block_words), F.lit(n_blocks)) - 1
    last_of_row = F.least(F.col("first") + _QUOTIENTS_PER_ROW - 1, last_bid)
    quotient = F.col("target") / (2 * F.col("block") + 1)
    priority = F.struct(-quotient, F.col("origin.source").isNull(), "origin.source")
    bids = (
        sources.filter(F.col("target") > 0)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_bid, F.lit(_QUOTIENTS_PER_ROW))),
        )
        .repartition(
            sources.sparkSession.sparkContext.defaultParallelism, "origin", "first"
        )
        .withColumn("block", F.explode(F.sequence("first", last_of_row)))
        .select("origin", "block", priority.alias("priority"))
    )
    winners = with_global_row_number(bids, "priority", "seat").filter(
        F.col("seat") <= n_blocks
    )
    shard = floor_div(F.col("seat") - 1, blocks_per_shard)
    return winners.select("origin", "block", shard.alias("shard"))


def _with_offsets(sized: DataFrame, seed: int) -> DataFrame:
    """Add the ``offset`` of each document's first word in its source's shuffled ring."""
    drawn = sized.withColumn("lot", F.xxhash64(F.lit(seed), *DOC_KEY))
    drawn = drawn.withColumn("arc", F.shiftright("lot", 64 - _BUCKET_BITS))

    def words_before(window) -> Column:
        return F.coalesce(F.sum("size").over(get_preceding_frame(window)), F.lit(0))

    around = words_before(Window.partitionBy("origin").orderBy("arc"))
    arcs = drawn.groupBy("origin", "arc").agg(F.sum("size").alias("size"))
    inside = words_before(Window.partitionBy("origin", "arc").orderBy("lot", *DOC_KEY))
    joined = drawn.join(
        arcs.select("origin", "arc", around.alias("offset")), ["origin", "arc"]
    )
    return joined.withColumn("offset", F.col("offset") + inside)


def _compute_epoch_ranges(max_repeats: int) -> Column:
    """Where a document stands ``at`` in its source's run of blocks, and which part is inside."""

    def lap(number: Column) -> Column:
        at = F.col("offset") - F.col("cut") + number * F.col("source_size")
        begin = F.greatest(at, F.lit(0))
        end = F.least(at + F.col("size"), F.col("quota"))
        return F.struct(at.alias("at"), begin.alias("begin"), end.alias("end"))

    laps = F.transform(F.sequence(F.lit(0), F.lit(max_repeats)), lap)
    return F.filter(laps, lambda each: each["begin"] < each["end"])


def _build_block_spans(
    placed: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    first = floor_div(F.col("begin"), block_words)
    last = floor_div(F.col("end") - 1, block_words)
    begin = F.greatest("begin", F.col("block") * block_words)
    end = F.least("end", (F.col("block") + 1) * block_words)
    return (
        placed.select("doc_id", "origin", F.inline("laps"))
        .withColumn("block", F.explode(F.sequence(first, last)))
        .join(blocks, ["origin", "block"])
        .select(
            "shard",
            "origin.source",
            "block",
            "doc_id",
            (begin - F.col("at")).alias("first_word"),
            (end - begin).alias("n_words"),
        )
    )
