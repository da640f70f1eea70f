"""Mix sources to target weights by Sainte-Lague apportionment.

Each source has a target number of words. Blocks of equal length are awarded one by one to
the source with the highest quotient ``target / (2 * awarded + 1)``. A source's blocks are
split over its shards (hashed groups of documents) into integer quotas, and each shard takes
its quota from its documents in a seeded order, starting again when all are used.

A source may be used at most ``max_repeats`` times. What it can't take goes to the others by
weight. All steps are DataFrame operations; the largest sorts are within one shard, and only
the table of sources (one row each) is ranked as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from neurospan.context import read_table
from neurospan.llm.common import broadcast_if_small, keeping_columns, materialize

#: Short blocks, so that the smallest sources come near their targets too.
BLOCK_WORDS = 16
SHARD_WORDS = 2_000_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    first_letters = F.regexp_replace(text, r"([^\x20\x09-\x0D])[^\x20\x09-\x0D]*+|[\x20\x09-\x0D]++", "$1")
    return F.coalesce(F.length(first_letters), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``weight`` and ``source_size``.

    All sizes together are shared by weight. A share above ``max_repeats`` times its source's
    size stops there and the excess is shared again. With the sources in order of the level
    at which they fill up, the last one that fills is found by running sums.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("_cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_in_order = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        sources.withColumn("_cap", F.col("source_size") * F.lit(max_repeats).cast("double"))
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_weights", F.sum("weight").over(everything))
        .withColumn("_caps_before", F.sum("_cap").over(so_far) - F.col("_cap"))
        .withColumn("_weights_before", F.sum("weight").over(so_far) - F.col("weight"))
    )
    level = (F.col("_total") - F.col("_caps_before")) / (F.col("_weights") - F.col("_weights_before"))
    full = F.col("_cap") <= level * F.col("weight")
    return (
        ranked.withColumn("_open_level", F.first(F.when(~full, level), ignorenulls=True).over(all_in_order))
        .withColumn(
            "target", F.when(full, F.col("_cap")).otherwise(F.col("_open_level") * F.col("weight"))
        )
        .drop("_cap", "_total", "_weights", "_caps_before", "_weights_before", "_open_level")
    )


def award_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add ``blocks``: the Sainte-Lague seats of each source for its ``target``.

    The number of blocks is that of the targets' sum. Rounding each target to whole blocks
    awards every quotient above a common bar, which can miss that number by at most half the
    number of sources. The difference is made up by the next quotients in order.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rounded = (
        sources.withColumn("_start", F.floor(F.col("target") / block_words + 0.5))
        .withColumn("_seats", F.round(F.sum("target").over(everything) / block_words))
        .withColumn("_miss", (F.col("_seats") - F.sum("_start").over(everything)).cast("long"))
        .withColumn("_share", F.col("target") / F.sum("target").over(everything))
    )
    reach = F.ceil(F.abs("_miss") * F.col("_share")).cast("int") + 2
    down = F.least(reach, F.col("_start").cast("int"))
    steps = (
        F.when(F.col("_miss") > 0, F.sequence(F.lit(0), reach - 1))
        .when((F.col("_miss") < 0) & (down > 0), F.sequence(-down, F.lit(-1)))
        .otherwise(F.array().cast("array<int>"))
    )
    quotient = F.col("target") / (2 * (F.col("_start") + F.col("_step")) + 1)
    next_first = Window.orderBy(
        F.when(F.col("_miss") > 0, -quotient).otherwise(quotient), F.col("source").asc_nulls_last()
    )
    changes = (
        rounded.where("target > 0")
        .select("source", "target", "_start", "_miss", F.explode(steps).alias("_step"))
        .withColumn("_order", F.row_number().over(next_first))
        .where(F.col("_order") <= F.abs("_miss"))
        .groupBy("source")
        .agg(F.sum(F.signum("_miss")).cast("long").alias("_change"))
        .withColumnRenamed("source", "_of")
    )
    return (
        rounded.join(changes, F.col("source").eqNullSafe(F.col("_of")), "left")
        .withColumn("blocks", (F.col("_start") + F.coalesce("_change", F.lit(0))).cast("long"))
        .drop("_start", "_seats", "_miss", "_share", "_of", "_change")
    )


def _awards(targets: DataFrame, block_words: int, shard_words: int) -> DataFrame:
    """Blocks and number of shards of each source, under a key that is never null."""
    return materialize(
        award_blocks(targets, block_words).select(
            _source_key().alias("_name"), "source_size", "target", "blocks",
            F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)).alias("_shards"),
        )
    )


def _source_key() -> Column:
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def _sharded(docs: DataFrame, awards: DataFrame, seed: int) -> DataFrame:
    """Add each document's shard and its seeded place in it, with the columns of ``awards``."""
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    return (
        docs.select("*", _source_key().alias("_name"), draw.alias("_draw"))
        .join(broadcast_if_small(awards), "_name")
        .withColumn("_shard", F.pmod(F.xxhash64("_draw"), F.col("_shards")))
    )


def _placed(sized: DataFrame, awards: DataFrame, seed: int, max_repeats: int, block_words: int) -> DataFrame:
    """Sized documents with what the mix takes: ``_rounds`` times the whole document, and
    ``_part`` of its words in the last round."""
    docs = _sharded(sized, awards, seed)
    before = Window.partitionBy("_name").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)

    def blocks_of_first(words: Column) -> Column:
        return F.floor(F.col("blocks") * (words / F.col("source_size")) + 0.5)

    quotas = (
        docs.where("size > 0")
        .groupBy("_name", "_shard", "blocks", "source_size")
        .agg(F.sum("size").alias("_shard_size"))
        .withColumn("_from", F.coalesce(F.sum("_shard_size").over(before), F.lit(0)))
        .withColumn(
            "_quota",
            blocks_of_first(F.col("_from") + F.col("_shard_size")) - blocks_of_first(F.col("_from")),
        )
        .select(
            "_name", "_shard", "_shard_size",
            F.least(F.col("_quota") * block_words, max_repeats * F.col("_shard_size")).alias("_words"),
        )
    )
    in_order = (
        Window.partitionBy("_name", "_shard").orderBy("_draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rest = F.expr("_words % _shard_size - (_end - size)")
    return (
        docs.withColumn("_end", F.sum("size").over(in_order)).join(quotas, ["_name", "_shard"], "left")
        .withColumn("_rounds", F.expr("_words div _shard_size"))
        .withColumn("_part", F.greatest(F.lit(0), F.least(F.col("size"), rest)))
    )


def mix_sources(
    sized: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    max_repeats: int = 3,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Take each source's target from its documents.

    ``sized`` has ``doc_id``, ``source`` and ``size``; ``targets`` has ``source``,
    ``source_size`` and ``target``. Adds those and ``taken``, the words that the mix takes
    from the document with repeats counted, never more than ``max_repeats`` times its size.
    The result depends on the rows and the seed only. Documents without words give none.
    """
    placed = _placed(sized, _awards(targets, block_words, shard_words), seed, max_repeats, block_words)
    taken = F.col("_rounds") * F.col("size") + F.col("_part")
    return placed.select(
        *sized.columns, "source_size", "target",
        F.coalesce(taken, F.lit(0)).cast("long").alias("taken"),
    )


def rotating_targets(sized: DataFrame, max_repeats: int) -> DataFrame:
    """Targets of all sources of a sized table: in order of their names by code point, null
    last, they weigh 1, 2, 3, 1, 2, 3 and so on."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return capped_targets(
        sources.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double")),
        max_repeats,
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source, each used three times at most.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of the source) and
    ``taken`` (words that the mix takes, repeats counted).
    """
    docs = read_table(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    mixed = mix_sources(sized, rotating_targets(sized, 3), max_repeats=3)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


@keeping_columns("doc_id", "text", "source", "taken", "copies")
def mix_corpus(docs: DataFrame, seed: int = 0, max_repeats: int = 3) -> DataFrame:
    """The training mix of a table of documents: every row with the number of ``copies``
    that its source's target asks for, rows that the mix doesn't take left out.

    Adds ``taken`` (words used, repeats counted) and ``copies`` (times the document is read,
    the last time perhaps in part). Texts stay where they are: each shard's last round ends at
    one document, so a row for each shard tells what every document gives.
    """
    columns = [c for c in docs.columns if c not in ("taken", "copies")]
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    awards = _awards(rotating_targets(sized, max_repeats), BLOCK_WORDS, SHARD_WORDS)
    last = F.struct("_draw", "doc_id", "_part")
    ends = materialize(
        _placed(sized, awards, seed, max_repeats, BLOCK_WORDS).where("size > 0").groupBy("_name", "_shard")
        .agg(F.first("_rounds").alias("_rounds"), F.min(F.when(F.col("_part") < F.col("size"), last)).alias("_last"))
    )
    place, end = F.struct("_draw", "doc_id"), F.struct("_last._draw", "_last.doc_id")
    size = F.col("_size")
    part = F.when(place < end, size).when(place == end, F.col("_last._part")).otherwise(0)
    return (
        _sharded(docs.select(*columns, word_count(F.col("text")).alias("_size")), awards.select("_name", "_shards"), seed)
        .join(broadcast_if_small(ends), ["_name", "_shard"])
        .withColumn("taken", (F.col("_rounds") * size + part).cast("long"))
        .where("_size > 0 and taken > 0")
        .select(*columns, "taken", F.ceil(F.col("taken") / size).cast("int").alias("copies"))
    )
