"""Mix text sources to target weights by Sainte-Laguë apportionment of word blocks.

The mix is made of blocks of equal length.  Each source gets as many blocks as
the highest quotients target / (2k - 1) give it, which spreads the rounding
fairly.  A source's documents, in a seeded random order, form one stream of
words; the mix takes its first blocks, and starts over when the quota exceeds
one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize
from ledgerlens.sources.tables import load_table

#: Weights of the sources in code-point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of the words there are.
MIX_SHARE = 1.5
#: No source gives more than this many times its own words.
MAX_PASSES = 2
BLOCK_WORDS = 64
#: Output shards that the blocks of each source are dealt to evenly.
MIX_SHARDS = 16
#: Bits of the seeded hash that cut each source into slices of equal expected size.
SLICE_BITS = 12


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, passes: int = MAX_PASSES) -> DataFrame:
    """(source, size) rows -> one row per source: source, source_size, target.

    Targets share out ``share`` of all words by weight.  A source is full at
    ``passes`` times its size; what is over goes to the others by weight.  With
    the sources in the order in which they fill up, the level that the open ones
    reach is the largest that any prefix of full sources gives.  The windows
    run over one row per source, not over documents.
    """
    table = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (rank % len(weights) + 1).cast("int"))
    table = table.withColumn("weight", weight).withColumn("most", F.col("source_size") * passes)
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    table = table.withColumn("level", left / open_weight)
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything))
    return table.select("source", "source_size", target.alias("target"))


def block_quotas(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Adds ``blocks``: the number of equal blocks that the highest quotients give each source.

    Rounding each target's share of the blocks misplaces at most half a block
    per source, so only quotients that near to a source's share are ranked:
    about five per source, at any number of blocks.
    """
    everything = Window.partitionBy()
    total, sources = F.sum("target").over(everything), F.count("*").over(everything)
    table = targets.withColumn("all_blocks", F.ceil(total / block_words))
    share = F.when(total > 0, F.col("target") / total).otherwise(0.0)
    table = table.withColumn("fair", share * F.col("all_blocks")).withColumn("slack", share * sources / 2)
    table = table.withColumn("sure", F.greatest(F.floor(F.col("fair") - F.col("slack")) - 1, F.lit(0)))
    table = table.withColumn("open", F.col("all_blocks") - F.sum("sure").over(everything))
    seats = table.select("*", F.explode(F.sequence(F.col("sure") + 1, F.ceil(F.col("fair") + F.col("slack")) + 2)).alias("seat"))
    best = Window.orderBy((F.col("target") / (2 * F.col("seat") - 1)).desc(), F.col("source").asc_nulls_last())
    won = seats.withColumn("won", (F.row_number().over(best) <= F.col("open")) & (F.col("target") > 0))
    return won.groupBy("source", "source_size", "target").agg((F.first("sure") + F.sum(F.col("won").cast("long"))).alias("blocks"))


def _places(docs: DataFrame, seed: int, block_words: int, shards: int, **options) -> DataFrame:
    """One row per document: its place in its source's stream, what the mix takes of it and the shards it goes to."""
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    place = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.select("doc_id", "source", size.alias("size"), place.alias("place"), F.xxhash64("text").alias("text_hash"))
    rows = materialize(rows.withColumn("slice", F.shiftright("place", 64 - SLICE_BITS)), "sizes")
    sources = materialize(block_quotas(source_targets(rows, **options), block_words), "quotas")

    # Prefix sums in two steps, so that a source of any share of the rows is spread over its slices.
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    line = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(line), F.lit(0)))
    rows = rows.alias("r").join(slices.alias("s"), F.expr("r.source <=> s.source and r.slice = s.slice"))
    rows = rows.select("r.*", (F.col("base") + F.col("within")).alias("start"))
    rows = rows.alias("r").join(sources.alias("q"), F.expr("r.source <=> q.source")).select("r.*", "source_size", "target", "blocks")

    words = F.least(F.col("blocks") * block_words, F.col("source_size") * options.get("passes", MAX_PASSES))
    whole = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    rest = F.least(F.greatest(words - whole * F.col("source_size") - F.col("start"), F.lit(0)), F.col("size"))
    rows = rows.withColumn("taken", (F.col("size") * whole + rest).cast("long"))
    # A source's blocks in the order of its stream, passes one after another, fill the shards' quotas in turn.
    passes = F.when(F.col("taken") > 0, F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1))
    block = lambda nth: F.floor((F.col("start") + nth * F.col("source_size")) / block_words)
    shard = lambda nth: F.least(F.floor(block(nth) * shards / F.greatest("blocks", F.lit(1))), F.lit(shards - 1)).cast("int")
    return rows.withColumn("mix_shards", F.transform(passes, shard))


def shard_quotas(quotas: DataFrame, shards: int = MIX_SHARDS) -> DataFrame:
    """(source, shard, blocks): how many blocks of each source every shard gets, equal but for one."""
    rows = quotas.select("source", F.col("blocks").alias("all_blocks"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    upto = lambda shard: F.ceil(shard * F.col("all_blocks") / shards)
    return rows.select("source", "shard", (upto(F.col("shard") + 1) - upto(F.col("shard"))).alias("blocks"))


def mix_sources(docs: DataFrame, seed: int = 7, block_words: int = BLOCK_WORDS, shards: int = MIX_SHARDS, **options) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken and mix_shards.

    size counts the words of the text (runs of anything but ASCII white space;
    null has none), source_size and target are those of its source, and taken
    is the number of the document's words in the mix, repeats counted: at most
    ``passes`` times its size.  At most one document of a source is taken in
    part.  mix_shards lists, for each time it is taken, the output shard of the
    block that holds its first word; :func:`shard_quotas` says how many blocks
    of a source each shard gets.  It is null when nothing is taken.  A null
    source is a source of its own.  Documents without words are returned with
    taken 0.  The choice depends on seed, doc_id and, among rows that share a
    doc_id or have none, on the text, so reruns agree.  Other columns are
    ignored; an empty table gives an empty result.
    """
    return _places(docs, seed, block_words, shards, **options).select("doc_id", "size", "source_size", "target", "taken", "mix_shards")


def mixed_documents(docs: DataFrame, seed: int = 7, block_words: int = BLOCK_WORDS, **options) -> DataFrame:
    """The documents of the mix: each row as often as it is taken, to the nearest whole time; columns stay as they are.

    Rows are matched by doc_id and text, so rows without a doc_id, or that repeat one, are each taken as they should.
    """
    times = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    mix = _places(docs, seed, block_words, 1, **options).where("taken > 0").select("doc_id", "text_hash", times.alias("_times")).where("_times > 0")
    mix = mix.groupBy("doc_id", "text_hash").agg(F.max("_times").alias("_times"))
    same = F.expr("d.doc_id <=> m.doc_id") & (F.xxhash64("d.text") == F.col("m.text_hash"))
    copies = F.explode(F.sequence(F.lit(1), "_times")).alias("_copy")
    return docs.alias("d").join(mix.alias("m"), same).select("d.*", copies).drop("_copy")


def source_mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document."""
    return mix_sources(load_table(spark, root, "documents"))
