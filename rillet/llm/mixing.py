"""Mix document sources to target weights with Sainte-Laguë apportionment.

Every source has a target number of words. The mix is dealt in equal blocks of words:
blocks go to sources, and then to the shards of each source, by highest quotients, so
every shard has an integer quota. A shard lays its documents out in a seeded order and
takes its quota as a run of blocks from a seeded start, round the end and onwards.

Only one row per document (id, source, size) is shuffled, never the text, and a large
source is spread over shards of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.joins import bounded_broadcast
from rillet.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
# Words in a block: the unit that is apportioned.
BLOCK_WORDS = 8
# Words and documents in a shard, at most about.
SHARD_SIZE = 4_000_000


def source_targets(sizes: DataFrame, share: float, weights: tuple[float, ...], most: float) -> DataFrame:
    """Per source: its size and its target.

    Sources in code point order (null last) have ``weights``, repeating. Together they get
    ``share`` times all words by weight, none more than ``most`` times its own size; what
    is over goes to the others by weight.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # In this order, sources that reach their limit come first.
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("nth", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.col("nth") % len(weights) + 1).cast("int")))
               .withColumn("limit", F.col("source_size") * F.lit(float(most)))
               .withColumn("room", F.col("limit") / F.col("weight")))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(by_room), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_room), F.lit(0.0))
    sources = sources.withColumn("level", left / weight_left)
    free = F.col("room") > F.col("level")
    level = F.max(F.when(free, F.col("level"))).over(everything)
    return sources.select("source", "source_size",
                          F.when(free, F.col("weight") * level).otherwise(F.col("limit")).alias("target"))


def highest_quotients(parties: DataFrame, within: list[str], keys: list[str], weight: str,
                      seats: str, name: str) -> DataFrame:
    """Adds ``name``: each party's seats by Sainte-Laguë, per ``within`` group.

    A party's n-th seat has the quotient weight / (2n - 1) and the highest quotients win;
    ties go to the smaller ``keys``. Seats are not listed one by one: rounding every share
    gives the winners above one common quotient, and only the few seats by which that sum
    is off are then ranked.
    """
    group = Window.partitionBy(*within)
    share = F.coalesce(F.col(weight) / F.nullif(F.sum(weight).over(group), F.lit(0)), F.lit(0.0))
    rounded = (parties.withColumn("_share", share)
               .withColumn("_seats", F.floor(F.col(seats) * F.col("_share") + 0.5))
               .withColumns({"_off": F.col(seats) - F.sum("_seats").over(group), "_parties": F.count("*").over(group)}))
    # Seats to add after the last one, or to take back from it.
    more = F.col("_off") > 0
    # Rounding is off by half a seat per party at most, so the winning quotient can move no further
    # than that, and a party can win or lose its share of it and one more seat.
    count = F.least(F.abs("_off"), F.ceil(F.col("_parties") * F.col("_share") / 2) + 1).cast("int")
    count = F.when(more, count).otherwise(F.least(count, F.col("_seats").cast("int")))
    contested = (rounded.where((F.col("_off") != 0) & (F.col(weight) > 0)).where(count > 0)
                 .withColumn("_step", F.explode(F.sequence(F.lit(1), count)))
                 .withColumn("_nth", F.when(more, F.col("_seats") + F.col("_step"))
                             .otherwise(F.col("_seats") + 1 - F.col("_step")))
                 .withColumn("_quotient", F.col(weight) / (2 * F.col("_nth") - 1)))
    order = Window.partitionBy(*within).orderBy(
        F.when(more, -F.col("_quotient")).otherwise(F.col("_quotient")), *[F.col(k).asc_nulls_last() for k in keys], "_step")
    changed = (contested.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= F.abs("_off"))
               .groupBy(*[F.col(k).alias(f"_{k}") for k in {*within, *keys}])
               .agg(F.sum(F.signum("_off")).cast("long").alias("_change")))
    same = [rounded[k].eqNullSafe(changed[f"_{k}"]) for k in {*within, *keys}]
    return (rounded.join(changed, same, "left")
            .select(*parties.columns, (F.col("_seats") + F.coalesce("_change", F.lit(0))).cast("long").alias(name)))


def _overlap(start: Column, end: Column, other_start: Column, other_end: Column) -> Column:
    return F.greatest(F.lit(0), F.least(end, other_end) - F.greatest(start, other_start))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, size, source_size, target, taken``, one row per row of ``docs``
    (``doc_id, text, source``). ``size`` is the number of words (0 without text); ``taken``
    counts repeats and is at most ``most`` times the size, rounded up to whole passes.
    Documents with a null source form a source of their own. Repeated rows count one by
    one. The same rows and seed give the same mix in whatever order they arrive. Options are
    those of ``_mix``.
    """
    return _mix(docs, **options).drop("source", "text_key")


def _mix(docs: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2), most: float = 2.0,
         seed: int = 17) -> DataFrame:
    """The mix with each row's ``source`` and ``text_key``, which tell rows without an id apart."""
    checkpoint_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    sources = source_targets(sizes, share, weights, most)
    sources = sources.withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS).cast("long"))
    sources = (highest_quotients(sources, [], ["source"], "target", "blocks", "source_blocks").drop("blocks")
               .withColumnRenamed("source", "_source").checkpoint())

    # Documents count as one word more here, so that a shard is bounded in rows as well.
    spread = sizes.join(bounded_broadcast(sources, 100_000), F.col("source").eqNullSafe(F.col("_source")))
    rows = (sizes.groupBy(F.col("source").alias("_rows_source"))
            .agg((F.sum(F.col("size") + 1) / SHARD_SIZE).alias("_rows")))
    spread = spread.join(bounded_broadcast(rows, 100_000), F.col("source").eqNullSafe(F.col("_rows_source")))
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    spread = spread.withColumn("shard", F.pmod(draw, F.greatest(F.lit(1), F.ceil("_rows"))))
    shard = Window.partitionBy("source", "shard")
    order = shard.orderBy(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), "doc_id", "size", "text_key")
    laid = (spread.withColumn("_end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_all", F.sum("size").over(shard)))

    shards = (spread.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"),
                                                    F.first("source_blocks").alias("source_blocks")))
    quotas = highest_quotients(shards, ["source"], ["shard"], "shard_size", "source_blocks", "quota")
    quotas = quotas.select(F.col("source").alias("_quota_source"), F.col("shard").alias("_quota_shard"), "quota")
    dealt = laid.join(bounded_broadcast(quotas, 100_000), F.col("source").eqNullSafe(F.col("_quota_source"))
                      & (F.col("shard") == F.col("_quota_shard")))

    size_all = F.greatest(F.col("_all"), F.lit(1))
    words = F.least(F.col("quota") * BLOCK_WORDS, (F.col("_all") * most).cast("long"))
    passes, rest = F.floor(words / size_all), words % size_all
    begin = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), F.ceil(size_all / BLOCK_WORDS)) * BLOCK_WORDS
    start = F.col("_end") - F.col("size")
    taken = (passes * F.col("size") + _overlap(start, F.col("_end"), begin, F.least(begin + rest, size_all))
             + _overlap(start, F.col("_end"), F.lit(0), begin + rest - size_all))
    return dealt.select("doc_id", "source", "text_key", "size", "source_size", F.col("target").cast("double").alias("target"),
                        taken.cast("long").alias("taken"))


def repeat_to_weights(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with all its columns.

    A document that a block cuts stays whole if at least half of it is taken. Documents
    without words have no weight and stay once. Rows equal in id, source and text share what
    is taken of them: which of them get a copy more is drawn at random.
    """
    mixed = (_mix(docs, **options).groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("text_key").alias("_key"))
             .agg(F.sum("taken").alias("_taken"), F.max("size").alias("_size"), F.count("*").alias("_rows")))
    each = F.round(F.col("_taken") / F.greatest("_size", F.lit(1))) / F.col("_rows")
    copies = F.when(F.col("_size") > 0, F.floor(each + F.rand(options.get("seed", 17)))).otherwise(1).cast("int")
    same = (docs["doc_id"].eqNullSafe(F.col("_id")) & docs["source"].eqNullSafe(F.col("_source"))
            & (F.xxhash64(docs["text"]) == F.col("_key")))
    return (docs.join(mixed, same).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), copies)))
            .select(*[docs[c] for c in docs.columns]))
