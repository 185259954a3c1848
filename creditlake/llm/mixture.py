"""Mixing sources to target weights, block by block, in plain DataFrame operations.

Documents fall into blocks by a hash of their key. A source's target is a number of whole passes
over its blocks, plus blocks in a permuted order until the words suffice; the last block gives
documents until the last word. A splitting tree deals the drawn blocks to the output shards: each
node halves its blocks, and how many of each source go left is a multivariate hypergeometric draw,
so the quotas stay exact and every shard gets a random mix. Shards then draw disjoint runs of each
source's permuted blocks. All draws come from hashes, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks in each source, and halvings of the drawn blocks: 2 ** LEVELS output shards.
BLOCKS, LEVELS = 1024, 4
WORD = r"[^\x20\x09-\x0D]+"
SEED = 17


def join_by(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, null being equal to null; ``left`` keeps its columns."""
    right = right.withColumnsRenamed({k: f"other_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"other_{k}")) for k in keys]
    return left.join(right, same, how).drop(*[f"other_{k}" for k in keys])


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target``: words that each source gives to the mix.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null last, take the weights
    in turn and divide ``share`` times all words. No target exceeds ``most`` times its source; what
    is above goes to the others by weight: all of them stand at one level, words per weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    # Sources reach their limit in the order of limit / weight; those before are full by then.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    limit = F.col("source_size") * most
    return (
        weighted.withColumn("limit", limit)
        .withColumn("level", (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(whole)["level"])
        .select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on nothing but ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *parts), 11) / F.lit(float(1 << 53))


def split(quotas: DataFrame) -> DataFrame:
    """Deal ``source, blocks`` to shards: ``source, shard, blocks``.

    Each block in turn goes left with the share of left places still free among the blocks still
    to come, which draws the left half's counts from the multivariate hypergeometric distribution.
    """
    blocks = F.struct(F.col("source").isNull().alias("last"), "source", F.col("blocks").cast("long").alias("blocks"))
    nodes = quotas.agg(F.array_sort(F.collect_list(blocks)).alias("quotas")).withColumn("shard", F.lit(0))

    def deal(state: Column, quota: Column) -> Column:
        def one(s: Column, i: Column) -> Column:
            left = (uniform(F.col("shard"), quota["source"], i, s["rest"]) * s["rest"] < s["free"]).cast("long")
            return F.struct((s["rest"] - 1).alias("rest"), (s["free"] - left).alias("free"), (s["left"] + left).alias("left"))

        start = F.struct(state["rest"].alias("rest"), state["free"].alias("free"), F.lit(0).cast("long").alias("left"))
        end = F.aggregate(F.slice(F.sequence(F.lit(0).cast("long"), quota["blocks"]), 2, quota["blocks"].cast("int")), start, one)
        return F.struct(end["rest"].alias("rest"), end["free"].alias("free"), F.concat(state["left"], F.array(end["left"])).alias("left"))

    for _ in range(LEVELS):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, q: a + q["blocks"])
        start = F.struct(total.alias("rest"), F.floor(total / 2).alias("free"), F.array().cast("array<bigint>").alias("left"))
        nodes = nodes.withColumn("left", F.aggregate("quotas", start, deal)["left"])
        side = lambda count: F.zip_with("quotas", "left", lambda q, n: F.struct(q["last"].alias("last"), q["source"].alias("source"), count(q, n).alias("blocks")))
        halves = F.array(
            F.struct((F.col("shard") * 2).alias("shard"), side(lambda q, n: n).alias("quotas")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), side(lambda q, n: q["blocks"] - n).alias("quotas")),
        )
        nodes = nodes.select(F.explode(halves).alias("half")).select("half.*")
    return nodes.select("shard", F.explode("quotas").alias("q")).select("q.source", "shard", "q.blocks")


def plan(sizes: DataFrame, **options) -> DataFrame:
    """What the mix takes of each block of ``sizes`` (``source, block, size``).

    ``passes`` whole copies, ``more`` words of one further copy (null: all), and the ``shards`` of
    the copies in that order. One row per source and block, whatever the number of documents.
    """
    blocks = sizes.groupBy("source", "block").agg(F.sum("size").alias("words"))
    goal = targets(blocks.withColumnRenamed("words", "size"), **options)
    blocks = join_by(blocks, goal, ["source"])
    permuted = Window.partitionBy("source").orderBy(uniform(F.col("source"), F.col("block")), "block")
    goal_words = F.round("target").cast("long")
    drawn = (
        blocks.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(goal_words / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("left", goal_words - F.col("passes") * F.col("source_size") - F.sum("words").over(permuted) + F.col("words"))
        .withColumn("place", F.row_number().over(permuted) - 1).withColumn("of", F.count("*").over(Window.partitionBy("source")))
        .withColumn("copies", F.col("passes") + (F.col("left") > 0).cast("int"))
    )
    shards = split(drawn.groupBy("source").agg(F.sum("copies").alias("blocks")))
    run = Window.partitionBy("source").orderBy("shard")
    slots = shards.where("blocks > 0").withColumn("end", F.sum("blocks").over(run)).select("source", "shard", F.explode(F.sequence(F.col("end") - F.col("blocks"), F.col("end") - 1)).alias("slot"))
    copies = drawn.select("source", "block", F.posexplode(F.transform(F.slice(F.sequence(F.lit(-1), F.col("copies")), 2, F.col("copies")), lambda c: c * F.col("of") + F.col("place"))).alias("copy", "slot"))
    dealt = (
        join_by(copies, slots, ["source", "slot"])
        .groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("dealt"))
    )
    return join_by(drawn, dealt, ["source", "block"], "left").select(
        "source", "block", "source_size", "target", "passes",
        F.when(F.col("left") <= 0, F.lit(0)).when(F.col("left") < F.col("words"), F.col("left")).alias("more"),
        F.coalesce(F.transform("dealt", lambda d: d["shard"]), F.array().cast("array<int>")).alias("shards"),
    )


def with_blocks(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    return docs.withColumn("block", F.pmod(F.xxhash64(F.lit(SEED), key), F.lit(BLOCKS)).cast("int"))


def drawn_words(sized: DataFrame, planned: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``sized`` (``source, block, size`` and others) with ``source_size``, ``target``,
    ``taken`` (words that the mix takes, repeats counted) and ``shards`` (one for each copy).

    Rows with equal keys are separate documents; null and empty texts have no words to take.
    """
    rows = join_by(sized, planned, ["source", "block"])
    # Only the last block drawn from a source is cut: it gives documents in a permuted order.
    order = Window.partitionBy("source", "block").orderBy(uniform(F.col(key), F.lit(1)), key, "size").rowsBetween(Window.unboundedPreceding, -1)
    cut = rows.where("more > 0").withColumn("more", F.greatest(F.lit(0), F.least("size", F.col("more") - F.coalesce(F.sum("size").over(order), F.lit(0)))))
    rest = rows.where("more is null or more = 0").withColumn("more", F.coalesce("more", "size"))
    return rest.unionByName(cut).withColumn("taken", F.col("passes") * F.col("size") + F.col("more"))


def mixed(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix itself: a row for every copy of a document that it takes, with the columns of ``docs``.

    Rows are dealt to the shards and shuffled within them. Of the one document of each source that
    is taken in part, the text ends with the last word taken.
    """
    names = docs.columns
    sized = with_blocks(docs.select(F.struct(*names).alias("row"), F.col(source).alias("source"), F.col(key).alias("key"), word_count(text).alias("size")), "key")
    taken = drawn_words(sized, plan(sized.select("source", "block", "size"), **options), "key")
    copies = taken.select("row", "key", "size", "passes", "more", F.posexplode("shards").alias("copy", "shard"))
    words = F.when(F.col("copy") < F.col("passes"), F.col("size")).otherwise(F.col("more"))
    head = F.array_join(F.slice(F.regexp_extract_all(f"row.{text}", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, words.cast("int")), "")
    rows = copies.withColumn("words", words).where("words > 0").withColumn("cut", F.when(F.col("words") < F.col("size"), head).otherwise(F.col(f"row.{text}")))
    local = uniform(F.col("key"), F.col("copy"), F.lit(2))
    return rows.repartition("shard").sortWithinPartitions("shard", local).select(*[F.col("cut").alias(n) if n == text else F.col("row")[n].alias(n) for n in names])
