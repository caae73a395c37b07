"""Interleave the documents of several sources so that a reader meets them in target shares.

Proportionate-fair (Pfair) scheduling: the n-th block of a source with share w is released at
slot (n-1)/w and due by slot n/w. Placing the released block that is due first keeps every
source within one block of its share at every slot.

The slots are scheduled in rounds, side by side. What each source has had by the start of a
round follows from the exact shares of all slots before it, with the largest remainders rounded
up, so that no error is carried from round to round, however many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.frames import free_name
from shopflow.session import checkpoint_root, shuffle_partitions

BLOCK = 16
SLOTS = 1_000
LONGEST = 20_000  # slots in a round at most
EXPONENT = 0.5


def smoothed_weights(docs: DataFrame, exponent: float = EXPONENT, source_col: str = "source") -> DataFrame:
    """(source, weight): each source's number of documents to the power of ``exponent``.

    Below 1 this lifts small sources against large ones. A null source is one of its own.
    """
    return (docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
            .select("source", F.pow("n", F.lit(exponent)).alias("weight")))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block: int = BLOCK, slots: int = SLOTS,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """``docs`` plus ``mix_slot`` and ``mix_position``; ordered by the latter they are mixed.

    ``weights`` (source, weight) are the target weights, :func:`smoothed_weights` by default.
    A source's documents are shuffled by a seeded hash of their ids and cut into blocks of
    ``block``; each slot takes one block. At every slot, each source has had its share of
    the slots so far to within one block, until a source runs out: its later slots stay empty
    and the others go on among themselves. No document is dropped or repeated.

    ``slots`` is the least length of a round; it grows to the longest time between two blocks of a
    source. A share below one slot in ``LONGEST`` is raised to that. Sources without a positive weight come last, and so does
    what a source has left when twice as many slots have passed as there are blocks. Null ids and
    repeated rows are placed like any other; an empty table gives an empty one.
    """
    checkpoint_root(docs.sparkSession)
    names = ("source", "bucket", "order", "before", "rank", "turn", "slot", "late")
    source, bucket, order, before, rank, turn, slot, late = (free_name(docs, f"mix_{n}_") for n in names)
    weights = smoothed_weights(docs, source_col=source_col) if weights is None else weights
    docs = docs.drop("mix_slot", "mix_position")

    # Ranks within a source come from even buckets of the hash order, so that a large
    # source is spread over many tasks: rank in the bucket, plus the sizes of earlier ones.
    buckets = 4 * shuffle_partitions(docs.sparkSession)
    keyed = (docs.withColumn(source, _named(source_col))
             .withColumn(order, F.xxhash64(F.lit(seed), id_col))
             .withColumn(bucket, F.floor((F.shiftrightunsigned(order, 1) / float(1 << 63)) * buckets)))
    sizes = keyed.groupBy(source, bucket).agg(F.count("*").alias("n")).checkpoint()
    blocks = sizes.groupBy(F.col(source).alias("source")).agg(F.ceil(F.sum("n") / block).alias("blocks"))
    plan = _plan(blocks, weights, slots).checkpoint()
    earlier = Window.partitionBy(source).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    places = plan.select(F.inline("all"), "length", "rounds", F.size("all").alias("sources")).select(
        F.col("source").alias(source), (F.col("rounds") * F.col("length") + F.col("at")).alias(late), "sources")
    sizes = (sizes.select(source, bucket, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before)).join(places, source))
    within = Window.partitionBy(source, bucket).orderBy(order, id_col)
    ranked = (keyed.withColumn(rank, F.row_number().over(within)).join(sizes, [source, bucket])
              .withColumn(rank, F.col(rank) - 1 + F.col(before)).withColumn(turn, F.floor(F.col(rank) / block))
              .withColumn(late, F.col(late) + F.col(turn) * F.col("sources")).drop("sources"))
    found = _schedule(plan).withColumnsRenamed({"source": source, "turn": turn, "slot": slot})
    return (ranked.join(found, [source, turn], "left")
            .withColumn("mix_slot", F.coalesce(slot, late))
            .withColumn("mix_position", F.col("mix_slot") * block + F.col(rank) % block)
            .drop(source, bucket, order, before, rank, turn, slot, late))


def _named(source: str) -> Column:
    return F.coalesce(F.col(source).cast("string"), F.lit("\0null"))


def _plan(blocks: DataFrame, weights: DataFrame, slots: int) -> DataFrame:
    """One row: ``all`` sources (source, weight, blocks, at), their ``total`` weight, and the ``length``
    and number of ``rounds``. Its size depends on the number of sources alone.
    """
    positive = weights.where("weight > 0").groupBy(_named("source").alias("source")).agg(F.sum("weight").alias("weight"))
    summed = lambda field: F.aggregate("all", F.lit(0.0), lambda n, s: n + s[field])
    # Every source has a slot in each round at least.
    raised = F.transform("all", lambda s, i: F.struct(
        s["source"].alias("source"), F.when(s["weight"] > 0, F.greatest(s["weight"], F.col("total") / LONGEST)).otherwise(0.0).alias("weight"),
        s["blocks"].alias("blocks"), i.alias("at")))
    least = F.array_min(F.transform(F.filter("all", lambda s: s["weight"] > 0), lambda s: s["weight"]))
    lasts = F.array_max(F.transform("all", lambda s: F.when(s["weight"] > 0, s["blocks"] / s["weight"] * F.col("total"))))
    return (blocks.join(positive, "source", "left").na.fill(0.0, ["weight"])
            .agg(F.array_sort(F.collect_list(F.struct("source", "weight", "blocks"))).alias("all"), F.sum("weight").alias("total"))
            .select(raised.alias("all")).withColumn("total", summed("weight"))
            .withColumn("length", F.greatest(F.lit(slots), F.ceil(F.col("total") / least)))
            .withColumn("rounds", F.coalesce(F.ceil(F.least(lasts, 2 * summed("blocks")) / F.col("length")), F.lit(0))))


def _schedule(plan: DataFrame) -> DataFrame:
    """(source, turn, slot): the slot of each source's blocks, by number, in all rounds of the plan."""
    live = F.filter("all", lambda s: s["weight"] > 0)
    rounds = (plan.where("rounds > 0")
              .select(F.transform(live, lambda s: s["source"]).alias("names"), F.transform(live, lambda s: s["weight"] / F.col("total")).alias("shares"),
                      "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("rounds") - 1)).alias("round"))
              .repartition(shuffle_partitions(plan.sparkSession), "round").withColumn("start", F.col("round") * F.col("length")))

    def had_by(slot: Column) -> Column:
        """Blocks that each source has had before ``slot``: its exact share, rounded."""
        exact = F.transform("shares", lambda w: w * slot)
        missing = slot - F.aggregate(exact, F.lit(0).cast("long"), lambda n, x: n + F.floor(x))
        first = F.slice(F.array_sort(F.transform(exact, lambda x, i: F.struct((F.floor(x) - x).alias("rest"), i.alias("i")))), F.lit(1), missing.cast("int"))
        return F.transform(exact, lambda x, i: F.floor(x) + F.exists(first, lambda f: f["i"] == i).cast("long"))

    rounds = rounds.withColumn("had", had_by(F.col("start"))).withColumn("has", had_by(F.col("start") + F.col("length")))

    def place(state: Column, slot: Column) -> Column:
        # Among the released blocks, the one due first; if there is none, the next to be released.
        def due(done: Column, i: Column) -> Column:
            share, released = F.get("shares", i), done + 1e-9 < F.get("shares", i) * (slot + 1)
            return F.when(done < F.get("has", i), F.struct(
                (~released).alias("early"), (F.when(released, done + 1).otherwise(done) / share).alias("due"), i.alias("i")))
        # The one-element array evaluates the choice once for all that use it.
        return F.get(F.transform(F.array(F.array_min(F.transform(state["done"], due))["i"]), lambda chosen: F.struct(
            F.transform(state["done"], lambda d, i: d + F.when(i == chosen, 1).otherwise(0)).alias("done"),
            F.array_append(state["order"], F.struct(chosen.alias("i"), F.get(state["done"], chosen).alias("turn"), slot.alias("slot"))).alias("order"))), F.lit(0))

    empty = F.struct(F.col("had").alias("done"), F.array().cast("array<struct<i:int,turn:bigint,slot:bigint>>").alias("order"))
    order = F.aggregate(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1), empty, place, lambda state: state["order"])
    return rounds.select("names", F.inline(order)).select(F.get("names", F.col("i")).alias("source"), "turn", "slot")
