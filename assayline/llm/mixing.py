"""Mixing sources to target weights under a token budget.

The budget runs down a tree, for instance of domains, their languages and their sources: each node
gives its children shares by weight.  What a child cannot fill goes to its siblings, and only what all
of them cannot fill to the parent's siblings.  A leaf then takes its texts in the order of seeded
epochs until its budget is spent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayline.llm.storage import stored
from assayline.sources.tables import scan_table

MAX_EPOCHS = 2              # times that a text may be taken
BUDGET_SHARE = 1.0          # of all tokens
BUCKET_BITS = 12            # leaves are summed in so many buckets of the epoch's order first
SEED = 20
BROADCAST_BYTES = 1 << 24   # of leaf names, up to which the plan goes to every task; beyond, rows go to the plan
SALTS = 256                 # parts that a leaf's rows are then dealt into

# Target weights of the corpus mix: longer formats count for more, English for half.  Nodes not named weigh 1.
WEIGHTS = {
    ("post",): 1.0, ("article",): 3.0, ("book",): 2.0,
    **{(domain, lang): weight for domain in ("post", "article", "book")
       for lang, weight in (("en", 5.0), ("de", 2.0), ("fr", 2.0), ("es", 1.0))},
}


def domain_by_length(text: Column) -> Column:
    """Format of a text: post, article or book, by its number of characters."""
    size = F.coalesce(F.length(text), F.lit(0))
    return F.when(size < 1_000, "post").when(size < 10_000, "article").otherwise("book")


def _weight(levels: list[str], weights: Mapping[tuple, float]) -> Column:
    weight = F.lit(1.0)
    for path, value in weights.items():
        if len(path) == len(levels):
            met = F.lit(True)
            for name, part in zip(levels, path):
                met &= F.col(name).eqNullSafe(F.lit(part))
            weight = F.when(met, float(value)).otherwise(weight)
    return weight


def share_budget(leaves: DataFrame, levels: list[str], weights: Mapping[tuple, float], budget: float) -> DataFrame:
    """Add to each leaf (columns ``levels`` and ``capacity``) its ``budget``.

    Children of a node are filled to a common level, their weight times the level or their capacity
    if that is less.  Ordered by capacity per weight, the level is the largest of what each child
    would get if all before it were full and the rest shared by weight.
    """
    nodes = leaves.withColumn("budget", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        children = (nodes.groupBy(*path).agg(F.sum("capacity").cast("double").alias("room"), F.first("budget").alias("given"))
                    .withColumn("weight", _weight(path, weights)).where("weight > 0"))
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        rising = siblings.orderBy(F.col("room") / F.col("weight"), *path)
        full = F.coalesce(F.sum("room").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        others = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
        shared = (children.withColumn("level", (F.col("given") - full) / others)
                  .withColumn("level", F.max("level").over(siblings))
                  .select(F.struct(*path).alias("path"), F.least("room", F.col("weight") * F.col("level")).alias("budget")))
        nodes = nodes.drop("budget").withColumn("path", F.struct(*path)).join(shared, "path").drop("path")
    return nodes


def _join_leaves(rows: DataFrame, leaf: Column, item: Column, leaves: DataFrame, small: bool) -> DataFrame:
    """Join rows to their leaf (``__leaf``) without bringing the rows of one leaf together."""
    if small:
        return rows.join(F.broadcast(leaves), leaf == leaves["__leaf"])
    dealt = leaves.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(dealt, (leaf == dealt["__leaf"]) & (F.pmod(item, F.lit(SALTS)) == dealt["__salt"]))


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float],
                budget_share: float = BUDGET_SHARE, max_epochs: int = MAX_EPOCHS, seed: int = SEED,
                broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Rows of ``docs``, all columns unchanged, in amounts that follow the target weights.

    ``levels``: expression of each tree level, from the top; null is a node like any other.
    ``weights``: weight of a node by its path; 1 if not named, 0 leaves it out.  The budget is
    ``budget_share`` of all words of ``text``.  A leaf takes whole epochs, then the texts that come
    first in the next epoch's seeded order for as long as they fit, so a text can come out up to
    ``max_epochs`` times.  Repeated rows are taken or left together; texts without words cost
    nothing and come out if their place in the order is reached.  An empty table gives an empty table.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    leaf = F.struct(*(level.alias(name) for name, level in zip(names, levels.values())))
    item = F.xxhash64(docs["doc_id"], docs["text"])
    words = F.size(F.array_remove(F.split(F.coalesce(docs["text"], F.lit("")), "[ \t\n\x0b\f\r]+"), ""))
    sized = stored(docs.select(leaf.alias("leaf"), item.alias("item"), words.cast("long").alias("words")), "text-sizes")
    leaves = stored(sized.groupBy("leaf").agg(F.sum("words").alias("words")).select("leaf.*", "words"), "leaf-sizes")
    total = leaves.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    given = share_budget(leaves.withColumn("capacity", F.col("words") * max_epochs), names, weights, total * budget_share)
    epochs = F.when(F.col("words") > 0, F.least(F.lit(max_epochs), F.floor(F.col("budget") / F.col("words") + 1e-9))).otherwise(1)
    plan = stored(given.select(F.struct(*names).alias("leaf"), epochs.cast("int").alias("epochs"),
                               (F.col("budget") - epochs * F.col("words")).alias("rest")), "leaf-budgets")

    names_size = plan.agg(F.coalesce(F.sum(F.length(F.to_json("leaf"))), F.lit(0))).first()[0]
    small = names_size <= broadcast_bytes

    def order(item: Column, epoch: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, item), 1)

    placed = _join_leaves(sized, sized["leaf"], sized["item"], plan.withColumnRenamed("leaf", "__leaf"), small).select(
        "leaf", "rest", "words", order(F.col("item"), F.col("epochs")).alias("place"))
    bucket = F.shiftright("place", 63 - BUCKET_BITS)
    before = Window.partitionBy("leaf").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (placed.groupBy("leaf", "rest", bucket.alias("bucket")).agg(F.sum("words").alias("words"))
               .withColumn("spent", F.coalesce(F.sum("words").over(before), F.lit(0))))
    edge = buckets.where((F.col("spent") <= F.col("rest")) & (F.col("spent") + F.col("words") > F.col("rest")))
    edge = edge.select("leaf", "bucket", "spent")
    until = Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    last = (placed.withColumn("bucket", bucket).join(edge, ["leaf", "bucket"])
            .groupBy("leaf", "place", "rest", "spent").agg(F.sum("words").alias("words"))
            .withColumn("fits", F.col("spent") + F.sum("words").over(until) <= F.col("rest"))
            .groupBy("leaf").agg(F.min(F.when(~F.col("fits"), F.col("place"))).alias("stop")))
    cuts = plan.join(last, "leaf", "left").select(
        F.col("leaf").alias("__leaf"), F.col("epochs").alias("__epochs"), F.col("stop").alias("__stop"))
    joined = _join_leaves(docs, leaf, item, cuts, small)
    more = (F.col("__epochs") < max_epochs) & F.coalesce(order(item, F.col("__epochs")) < F.col("__stop"), F.lit(False))
    copies = F.col("__epochs") + more.cast("int")
    return joined.where(copies > 0).withColumn("__epoch", F.explode(F.sequence(F.lit(1), copies))).select(
        *(docs[c] for c in docs.columns))


def corpus_mix(docs: DataFrame) -> DataFrame:
    """``docs`` mixed by format, language and source to the standard weights."""
    return mix_sources(docs, {"domain": domain_by_length(docs["text"]), "lang": docs["lang"], "source": docs["source"]}, WEIGHTS)


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents under ``root`` mixed to the standard weights."""
    return corpus_mix(scan_table(spark, root, "documents"))
