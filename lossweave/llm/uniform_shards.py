"""Shuffling documents into shards: a uniform random order over the whole corpus, in equal parts.

Every order of the documents is equally likely, and the shards' row counts differ by one at most.
No global sort is needed.  How many rows of a partition go to each shard is a *communication
matrix* whose rows add up to the partitions' sizes and whose columns add up to the shards'.  In
a uniform shuffle it follows a hypergeometric law, so it is drawn first, from the sizes alone.
Then each partition permutes its rows and deals them out by its row of the matrix, the rows are
exchanged, and each shard permutes what it received (Sanders, 1998).

The matrix is drawn over a tree: the counts of 64 neighbouring partitions together, then those of
each one.  All steps are DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossweave.llm.columns import let
from lossweave.sources.sinks import write_once
from lossweave.sources.tables import read_table

SHARDS = 8
SIBLING_BITS = 6      # 64 partitions share a node of the tree
BLOCK_ROWS = 1024     # rows that a shard permutes together, on average
PLACE_BITS = 33       # monotonically_increasing_id: partition number above, row number below
TRIES = 200


def _log_factorial(n: Column) -> Column:
    """ln n! for n up to 20 from the exact factorial, beyond by Stirling's series."""
    series = (n + 0.5) * F.log(n) - n + 0.5 * math.log(2 * math.pi) + _stirling_rest(n)
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(series)


def _stirling_rest(n: Column) -> Column:
    return 1 / (12 * n) - 1 / (360 * n * n * n) + 1 / (1260 * n * n * n * n * n)


def _log_factorial_ratio(a: Column, b: Column) -> Column:
    """ln (a! / b!), without the cancellation of two large logarithms."""
    far = ((b + 0.5) * F.log1p((a - b) / b) + (a - b) * (F.log(a) - 1)
           + _stirling_rest(a) - _stirling_rest(b))
    return F.when((a > 20) & (b > 20), far).otherwise(_log_factorial(a) - _log_factorial(b))


def hypergeometric(total: Column, marked: Column, drawn: Column, *key: Column) -> Column:
    """How many of ``drawn`` rows are marked, if ``marked`` of ``total`` rows are.

    A random number that depends on ``key`` only.  Ratio of uniforms (Stadlober, 1990): points
    under a hat over the law are drawn until one lies below the law itself.
    """
    def one_try(law: Column, attempt: Column) -> Column:
        noise = F.xxhash64(*key, attempt)
        u = (F.shiftrightunsigned(noise, 32).cast("double") + 0.5) / 2.0**32
        v = (noise.bitwiseAND(F.lit(0xFFFFFFFF)).cast("double") + 0.5) / 2.0**32
        return let(F.struct(u.alias("u"),
                             F.floor(law.mean + 0.5 + law.width * (v - 0.5) / u).alias("k")),
                    lambda point: F.when(
                        (point.k >= law.least) & (point.k <= law.most)
                        & (2 * F.log(point.u) <= height(law, point.k.cast("double"))), point.k))

    def height(law: Column, k: Column) -> Column:
        """Log probability of k, less that of the most likely count."""
        top, unmarked = law["mode"], law.total - law.marked
        return (_log_factorial_ratio(top, k)
                + _log_factorial_ratio(law.marked - top, law.marked - k)
                + _log_factorial_ratio(law.drawn - top, law.drawn - k)
                + _log_factorial_ratio(unmarked - law.drawn + top, unmarked - law.drawn + k))

    def draw(law: Column) -> Column:
        found = F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), F.lit(None).cast("long"),
                            lambda k, attempt: F.when(k.isNotNull(), k)
                            .otherwise(one_try(law, attempt)))
        return F.when(law.least == law.most, law.least).otherwise(
            F.coalesce(found, law["mode"].cast("long")))

    n, m, d = (c.cast("double") for c in (total, marked, drawn))
    share = m / F.greatest(n, F.lit(1.0))
    variance = d * share * (1 - share) * (n - d) / F.greatest(n - 1, F.lit(1.0))
    return let(F.struct(
        n.alias("total"), m.alias("marked"), d.alias("drawn"), (d * share).alias("mean"),
        # The hat's constants 2 sqrt(2/e) and 3 - 2 sqrt(3/e).
        (2 * math.sqrt(2 / math.e) * F.sqrt(variance + 0.5) + 3 - 2 * math.sqrt(3 / math.e))
        .alias("width"), F.floor((d + 1) * (m + 1) / (n + 2)).cast("double").alias("mode"),
        F.greatest(F.lit(0), drawn + marked - total).cast("long").alias("least"),
        F.least(drawn, marked).cast("long").alias("most")), draw)


def _deal(pool: Column, rows: Column, node: Column, level: int, seed: int) -> Column:
    """How many of a node's ``rows`` go to each shard, out of what its siblings left (``pool``)."""
    start = F.struct(F.lit(0).alias("shard"), rows.cast("long").alias("rows"),
                     F.aggregate(pool, F.lit(0).cast("long"), lambda a, b: a + b).alias("left"),
                     F.array().cast("array<bigint>").alias("counts"))

    def take(state: Column, room: Column) -> Column:
        count = hypergeometric(state["left"], room, state["rows"], F.lit(seed), F.lit(level), node,
                               state["shard"])
        return let(count, lambda k: F.struct(
            (state["shard"] + 1).alias("shard"), (state["rows"] - k).alias("rows"),
            (state["left"] - room).alias("left"),
            F.concat(state["counts"], F.array(k)).alias("counts")))

    return F.aggregate(pool, start, take, lambda state: state["counts"])


def communication_matrix(sizes: DataFrame, shards: int, seed: int) -> DataFrame:
    """Rows that each partition sends to each shard: ``part, counts`` (one count per shard).

    ``sizes`` has ``part, rows``.  The counts of a partition add up to its rows, and those of a
    shard to its share of all rows; shares differ by one at most.
    """
    top = sizes.agg(F.max("part").alias("part"), F.sum("rows").alias("rows")).first()
    if top["part"] is None:
        return sizes.select("part", F.array().cast("array<bigint>").alias("counts"))
    levels = [sizes.select(F.col("part").alias("node"), "rows")]
    while top["part"] >> SIBLING_BITS * (len(levels) - 1):
        above = F.shiftright("node", SIBLING_BITS).alias("node")
        levels.append(levels[-1].groupBy(above).agg(F.sum("rows").alias("rows")))
    share, more = divmod(top["rows"], shards)
    dealt = levels.pop().select("node", F.array(
        *[F.lit(share + (k < more)).cast("long") for k in range(shards)]).alias("counts"))
    while levels:
        siblings = levels.pop().groupBy(F.shiftright("node", SIBLING_BITS).alias("above")).agg(
            F.sort_array(F.collect_list(F.struct("node", "rows"))).alias("below"))
        start = F.struct(F.col("counts").alias("pool"),
                         F.array().cast("array<struct<node:bigint,counts:array<bigint>>>").alias("dealt"))

        def serve(state: Column, child: Column) -> Column:
            return let(_deal(state["pool"], child["rows"], child["node"], len(levels), seed),
                        lambda counts: F.struct(
                            F.zip_with(state["pool"], counts, lambda a, b: a - b).alias("pool"),
                            F.concat(state["dealt"], F.array(F.struct(
                                child["node"].alias("node"), counts.alias("counts"))))
                            .alias("dealt")))

        dealt = siblings.join(dealt, siblings["above"] == dealt["node"]).select(F.inline(
            F.aggregate("below", start, serve, lambda state: state["dealt"])))
    return dealt.select(F.col("node").alias("part"), "counts")


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """``docs`` in random order, with ``shard`` (from 0) and ``slot`` (place in it, from 0).

    Every row of ``docs`` lies in exactly one slot; slots have no gaps.  Nothing depends on what
    a row holds, so nulls, empty and repeated rows are rows like others.  Columns of ``docs``
    named ``shard`` or ``slot`` are replaced.  With fewer rows than shards, some stay empty.
    """
    if shards < 1:
        raise ValueError("there must be one shard at least")
    own = F.struct(*[docs[c] for c in docs.columns if c.lower() not in ("shard", "slot")])
    # First permutation: each partition puts its rows in random order and numbers them.
    rows = write_once(docs.select(own.alias("doc"), F.xxhash64(
        F.lit(seed), F.monotonically_increasing_id()).alias("noise")).sortWithinPartitions("noise")
        .select("doc", F.monotonically_increasing_id().alias("at")), "permuted")
    part, place = F.shiftright("at", PLACE_BITS), F.col("at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    sizes = write_once(rows.groupBy(part.alias("part")).agg(F.count("at").alias("rows")), "sizes")
    matrix = write_once(communication_matrix(sizes, shards, seed), "matrix")
    # A row's shard is the first whose rows, with those of the shards before it, reach its place.
    ends = matrix.select("part", F.transform(F.sequence(F.lit(1), F.size("counts")), lambda n: (
        F.aggregate(F.slice("counts", F.lit(1), n), F.lit(0).cast("long"), lambda a, b: a + b)))
        .alias("ends"))
    total = sizes.agg(F.sum("rows")).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, total / shards / BLOCK_ROWS))))
    # Second permutation: random keys order a shard, block by block of equal leading bits.
    key = F.xxhash64(F.lit(seed), F.lit("shard"), "at")
    block = F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")
    dealt = rows.withColumn("part", part).join(ends, "part").select(
        "doc", "at", F.size(F.filter("ends", lambda end: end <= place)).alias("shard"),
        key.alias("key"), block.alias("block"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = write_once(dealt.groupBy("shard", "block").agg(F.count("at").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")), "blocks")
    order = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key", "at"))
    return dealt.withColumn("order", order).join(blocks, ["shard", "block"]).select(
        "doc.*", "shard", (F.col("first") + F.col("order") - 1).alias("slot"))


def sharded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents of a folder into eight shards of equal row counts.

    Returns ``doc_id``, the text's ``size`` (bytes and one more) and ``text_crc32``, the ``law``
    that the shards keep, ``shard`` and ``slot``.  ``grown_shard`` is null: a uniform shuffle
    is drawn anew when the number of shards changes.
    """
    docs = shuffle_into_shards(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
