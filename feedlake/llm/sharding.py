"""Equal shards by consistent hashing with bounded loads, in DataFrame operations only.

Every shard has ``points`` places on a ring of ``CELLS`` cells, and a row belongs
to the first place at or after the cell its key hashes to.  A shard takes no more
than its equal share of the rows: shares differ by one at most.  What a shard has
no room for continues clockwise to the next places with room.  Rows that fit at
home stay there, so only the surplus moves.

The ring tables have at most ``CELLS`` rows whatever the size of the data; rows are
ranked within their place, so no task holds more than one place's rows.  Keys may
repeat or be null: such rows are placed like any other.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import freeze

CELLS = 1 << 16
POINTS = 100


def _ring(spark, shards: int, points: int) -> DataFrame:
    """Places on the ring: the cells (``low`` to ``high``) that lead to each, in ring order."""
    places = (
        spark.range(shards * points)
        .select(F.expr(f"int(id div {points})").alias("shard"), F.pmod(F.xxhash64(F.lit("place"), "id"), F.lit(CELLS)).alias("high"))
        .groupBy("high")
        .agg(F.min("shard").alias("shard"))
    )
    order = Window.orderBy("high")  # shards x points rows
    return places.select("shard", "high", F.row_number().over(order).alias("place"), F.lag("high", 1, -1).over(order).alias("low"))


def balanced_shards(rows: DataFrame, key: str, shards: int, points: int = POINTS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``rows``.

    Columns of ``rows`` called ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    ring = _ring(spark, shards, points)
    whole = F.struct(*[F.col(f"`{name}`") for name in rows.columns])
    cells = ring.select("place", F.explode(F.sequence(F.col("low") + 1, "high")).alias("cell"))
    last = F.lit(CELLS - 1)
    # Cells after the last place lead to the first one.
    wrap = ring.agg((F.max("high") + 1).alias("from")).where(F.col("from") <= last)
    cells = cells.unionAll(wrap.select(F.lit(1).alias("place"), F.explode(F.sequence("from", last)).alias("cell")))
    hashed = rows.select(whole.alias("row"), F.xxhash64(F.lit("key"), F.col(f"`{key}`")).alias("hash"))
    keyed = freeze(
        hashed.withColumn("cell", F.pmod("hash", F.lit(CELLS))).join(F.broadcast(cells), "cell").select("place", "hash", "row"), "sharding"
    )

    loads = ring.join(keyed.groupBy("place").count(), "place", "left").select("place", "shard", F.coalesce("count", F.lit(0)).alias("load"))
    in_shard, around = Window.partitionBy("shard"), Window.orderBy("place")
    until = in_shard.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("load").over(Window.partitionBy())
    share = F.expr(f"total div {shards} + int(shard < total % {shards})")
    loads = (
        loads.withColumn("total", total)
        .withColumn("share", share)
        .withColumns({"held": F.sum("load").over(in_shard), "held_until": F.sum("load").over(until), "n": F.count("*").over(in_shard), "k": F.row_number().over(in_shard.orderBy("place"))})
        # A shard's share is dealt over its places by what they hold; an empty shard's evenly.
        .withColumn("room_until", F.expr("if(held > 0, held_until * share div greatest(held, 1), k * share div n)"))
        .withColumn("room", F.col("room_until") - F.coalesce(F.lag("room_until").over(in_shard.orderBy("place")), F.lit(0)))
        .withColumn("first_slot", F.col("room_until") - F.col("room"))
        .withColumns({"stay": F.least("load", "room"), "over": F.greatest(F.col("load") - F.col("room"), F.lit(0)), "free": F.greatest(F.col("room") - F.col("load"), F.lit(0))})
    )
    # Start where the surplus carried clockwise is smallest; from there on no free room is passed before a row needs it.
    carried = loads.withColumn("carried", F.sum(F.col("over") - F.col("free")).over(around.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.min_by("place", F.struct("carried", "place")).over(Window.partitionBy())
    turned = carried.withColumn("turn", F.struct(F.col("place") <= start, F.col("place")))
    running = Window.orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    turned = freeze(
        turned.withColumns({"over_to": F.sum("over").over(running), "free_to": F.sum("free").over(running)}).drop("turn"), "sharding"
    )
    # Which stretch of each place's rows goes to which shard, and the slot its first row gets.
    home = turned.where("stay > 0").select("place", F.lit(0).cast("long").alias("from"), F.col("stay").alias("to"), "shard", F.col("first_slot").alias("slot"))
    giving = turned.where("over > 0").select("place", "stay", (F.col("over_to") - F.col("over")).alias("a"), F.col("over_to").alias("b"))
    taking = turned.where("free > 0").select(
        "shard", (F.col("first_slot") + F.col("stay")).alias("slot"), (F.col("free_to") - F.col("free")).alias("c"), F.col("free_to").alias("d")
    )
    moved = giving.join(F.broadcast(taking), (F.col("a") < F.col("d")) & (F.col("c") < F.col("b"))).select(
        "place",
        (F.greatest("a", "c") - F.col("a") + F.col("stay")).alias("from"),
        (F.least("b", "d") - F.col("a") + F.col("stay")).alias("to"),
        "shard",
        (F.greatest("a", "c") - F.col("c") + F.col("slot")).alias("slot"),
    )
    stretches = home.unionAll(moved).groupBy("place").agg(F.collect_list(F.struct("from", "to", "shard", "slot")).alias("stretches"))
    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy("hash", F.xxhash64("row"))).cast("long") - 1)
    there = F.filter("stretches", lambda s: (s["from"] <= F.col("rank")) & (F.col("rank") < s["to"]))[0]
    kept = [F.col(f"row.`{name}`") for name in rows.columns if name not in ("shard", "slot")]
    return (
        ranked.join(F.broadcast(stretches), "place")
        .withColumn("there", there)
        .select(*kept, F.col("there.shard").alias("shard"), (F.col("there.slot") + F.col("rank") - F.col("there.from")).alias("slot"))
    )


def shard_documents(docs: DataFrame, shards: int, points: int = POINTS) -> DataFrame:
    """Shard and slot of every document, with its size (UTF-8 bytes of the text plus 16) and the checksum of its text."""
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
    )
    return balanced_shards(sized, "doc_id", shards, points)
