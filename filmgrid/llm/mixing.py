"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are cut, in their stored order, into blocks of equal text
volume. If sources could be read side by side, each at a speed in proportion to its
weight, every block would begin and end at a certain time; when a source has been read,
the others share its speed. Blocks are read one after another instead, each in a slot of
its own: no earlier than the slot in which it would begin, and no later than the one in
which it would end. Giving each slot to the block with the earliest deadline, among those
that may run, meets all deadlines. So at every slot each source is less than one block away
from its target. Times are exact fractions, whatever the weights are.

Only blocks are scheduled on the driver, and there are a bounded number of them, as they
grow with the text; documents find their slot by their block.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from filmgrid.llm.sharing import join_sized, numbered, stored

#: Characters in a block at least, and blocks in all at most, besides one for each source.
BLOCK_CHARS, MOST_BLOCKS = 100_000, 200_000


def windows(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, Iterator[tuple[int, int]]]:
    """For each source the first slot that each of its blocks may have, and the slot by which it must have run."""
    weight = {s: Fraction(weights[s]) for s in blocks}
    order = sorted(blocks, key=lambda s: blocks[s] / weight[s])
    ends = [blocks[s] / weight[s] for s in order]  # when each source has been read, by its own clock
    speed, read = [sum(weight.values(), Fraction(0))], [0]
    for s in order:
        speed.append(speed[-1] - weight[s])
        read.append(read[-1] + blocks[s])

    def time(s: str, i: int) -> Fraction:
        """When ``i`` blocks of a source have been read: what has been read of all sources by then."""
        clock = i / weight[s]
        done = bisect_right(ends, clock)
        return read[done] + speed[done] * clock

    def of(s: str) -> Iterator[tuple[int, int]]:
        begin = time(s, 0)
        for i in range(blocks[s]):
            end = time(s, i + 1)
            yield begin.__floor__(), end.__ceil__()
            begin = end

    return {s: of(s) for s in blocks}


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, list[int]]:
    """The slot of every block of each source, in order."""
    slots: dict[str, list[int]] = {s: [] for s in blocks}
    coming = windows(blocks, weights)
    waiting = [(*next(coming[s]), s) for s, n in blocks.items() if n]  # first slot, deadline, source
    heapq.heapify(waiting)
    ready: list[tuple[int, str]] = []
    for slot in range(sum(blocks.values())):
        while waiting and waiting[0][0] <= slot:
            _, deadline, s = heapq.heappop(waiting)
            heapq.heappush(ready, (deadline, s))
        _, s = heapq.heappop(ready)
        slots[s].append(slot)
        if following := next(coming[s], None):
            heapq.heappush(waiting, (*following, s))
    return slots


def mixing_slots(docs: DataFrame, weights: Mapping[str, float] | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_chars: int = BLOCK_CHARS, row_col: str | None = None) -> DataFrame:
    """Gives every document its block and the slot in which that block is read.

    Returns one row per row of ``docs``: id, source, block, slot, and ``row``, its
    number in ``row_col`` or else its place in ``docs``. ``weights`` are the shares of the text wanted from each
    source, in any unit; a source that isn't named weighs 1, so without weights all
    are equal. No document is dropped or repeated. A null source is the source ''.
    A null or empty text has the volume of one character. Blocks hold ``block_chars``, or
    more where there would be over ``MOST_BLOCKS`` of them. A document longer than a
    block takes the slots of all blocks that it fills; it stands in the first.
    Other columns are ignored. Numbers in ``row_col`` must be stored with ``docs``, as
    ``numbered`` does.
    """
    spark = docs.sparkSession
    rows = docs.select(
        (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias("row"),
        F.col(id_col).alias("id"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        F.greatest(F.length(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), F.lit(1)).cast("long").alias("volume"),
    ).withColumn("part", F.expr("shiftright(row, 33)"))  # the partition, as these ids are made
    rows = stored(rows)
    # Volumes add up within partitions first, so that no task orders a whole source.
    sums = rows.groupBy("source", "part").agg(F.sum("volume").alias("volume"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sums.select("source", "part", F.coalesce(F.sum("volume").over(before), F.lit(0)).alias("start"), "volume"))
    totals = starts.groupBy("source").agg(F.sum("volume").alias("volume")).collect()  # one row for each source
    size = max(block_chars, -(-sum(r["volume"] for r in totals) // MOST_BLOCKS))
    blocks = {r["source"]: -(-r["volume"] // size) for r in totals}
    wanted = {s: float((weights or {}).get(s, 1.0)) for s in blocks}
    if min(wanted.values(), default=1.0) <= 0:
        raise ValueError("weights must be above zero")
    slots = spark.createDataFrame(list(schedule(blocks, wanted).items()), "source string, slots array<long>")

    earlier = Window.partitionBy("source", "part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("volume").over(earlier), F.lit(0)))
    placed = join_sized(placed, starts.drop("volume"), ["source", "part"], "inner")
    placed = placed.withColumn("block", F.expr(f"(start + ahead) div {size}")).join(F.broadcast(slots), "source")
    slot = F.expr("slots[cast(block as int)]")
    return placed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "block", slot.alias("slot"), "row")


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None, source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``docs`` in the order of their slots: reading the partitions one after another gives the wanted mixture."""
    docs, row = numbered(docs)
    slots = stored(mixing_slots(docs, weights, row, text_col, source_col, row_col=row).select(F.col("row").alias(row), F.col("slot").alias("_slot")))
    placed = join_sized(docs, slots, row, "inner")
    return placed.repartitionByRange("_slot", row).sortWithinPartitions("_slot", row).drop("_slot", row)
