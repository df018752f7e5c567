"""Even out the shards of a corpus by moving as few bytes as possible.

Documents lie in old shards of very different sizes. The new shards get equal
capacities, and a minimum-cost flow from old sizes to new capacities says how
many bytes go from where to where. Only shard sizes, at most one row per shard,
take part in that. The documents then follow their bytes: those of an old shard
stand in a fixed order, in blocks of one input split and similar sizes, and each
transfer takes the next stretch of it. Long documents come first in that order
and stay, so the stretches that move are cut between short ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import read_documents, staged

SHARDS = 24
#: Bytes that a shard file needs for a document besides its text.
ROW_BYTES = 8


def bytes_moved(old: int, new: int) -> int:
    """Each byte costs one unit unless it stays in its shard."""
    return int(old != new)


def cheapest_transfers(sizes: Mapping[int, int], capacities: Mapping[int, int],
                       cost: Callable[[int, int], int] = bytes_moved) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard that fill the capacities at the lowest total cost.

    Costs must not be negative, and the capacities must hold all bytes. The
    flow grows along cheapest paths; prices of the shards keep the costs that
    are left on every path from being negative.
    """
    left, room = dict(sizes), dict(capacities)
    flow: dict[tuple[int, int], int] = {}
    price = {("old", i): 0 for i in sizes} | {("new", j): 0 for j in capacities}
    while any(left.values()):
        far = {("old", i): 0 for i, size in left.items() if size}
        back: dict[tuple[str, int], tuple[str, int]] = {}
        queue, done = [(0, node) for node in far], set()
        while queue:
            distance, node = heapq.heappop(queue)
            if node in done:
                continue
            done.add(node)
            side, shard = node
            if side == "old":
                steps = [(("new", j), cost(shard, j)) for j in capacities]
            else:  # bytes already sent here may be sent elsewhere instead
                steps = [(("old", i), -cost(i, shard)) for i in sizes if flow.get((i, shard))]
            for other, charge in steps:
                reached = distance + charge + price[node] - price[other]
                if reached < far.get(other, reached + 1):
                    far[other], back[other] = reached, node
                    heapq.heappush(queue, (reached, other))
        end = min((("new", j) for j in capacities if room[j]), key=lambda node: (far[node] + price[node], node))
        path = [end]
        while path[-1] in back:
            path.append(back[path[-1]])
        path.reverse()
        taken_back = [(new[1], old[1]) for old, new in zip(path[1:], path[2:]) if old[0] == "new"]
        amount = min([left[path[0][1]], room[end[1]], *[flow[i, j] for j, i in [(b, a) for a, b in taken_back]]])
        for here, there in zip(path, path[1:]):
            arc, sign = ((here[1], there[1]), 1) if here[0] == "old" else ((there[1], here[1]), -1)
            flow[arc] = flow.get(arc, 0) + sign * amount
        left[path[0][1]] -= amount
        room[end[1]] -= amount
        price = {node: price[node] + far.get(node, max(far.values())) for node in price}
    return {arc: amount for arc, amount in flow.items() if amount}


def _running(amount: str, blocks: Window, order: list[str], name: str) -> Column:
    """Sum of ``amount`` over the rows before this one."""
    return F.coalesce(F.sum(amount).over(blocks.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0)).alias(name)


def reshard(docs: DataFrame, old_shard: Column, size: Column, shards: int = SHARDS,
            cost: Callable[[int, int], int] = bytes_moved) -> DataFrame:
    """Assign every row to one of ``shards`` shards of nearly equal bytes.

    ``old_shard`` is where a row lies now (null: shard 0) and ``size`` its
    bytes. Returns the columns of ``docs``, of which only those that the shards
    shall hold should be given, with ``old_shard``, ``shard`` and ``slot``, the
    place in the new shard, without gaps from 0. Columns of these names are
    replaced. A shard differs from its capacity by less than a document for
    each transfer that ends in it. Repeated rows are placed one by one.
    """
    added = ["old_shard", "shard", "slot"]
    columns = [F.col(c) for c in docs.columns if c not in added]
    # A block is what one input split holds of an old shard, by the magnitude of size.
    block = ["old_shard", "magnitude", "split"]
    sized = staged(docs.select(*columns, F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"),
                               size.alias("row_bytes"), (-F.floor(F.log2(size + 1))).alias("magnitude"),
                               F.spark_partition_id().alias("split"),
                               F.monotonically_increasing_id().alias("row")), "sized-rows")
    blocks = staged(sized.groupBy(*block).agg(F.sum("row_bytes").alias("block_bytes")), "block-sizes")
    sizes = {r.old_shard: r.size for r in blocks.groupBy("old_shard").agg(F.sum("block_bytes").alias("size")).collect()}
    total = sum(sizes.values())
    capacities = {shard: total * (shard + 1) // shards - total * shard // shards for shard in range(shards)}

    stretches, taken = [], dict.fromkeys(sizes, 0)
    flow = cheapest_transfers(sizes, capacities, cost)
    for (old, new), amount in sorted(flow.items(), key=lambda item: (item[0][0] != item[0][1], item)):
        stretches.append((old, taken[old], taken[old] + amount, new))
        taken[old] += amount
    cuts = docs.sparkSession.createDataFrame(stretches, "from_shard int, first_byte long, end_byte long, shard int")

    before = blocks.select(*block, _running("block_bytes", Window.partitionBy("old_shard"), block[1:], "bytes_before"))
    within = sized.withColumn("bytes_within", _running("row_bytes", Window.partitionBy(*block), ["row"], "b"))
    middle = F.col("bytes_before") + F.col("bytes_within") + F.floor(F.col("row_bytes") / 2)
    placed = staged(within.join(before, block).join(F.broadcast(cuts), (F.col("old_shard") == F.col("from_shard"))
                                                    & (F.col("first_byte") <= middle) & (middle < F.col("end_byte")))
                    .drop("from_shard", "first_byte", "end_byte", "bytes_before", "bytes_within"), "placed-rows")

    counts = placed.groupBy("shard", *block).agg(F.count(F.lit(1)).alias("rows"))
    offsets = counts.select("shard", *block, _running("rows", Window.partitionBy("shard"), block, "rows_before"))
    number = F.row_number().over(Window.partitionBy("shard", *block).orderBy("row"))
    return placed.withColumn("number", number).join(offsets, ["shard", *block]).select(
        *columns, "old_shard", "shard", (F.col("rows_before") + F.col("number") - 1).alias("slot"))


def write_changed_shards(resharded: DataFrame, path: str) -> list[int]:
    """Write the shards that lose or gain a row to ``path/shard=<n>``; return their numbers.

    The files of all other shards stay valid as they are.
    """
    moved = resharded.where("old_shard <> shard")
    changed = sorted(r.shard for r in moved.select(F.explode(F.array("old_shard", "shard")).alias("shard"))
                     .distinct().collect())
    (resharded.where(F.col("shard").isin(changed)).hint("rebalance", "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
    return changed


def even_shards_at(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that lie with their source, spread evenly over 24 shards."""
    docs = read_documents(spark, folder)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    sized = docs.select("doc_id", "source", size.alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    home = F.crc32(F.col("source").cast("binary")) % SHARDS
    return reshard(sized, home, F.col("size")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
