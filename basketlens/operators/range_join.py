"""Join IPv4 addresses to the CIDR blocks that contain them.

A plain range condition (``first < x < last``) plans as a nested-loop join,
testing every address against every block. Instead each block is given one
row per address bucket (the top ``bucket_bits`` bits) it touches, and each
address its single bucket; the join is then an equi-join on the bucket plus
the range test as a residual condition. Overlapping blocks still all match,
and no candidate is capped.

The block side is a dimension that does not grow with the event data. Its
size is bounded before it is broadcast, so the large address side is never
shuffled (and a hot address costs nothing extra). Otherwise both sides are
shuffled on the bucket and a salt, which spreads a hot address over several
tasks (see ``join_addresses``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.network import CIDR_PATTERN, ipv4_to_long
from .broadcast import DEFAULT_BROADCAST_ROWS, sized_side

BUCKET = "_bucket"
#: Tasks among which a shuffled join spreads the rows of one address.
SALTS = 16


def parse_blocks(blocks: DataFrame, network_col: str = "network") -> DataFrame:
    """Add prefix_length, first_address and last_address; drop invalid networks.

    The parse is staged through generators (see ``once``): the network text is
    matched and split once, the address text is read once, and the bounds are
    plain arithmetic on those values. Every stage stays in generated code and
    no regular expression is repeated.
    """
    cols = [F.col(c) for c in blocks.columns]
    net = F.col(network_col)
    split = blocks.select(*cols, once(F.when(net.rlike(CIDR_PATTERN), F.split(net, "/", 2)),
                                      "_parts"))
    based = split.select(*cols, F.get(F.col("_parts"), 1).try_cast("int").alias("prefix_length"),
                         once(ipv4_to_long(F.get(F.col("_parts"), 0)), "_base"))
    valid = based.where(F.col("_base").isNotNull() & (F.col("prefix_length") <= 32))
    size = F.pow(F.lit(2), F.lit(32) - F.col("prefix_length")).cast("long")
    first = F.col("_base") - F.pmod(F.col("_base"), size)
    return valid.select(*cols, "prefix_length", first.alias("first_address"),
                        (first + size - 1).alias("last_address"))


def bucket_rows_bound(blocks: DataFrame, bucket_bits: int = 16,
                      network_col: str = "network") -> int:
    """An upper bound on the rows ``index_blocks`` makes from ``blocks``.

    A block of prefix p >= bucket_bits lies in one bucket; a shorter one spans
    exactly 2**(bucket_bits - p) buckets. Computed from the prefix text alone, as
    a metric of one scan without a shuffle; a row whose prefix is unreadable
    counts as one.
    """
    p = F.regexp_extract(F.col(network_col), r"/([0-9]{1,2})\z", 1).try_cast("int")
    rows = F.when(p < bucket_bits, F.pow(F.lit(2), F.lit(bucket_bits) - p)).otherwise(1)
    size = Observation()
    (blocks.select(network_col).observe(size, F.sum(rows.cast("long")).alias("rows"))
     .write.format("noop").mode("overwrite").save())
    return int(size.get["rows"] or 0)


def once(expr: Column, name: str) -> Column:
    """A generator wrapper that pins ``expr`` to one evaluation per row.

    Catalyst inlines projected expressions into the filters it pushes down; a
    generator output is an attribute it cannot inline, so a costly parse such
    as a regular expression runs exactly once.
    """
    return F.explode(F.array(expr)).alias(name)


@dataclass(frozen=True)
class BlockIndex:
    """Parsed blocks exploded into address buckets, ready to join."""

    frame: DataFrame
    bucket_bits: int
    inclusive: bool
    broadcast: bool
    rows: int


def index_blocks(parsed_blocks: DataFrame, bucket_bits: int = 16, inclusive: bool = False,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 raw_blocks: DataFrame | None = None) -> BlockIndex:
    """Explode parsed blocks (with first_address, last_address) into buckets.

    Under the strict membership rule a block of one or two addresses holds no
    address, so such blocks are dropped before the join. The broadcast
    decision uses ``bucket_rows_bound`` of ``raw_blocks`` when given (a proven
    upper bound that needs no parse), else a count of the exploded rows.
    """
    shift = 32 - bucket_bits
    blocks = parsed_blocks
    if not inclusive:
        blocks = blocks.where(F.col("last_address") - F.col("first_address") >= 2)
    exploded = blocks.withColumn(BUCKET, F.explode(F.sequence(
        F.shiftright("first_address", shift), F.shiftright("last_address", shift))))
    rows = None if raw_blocks is None else bucket_rows_bound(raw_blocks, bucket_bits)
    side = sized_side(exploded, max_broadcast_rows, rows)
    return BlockIndex(side.frame, bucket_bits, inclusive, side.broadcast, side.rows)


def _range_condition(f: DataFrame, b: DataFrame, address_col: str, inclusive: bool):
    x = f[address_col]
    cond = [f["_fact_bucket"] == b[BUCKET]]
    if inclusive:
        cond += [b["first_address"] <= x, x <= b["last_address"]]
    else:
        cond += [b["first_address"] < x, x < b["last_address"]]
    return cond


def join_addresses(facts: DataFrame, address_col: str, index: BlockIndex,
                   how: str = "inner", salts: int = SALTS) -> DataFrame:
    """Join rows carrying a parsed address (``bigint``) to every block containing it.

    ``how`` is ``inner`` (one row per match), ``left`` (the same, and rows in
    no block once), ``left_anti`` (rows in no block) or ``left_semi`` (rows in
    at least one block). The bucket column is dropped from the result.

    With a broadcast index the join is map-side. Otherwise both sides are
    shuffled on the bucket and a salt: each fact row takes one of ``salts``
    values and each block has a copy for all of them. A hot address is then
    spread over as many tasks, the facts are scanned once, and the same plan
    serves a stream.
    """
    f = facts if how == "left" else facts.where(F.col(address_col).isNotNull())
    f = f.withColumn("_fact_bucket", F.shiftright(F.col(address_col), 32 - index.bucket_bits))
    b, salted = index.frame, []
    if not index.broadcast:
        f = f.withColumn("_salt", (F.rand(seed=0) * salts).cast("int"))
        b = b.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        salted = [f["_salt"] == b["_copy"]]
    joined = f.join(b, _range_condition(f, b, address_col, index.inclusive) + salted, how)
    return joined.drop("_fact_bucket", BUCKET, "_salt", "_copy")
