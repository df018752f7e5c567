"""IPv4 and CIDR expressions, built from native Spark functions.

Spark has no IP type, so an address is a ``bigint`` in 0..4294967295 and a
block is the pair (first address, last address). Every expression here is a
JVM-side ``Column`` that stays inside whole-stage code generation; nothing
runs in a Python worker.

Rules:

* A valid address is exactly four dot-separated groups of 1-3 ASCII digits,
  each at most 255 (leading zeros allowed, read as decimal). Anything else
  (spaces, empty text, five groups, IPv6, letters) parses to null.
* A valid network is ``a/p`` with ``a`` a valid address and ``p`` one or two
  digits in 0..32; host bits of ``a`` are ignored.
* Membership follows the subnet-utility convention the queries use: an
  address is *in* a block when ``first < x < last``, so the network and
  broadcast addresses are outside and /31 and /32 blocks hold nothing.
  ``inclusive=True`` gives the plain ``first <= x <= last`` test.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# An address: four groups of one to three ASCII digits. \A and \z anchor the
# whole text (a "$" would accept a trailing newline).
IPV4_PATTERN = r"\A[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"
# A network: an address, a slash and a one- or two-digit prefix length.
CIDR_PATTERN = r"\A([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})/([0-9]{1,2})\z"

ADDRESS_SPACE = 1 << 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ipv4_to_long(ip: Column | str) -> Column:
    """The 32-bit number of a dotted IPv4 text, or null when it is not valid.

    One anchored pattern match validates the shape; the text is split once and
    each group read once (``greatest`` checks all four against 255).
    """
    ip = _col(ip)
    parts = F.split(ip, r"\.", 4)
    octets = [F.get(parts, i).try_cast("long") for i in range(4)]
    number = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ip.rlike(IPV4_PATTERN) & (F.greatest(*octets) <= 255), number)


def is_valid_ipv4(ip: Column | str) -> Column:
    """True for a valid address text, false otherwise (null input is false)."""
    return F.coalesce(ipv4_to_long(ip).isNotNull(), F.lit(False))


def long_to_ipv4(number: Column | str) -> Column:
    """Dotted text of a 32-bit address number."""
    n = _col(number)
    return F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(255).cast("string")
                              for s in (24, 16, 8, 0)])


def cidr_bounds(network: Column | str) -> Column:
    """Parse ``a.b.c.d/p`` into a struct of prefix_length, first and last address.

    The struct is null for an invalid network. The parsed address and prefix
    are bound once (as the element of a one-item array handed to a lambda), so
    the expression does not repeat the address parse for each bound.
    """
    network = _col(network)
    parts = F.when(network.rlike(CIDR_PATTERN), F.split(network, "/", 2))
    parsed = F.struct(ipv4_to_long(F.get(parts, 0)).alias("a"),
                      F.get(parts, 1).try_cast("int").alias("p"))

    def bounds(s: Column) -> Column:
        size = F.pow(F.lit(2), F.lit(32) - s["p"]).cast("long")
        first = s["a"] - F.pmod(s["a"], size)
        return F.when(s["a"].isNotNull() & (s["p"] <= 32), F.struct(
            s["p"].alias("prefix_length"),
            first.alias("first_address"),
            (first + size - 1).alias("last_address")))

    return F.transform(F.array(parsed), bounds).getItem(0)


def address_in_block(address: Column | str, first: Column | str, last: Column | str,
                     inclusive: bool = False) -> Column:
    """Membership of a parsed address in a parsed block."""
    x, lo, hi = _col(address), _col(first), _col(last)
    if inclusive:
        return (lo <= x) & (x <= hi)
    return (lo < x) & (x < hi)


def is_in_range(ip: Column | str, network: Column | str, inclusive: bool = False) -> Column:
    """True when the address text lies in the network text; false for null or invalid input."""
    bounds = cidr_bounds(network)
    inside = address_in_block(ipv4_to_long(ip), bounds["first_address"],
                              bounds["last_address"], inclusive)
    return F.coalesce(inside, F.lit(False))


def register_is_in_range(spark: SparkSession, name: str = "is_in_range") -> None:
    """Register ``is_in_range(ip, network)`` as a SQL function.

    It is a SQL-bodied function, so Spark inlines it into the plan and no
    Python worker is involved. The split texts, and then the numbers in them,
    are bound once (a one-item array handed to a lambda), so each call splits
    each text once.
    """
    ip_pat = IPV4_PATTERN.replace("\\", "\\\\")
    net_pat = CIDR_PATTERN.replace("\\", "\\\\")

    def address(parts: str) -> str:
        o = [f"try_cast(get({parts}, {i}) AS BIGINT)" for i in range(4)]
        return (f"CASE WHEN greatest({', '.join(o)}) <= 255 "
                f"THEN {o[0]} * 16777216 + {o[1]} * 65536 + {o[2]} * 256 + {o[3]} END")

    texts = (f"named_struct('ip', CASE WHEN ip RLIKE '{ip_pat}' THEN split(ip, '[.]') END, "
             f"'net', CASE WHEN network RLIKE '{net_pat}' THEN split(network, '[./]') END)")
    numbers = (f"named_struct('x', {address('t.ip')}, 'b', {address('t.net')}, "
               f"'p', try_cast(get(t.net, 4) AS INT))")
    size = "shiftleft(CAST(1 AS BIGINT), 32 - s.p)"
    first = f"(s.b - pmod(s.b, {size}))"
    test = (f"s -> s.p <= 32 AND {first} < s.x AND s.x < {first} + {size} - 1")
    bound = f"transform(array({texts}), t -> {numbers})"
    body = f"coalesce(transform({bound}, {test})[0], false)"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(ip STRING, network STRING) "
              f"RETURNS BOOLEAN RETURN {body}")
