"""Positions of regular-expression matches, with Spark functions only.

Spark returns the matched strings of a pattern but not where they stand. The
text between two matches is what ``split`` returns for the same pattern, so
the lengths of both, added up in turn, give every position.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,value:string>>"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _accumulated(numbers: Column, first: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``first`` and what it becomes with each further number; for short arrays, as each step copies."""
    return F.aggregate(numbers, F.array(first), lambda done, x: F.concat(
        done, F.array(combine(F.element_at(done, -1), x))))


def larger(a: Column, b: Column) -> Column:
    return F.greatest(a, b)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Sums or maxima of an int array from its start up to each place.

    ``combine`` adds non-negative numbers or takes the greater one. The array
    is cut into pieces, so that time grows about in proportion to its length
    up to millions.
    """
    def of_pieces(pieces: Column) -> Column:
        totals = F.transform(pieces, lambda piece: F.aggregate(piece, F.lit(0), combine))
        return F.flatten(F.zip_with(pieces, F.slice(_accumulated(totals, F.lit(0), combine), 1, F.size(pieces)),
                                    lambda piece, before: F.slice(_accumulated(piece, before, combine), 2, F.size(piece))))

    def cut(array: Column) -> Column:
        return bound(F.ceil(F.cbrt(F.size(array))).cast("int"), lambda width: F.transform(
            F.sequence(F.lit(0), ((F.size(array) - 1) / width).cast("int")),
            lambda i: F.slice(array, i * width + 1, width)))

    return F.when(F.size(numbers) > 0, bound(numbers, lambda array: bound(cut(array), of_pieces))).otherwise(
        F.array().cast("array<int>"))


def pattern_spans(text: Column, pattern: str, when: Column) -> Column:
    """Leftmost non-overlapping matches as ``(start, end, value)`` structs.

    Positions count code points from 0; the end is exclusive. ``when`` is a
    cheap test that every text with a match passes.
    """
    def placed(hits: Column) -> Column:
        lengths = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(hits)), hits,
                             lambda between, hit: F.length(between) + F.length(hit))
        return F.zip_with(running(lengths, lambda a, b: a + b), hits, lambda end, hit: F.struct(
            (end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("value")))

    found = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)
    return F.when(when & text.rlike(pattern), found).otherwise(F.array().cast(SPAN_TYPE))


def drop_overlapping(spans: Column, stays: Callable[[Column], Column]) -> Column:
    """Of spans ordered by start, those that ``stays`` holds for and those that overlap none of them."""
    last = 2**31 - 1

    def ends(every: Column) -> Column:  # the greatest end of a staying span up to each place
        return running(F.transform(every, lambda s: F.when(stays(s), s["end"]).otherwise(0)), larger)

    def starts(every: Column) -> Column:  # how far before ``last`` the next staying span starts
        return F.reverse(running(F.transform(F.reverse(every), lambda s: F.when(
            stays(s), F.lit(last) - s["start"]).otherwise(0)), larger))

    def kept(around: Column) -> Column:
        return F.filter(around["every"], lambda s, i: stays(s) | (
            (around["ends"][i] <= s["start"]) & (F.lit(last) - around["starts"][i] >= s["end"])))

    return bound(spans, lambda every: bound(F.struct(
        every.alias("every"), ends(every).alias("ends"), starts(every).alias("starts")), kept))


def of_kind(spans: Column, kind: str, order: int) -> Column:
    """Label spans with their kind and its place in the listing of kinds."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("kind_order"), s["end"].alias("end"),
        F.lit(kind).alias("kind"), s["value"].alias("value")))


def listing(spans: Column) -> Column:
    """``kind:start:end`` of every span in the order given, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
