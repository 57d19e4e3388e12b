"""Shared text expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside a lambda over an array would otherwise be
    evaluated again for every element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of ``text``; null counts as empty."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 64) -> Column:
    """Running totals of an array of numbers from 0 up; ``combine`` adds a number to a total (a sum, or a greatest).

    An array can only grow by being copied, so the totals are made in short blocks, and each
    block is then raised by the total before it. That keeps the work in proportion to the array.
    """

    def scan(numbers: Column) -> Column:
        last = lambda done: F.coalesce(F.get(done, F.size(done) - 1), F.lit(0))
        return F.aggregate(numbers, F.array().cast("array<int>"), lambda done, n: F.concat(done, F.array(combine(last(done), n))))

    def raised(blocks: Column) -> Column:
        return bind(scan(F.transform(blocks, lambda b: F.get(b, F.size(b) - 1))), lambda totals: F.flatten(F.transform(
            blocks, lambda b, i: bind(F.coalesce(F.get(totals, i - 1), F.lit(0)), lambda before: F.transform(b, lambda n: combine(before, n))))))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block))
    return bind(F.transform(starts, lambda at: scan(F.slice(values, at, block))), raised)
