"""Building blocks of the operators that run on built-in expressions alone."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    concat,
    decode,
    encode,
    floor,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where a lambda uses it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running totals of an array under an associative ``combine``, in log n sweeps."""

    def sweep(totals: Column, power: Column) -> Column:
        step = call_function("shiftleft", lit(1), power)
        return transform(
            totals,
            lambda x, i: when(i >= step, combine(totals[i - step], x)).otherwise(x),
        )

    def sweeps(array: Column) -> Column:
        last = floor(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last), array, sweep)

    return bind(values, sweeps)


def find_regex_matches(
    text: Column, pattern: str, group: int = 0, whole: bool = False
) -> Column:
    """``(start, end, value)`` of a group in each leftmost, non-overlapping match.

    Positions are code points from 0, the end exclusive. The group must end where the match
    ends, and the pattern must not match empty text. With ``whole``, ``start`` is the match's.
    """

    def placed(covered: Column, end: Column, value: Column) -> Column:
        start = end - length(covered)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate(found: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(found))
        steps = zip_with(gaps, found, lambda gap, match: length(gap) + length(match))
        located = zip_with(
            prefix_scan(steps, lambda a, b: a + b),
            regexp_extract_all(text, lit(pattern), group) if group else found,
            lambda end, value: placed(value, end, value),
        )
        if whole and group:
            located = zip_with(
                found,
                located,
                lambda match, part: placed(match, part["end"], part["value"]),
            )
        return when(size(found) > 0, located).otherwise(F.array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate)


def total(values: Column) -> Column:
    """The sum of an array of whole numbers, as a long."""
    return aggregate(values, lit(0).cast("long"), lambda so_far, value: so_far + value)


def between(data: Column, spans: Column, unit: int = 1) -> Column:
    """The bytes before, between and after sorted, disjoint spans counted in ``unit`` bytes."""

    def parts(whole: Column) -> Column:
        return zip_with(
            concat(F.array(lit(0)), spans["end"]),
            concat(spans["start"], F.array((length(whole) / unit).cast("int"))),
            lambda start, end: substring(whole, unit * start + 1, unit * (end - start)),
        )

    return bind(data, parts)


def text_between(text: Column, spans: Column) -> Column:
    """``between`` for a text and spans of code points, in time linear in the text.

    Cutting UTF-8 at a code point reads everything before it, so the text is cut as UTF-32.
    Decoding drops a leading byte order mark, so each part is given one that it can spare.
    """
    parts = between(encode(text, "UTF-32"), spans, 4)
    return transform(
        parts, lambda p: decode(concat(lit(_BYTE_ORDER_MARK), p), "UTF-32")
    )
