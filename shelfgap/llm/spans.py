"""Column expressions for text spans. ``start`` and ``end`` are zero-based code point offsets; ``end`` is exclusive."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it for each array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array in O(n log n) by doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda total, i: F.when(i < stride, total).otherwise(
                combine(total, F.get(acc, i - stride))
            ),
        )

    def last_step(array: Column) -> Column:
        return F.length(F.bin(F.greatest(F.size(array) - 1, F.lit(0)))) - 1

    return let(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), last_step(array)), array, scan_step
        ),
    )


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def spans_from_lengths(lengths: Column, gaps: Column) -> Column:
    """Return the spans of consecutive segments, given their lengths and the length of the gap before each."""

    def build_spans(sizes: Column) -> Column:
        ends = prefix_scan(
            F.zip_with(sizes, gaps, lambda size, gap: size + gap), operator.add
        )
        return F.zip_with(sizes, ends, lambda size, end: span(end - size, end))

    return let(lengths, build_spans)


def match_spans(text: Column, pattern: str) -> Column:
    """Return leftmost non-overlapping matches as ``start, end, matched``. The pattern must not match an empty string."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        spans = spans_from_lengths(string_lengths(matches), string_lengths(gaps))
        spans_with_text = F.zip_with(
            spans,
            matches,
            lambda match_span, matched: match_span.withField("matched", matched),
        )
        return F.when(F.size(matches) > 0, spans_with_text).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def string_lengths(strings: Column) -> Column:
    return F.transform(strings, lambda string: F.length(string))
