"""Column expressions that run in linear time over a string or an array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 128
_CODE_POINT_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it in a loop."""
    return F.get(F.transform(F.array(value), lambda bound: body(bound)), 0)


def coalesce_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array.

    ``combine`` must be associative with identity 0. Appending to an array copies it, so the scan
    runs within blocks and then across them.
    """
    zero = F.lit(0).cast("long")

    def scan(array: Column, initial: Column) -> Column:
        return F.aggregate(
            array,
            F.array(initial).cast("array<long>"),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_blocks(array: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(_BLOCK)
        )
        return F.transform(starts, lambda start: F.slice(array, start, _BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        prefixes = scan(
            F.transform(blocks, lambda block: F.aggregate(block, zero, combine)), zero
        )
        scanned = F.zip_with(
            blocks,
            F.slice(prefixes, 1, F.size(blocks)),
            lambda block, prefix: F.slice(scan(block, prefix), 2, _BLOCK),
        )
        return F.flatten(scanned)

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def cumulative_sums(values: Column) -> Column:
    """Return the inclusive running totals of an integer array."""
    return prefix_scan(values, lambda acc, x: acc + x)


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` slices by code point offset.

    ``substring`` scans from the start of the text on every call. Here the text is converted once
    to a fixed-width encoding, so the cost of a slice depends only on its length.
    """

    def apply_body(code_points: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_pos = (start * _CODE_POINT_BYTES + 1).cast("int")
            encoded = code_points.substr(
                byte_pos, ((end - start) * _CODE_POINT_BYTES).cast("int")
            )
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), encoded), "UTF-32")

        return body(slice_text)

    return bind_once(F.encode(F.make_valid_utf8(text), "UTF-32"), apply_body)
