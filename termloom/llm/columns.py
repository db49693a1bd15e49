"""Column expressions shared by several operators. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CODE_POINT_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"

Slicer = Callable[[Column, Column], Column]


def coalesce_empty(column: Column | str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(column, F.lit(""))


def text_tag(text: Column | str = "text") -> Column:
    """Hash ``text`` to distinguish rows with a duplicate or null ``doc_id``."""
    return F.xxhash64(coalesce_empty(text))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it for every array element."""
    return F.transform(F.array(value), func)[0]


def with_slicer(text: Column, func: Callable[[Slicer], Column]) -> Column:
    """Return ``func(slicer)``, where ``slicer(start, end)`` slices ``text`` by code point offsets.

    ``substring`` scans a string from the start, so taking many slices of a long text is quadratic.
    The slicer indexes into a fixed-width UTF-32 copy instead.
    """

    def apply_with_slicer(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            offset = start * _CODE_POINT_BYTES + 1
            size = (end - start) * _CODE_POINT_BYTES
            slice_bytes = F.substring(utf32_bytes, offset.cast("int"), size.cast("int"))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        return func(slice_text)

    return bind(F.encode(text, "UTF-32"), apply_with_slicer)


def literal_pattern(text: Column) -> Column:
    """Escape ``text`` for use as a literal in a regular expression."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")
