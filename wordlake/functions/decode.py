"""Turn stored object bytes into text, as a text-file reader would.

The steps are: gunzip when the object name ends in ``.gz``, drop a leading
UTF-8 byte-order mark, and replace invalid UTF-8 with U+FFFD per maximal
invalid subsequence (``make_valid_utf8`` follows the same rule as Python's
``errors="replace"``).

Spark SQL has no gzip function, so gunzipping is the one step done in
Python, through an Arrow-batched pandas UDF. Only compressed objects send
their bytes to Python: every other row passes a null.
"""

from __future__ import annotations

import gzip
import sys
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors do
# not need the package installed to run the gunzip UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GZIP_SUFFIX = ".gz"
BYTE_ORDER_MARK = bytearray(b"\xef\xbb\xbf")


def _gunzip_one(data: bytes | None) -> bytes | None:
    if data is None:
        return None
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None


@F.pandas_udf(T.BinaryType())
def gunzip(data: pd.Series) -> pd.Series:
    """Decompress complete gzip streams; a damaged stream gives null."""
    return data.map(_gunzip_one)


def is_gzip_name(name: Column) -> Column:
    return name.endswith(GZIP_SUFFIX)


def object_bytes(content: Column, name: Column) -> Column:
    """The object's bytes after gunzip (null when a ``.gz`` object is damaged)."""
    compressed = is_gzip_name(name)
    return F.when(compressed, gunzip(F.when(compressed, content))).otherwise(content)


def drop_byte_order_mark(data: Column) -> Column:
    """Bytes without one leading UTF-8 byte-order mark."""
    has_mark = F.substring(data, 1, 3) == F.lit(BYTE_ORDER_MARK)
    return F.when(has_mark, F.substring(data, 4, 2147483647)).otherwise(data)


def bytes_to_text(data: Column) -> Column:
    """Drop a leading byte-order mark, then decode UTF-8 with replacement.

    The mark is removed from the bytes, so the UTF-8 repair runs once per
    object; for a valid mark this equals dropping U+FEFF after decoding.
    """
    return F.make_valid_utf8(drop_byte_order_mark(data).cast("string"))


def object_text(content: Column, name: Column) -> Column:
    """Decoded text of one stored object; null when its gzip stream is damaged."""
    return bytes_to_text(object_bytes(content, name))
