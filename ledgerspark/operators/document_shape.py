"""The shape of filing documents: every field and type that occurs in them, by period."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.filing_json import is_single_json_object
from ..plans.partitioning import spread_rows
from ..sources.archive import filing_files

_ESCAPES = str.maketrans({"~": "~0", "/": "~1", "[": "~2"})
_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def paths_and_types(document: str) -> set[tuple[str, str]]:
    """Path and type of each value of a JSON document.

    A member adds ``/`` and its key to the path, an element ``/[]``.  In keys, ``~``, ``/`` and
    ``[`` are written ``~0``, ``~1`` and ``~2``.  Of a repeated key the last value counts.
    """

    def number(_: str) -> float:
        return 0.0

    found, left = set(), [("", json.loads(document, parse_int=number, parse_float=number, strict=False))]
    while left:
        path, value = left.pop()
        found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            left += [(f"{path}/{key.translate(_ESCAPES)}", member) for key, member in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}/[]", element) for element in value]
    return found


def document_shape(entries: DataFrame) -> DataFrame:
    """``filings`` of each period that have a value of some ``type`` at some ``path``.

    ``readable`` counts the period's readable filings, and ``first_seen`` is true in the first
    period that has the type at the path.  A filing is reduced to its distinct paths, and a
    task's filings to counts, before anything is shuffled.
    """
    docs = spread_rows(filing_files(entries, with_content=True), "location").where(is_single_json_object("content"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for year, quarter, content in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                seen.update((year, quarter, path.encode(errors="replace").decode(), kind) for path, kind in paths_and_types(content))
            rows = [[*key, filings] for key, filings in seen.items()]
            if rows:
                types = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), types, strict=True)],
                    ["year", "quarter", "path", "type", "filings"],
                )

    counted = docs.select("year", "quarter", "content").mapInArrow(count, "year int, quarter int, path string, type string, filings long")
    shape = counted.groupBy("year", "quarter", "path", "type").agg(F.sum("filings").alias("filings"))
    # Every readable filing is an object, at the empty path.  There is one row for each period.
    readable = F.first(F.when(F.col("path") == "", F.col("filings")), ignorenulls=True).over(Window.partitionBy("year", "quarter"))
    first = F.min(F.struct("year", "quarter")).over(Window.partitionBy("path", "type"))
    return shape.select(
        "year", "quarter", "path", "type", "filings", readable.alias("readable"), (first == F.struct("year", "quarter")).alias("first_seen")
    )
