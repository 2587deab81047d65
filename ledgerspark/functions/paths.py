"""Column expressions over archive paths.

An archive is a root folder whose top-level folders are reporting periods
named ``<year><any one character>QTR<quarter>``, e.g. ``2020.QTR1`` or
``2019_QTR3``.  A filing file sits directly inside a period folder.  Every
function here returns a Spark ``Column`` so the logic runs inside whole-stage
codegen on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A period folder name: four digits, any one character, "QTR", quarter 1-4.
PERIOD_FOLDER_REGEX = r"^([0-9]{4})[^/]QTR([1-4])\z"

# A path of exactly two segments whose first segment is a period folder.
PERIOD_FILE_REGEX = r"^([0-9]{4})[^/]QTR([1-4])/([^/]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_count(path: str | Column) -> Column:
    """Number of ``/``-separated segments of a relative path."""
    return F.size(F.split(_col(path), "/", -1))


def first_segment(path: str | Column) -> Column:
    return F.substring_index(_col(path), "/", 1)


def file_name(path: str | Column) -> Column:
    return F.substring_index(_col(path), "/", -1)


def period_year(folder: str | Column) -> Column:
    """Integer year of a period folder name, null when the name is no period."""
    f = _col(folder)
    return F.when(f.rlike(PERIOD_FOLDER_REGEX), F.regexp_extract(f, PERIOD_FOLDER_REGEX, 1).cast("int"))


def period_quarter(folder: str | Column) -> Column:
    """Integer quarter (1-4) of a period folder name, null when no period."""
    f = _col(folder)
    return F.when(f.rlike(PERIOD_FOLDER_REGEX), F.regexp_extract(f, PERIOD_FOLDER_REGEX, 2).cast("int"))


def is_hidden_name(name: str | Column) -> Column:
    """Names starting with ``.`` or ``_`` are hidden or bookkeeping files."""
    return _col(name).rlike(r"^[._]")


def is_filing_file(path: str | Column = "path", is_dir: str | Column = "is_dir",
                   length: str | Column = "length") -> Column:
    """A non-empty, non-hidden file directly inside a period folder.

    The extension does not matter; folders, deeper files, loose root files
    and files in folders that are not periods are excluded.
    """
    p = _col(path)
    return (
        ~_col(is_dir)
        & p.rlike(PERIOD_FILE_REGEX)
        & ~is_hidden_name(file_name(p))
        & (_col(length) > 0)
    )


def quarter_end(year: str | Column, quarter: str | Column) -> Column:
    """First instant (UTC) of the quarter after ``(year, quarter)``."""
    y = _col(year)
    q = _col(quarter)
    return F.make_timestamp(
        F.when(q == 4, y + 1).otherwise(y),
        F.when(q == 4, F.lit(1)).otherwise(q * 3 + 1),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"),
    )
