"""Column naming for element paths, which may contain dots, namespace URIs and mixed case."""

import hashlib
import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")

# Timestamp and partition columns that the zones add to every record.
TIME_COLUMNS = (*HOUR_PARTITION_COLUMNS, "processing_time", "date_partition")

ROOT_TEXT_COLUMN = "_text"
OTHER_PATHS_COLUMN = "_other"
ERROR_COLUMN = "xml_error"

_SNAKE_CASE_PATTERN = re.compile(r"[a-z][a-z0-9]*(_[a-z0-9]+)*")


def backticked(name: str) -> str:
    """Quote an identifier with backticks for use in SQL or DDL."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(backticked(name))


def add_prefix(prefix: str, path: str, sep: str = "_") -> str:
    """Prepend a prefix to a path or name, omitting the separator if either is empty."""
    return sep.join(filter(None, [prefix, path]))


def path_to_column_name(path: str, reserved: Collection[str] = ()) -> str:
    """Return the wide-table column name for an element path.

    A snake_case path is used as is, unless it collides with a time column, the error column or
    ``reserved``. Other paths get a readable stem and a hash suffix, as in ``bin_code__11c7126057``.
    The name is derived from the path alone, so it is stable across files written on different days,
    and no two names differ only by case.
    """
    if not path:
        return ROOT_TEXT_COLUMN
    reserved_names = {name.lower() for name in (*TIME_COLUMNS, ERROR_COLUMN, *reserved)}
    if _SNAKE_CASE_PATTERN.fullmatch(path) and path not in reserved_names:
        return path
    tokens = re.findall(r"[A-Za-z0-9]+", re.sub(r"\{[^}]*\}", "", path))
    stem = "_".join(tokens[-6:]) or "path"
    return f"{stem}__{hashlib.sha256(path.encode()).hexdigest()[:10]}"
