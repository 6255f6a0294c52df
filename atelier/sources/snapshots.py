"""Persisting a changed table and reading it back.

Parquet tables are immutable, so a changed calendar or alterations table is
written to a new location, never over the one being read, and read back with
the declared schema. Reading back also cuts the lineage: later jobs start
from the stored files instead of recomputing the change.
"""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def _location(path: str) -> tuple[str, str, str]:
    parsed = urlparse(path)
    return (parsed.scheme or "file", parsed.netloc, parsed.path.rstrip("/"))


def reads_from(df: DataFrame, path: str) -> bool:
    """Whether any input file of ``df`` lies at or below ``path``."""
    scheme, host, folder = _location(path)
    for source in df.inputFiles():
        s_scheme, s_host, s_path = _location(source)
        if (s_scheme, s_host) == (scheme, host) and (s_path == folder or s_path.startswith(folder + "/")):
            return True
    return False


def save_snapshot(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Write ``df`` to the new location ``path`` and return it as read back.

    Refuses to write where any of ``df``'s input files live. ``schema``
    (default: ``df``'s) is applied on the way back, so names and types are
    exactly as declared.
    """
    if reads_from(df, path):
        raise ValueError(f"refusing to overwrite {path}: it is read by the table being saved")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)
