"""Names for helper columns that no column of the input has."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(name: str, *frames: DataFrame) -> str:
    """``name``, made longer until none of the frames has such a column (in any case of letters)."""
    taken = {c.lower() for frame in frames for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name
