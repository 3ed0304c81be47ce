"""Completion markers for output folders.

The marker is stored inside the output folder and written after all data files. Partial output therefore
has no marker, and overwriting the output also removes the marker.
"""

from pyspark.sql import SparkSession

from strikebook.sources import filesystem

_FINISHED_MARKER = "_FINISHED"


def mark_finished(spark: SparkSession, folder: str, note: str) -> None:
    """Write a completion marker to `folder`, with a note recording the settings used to produce it."""
    filesystem.write_marker(spark, f"{folder}/{_FINISHED_MARKER}", note)


def read_finished_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the note in the completion marker of `folder`, or None if there is no marker."""
    return filesystem.read_marker(spark, f"{folder}/{_FINISHED_MARKER}")
