"""A commit log of versioned JSON documents. Tables and models are published by writing the next version."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillwright.errors import ConcurrentWriteError
from tillwright.sources import files


@dataclass(frozen=True)
class VersionLog:
    """A log of immutable versions, numbered consecutively from 1. Version 0 is the empty document."""

    spark: SparkSession
    folder: str

    def latest_version(self) -> int:
        """Find the latest version by binary search, because streaming writes too many to list on every batch."""
        low, high = 0, 1
        while files.exists(self.spark, self._file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if files.exists(self.spark, self._file(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, version: int) -> dict:
        """Read the document for the given version."""
        return (
            json.loads(files.read_text(self.spark, self._file(version)))
            if version
            else {}
        )

    def write(self, version: int, document: dict) -> None:
        """Write a version, raising ``ConcurrentWriteError`` if another job has already published it."""
        if not files.write_text_if_absent(
            self.spark, self._file(version), json.dumps(document)
        ):
            raise ConcurrentWriteError(
                f"another job published version {version} in {self.folder}"
            )

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"
