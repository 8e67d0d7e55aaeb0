"""Read tables that are range-partitioned by an integer key, with key ranges in the manifest."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from nearlake import storage
from nearlake.functions.batches import apply_arrow_udf
from nearlake.sources.tables import empty_table


@dataclass(frozen=True, eq=False)
class KeyedFiles:
    """File entries with a ``path`` relative to `folder` and optional ``min-key``/``max-key``."""

    spark: SparkSession
    folder: str
    entries: Sequence[Mapping[str, Any]]
    schema: str
    key: str = "doc_id"

    def _read(self, entries: Sequence[Mapping[str, Any]]) -> DataFrame:
        if not entries:
            return empty_table(self.spark, self.schema)
        paths = (storage.join(self.folder, entry["path"]) for entry in entries)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def all(self) -> DataFrame:
        return self._read(self.entries)

    def holding(self, df: DataFrame) -> DataFrame:
        """Read the files that may contain a key from `df`, pruning the rest by key range."""
        without_stats = [
            entry for entry in self.entries if entry.get("max-key") is None
        ]
        with_stats = [
            entry for entry in self.entries if entry.get("max-key") is not None
        ]
        with_stats.sort(key=lambda entry: entry["max-key"])
        min_keys, max_keys = (
            np.array([entry[bound] for entry in with_stats])
            for bound in ("min-key", "max-key")
        )

        def find_file_indices(keys: pa.Array) -> pa.Array:
            indices = max_keys.searchsorted(keys)
            return pa.array(
                indices, mask=indices >= min_keys.searchsorted(keys, "right")
            )

        matches = df.select(
            apply_arrow_udf(find_file_indices, "bigint", self.key).alias("place")
        )
        (file_indices,) = matches.agg(collect_set("place")).first()
        return self._read(
            [*without_stats, *(with_stats[i] for i in sorted(file_indices))]
        )
