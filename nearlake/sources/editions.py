"""Read the per-edition indexes of a corpus as a single logical index."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from nearlake import storage
from nearlake.errors import CheckFailed
from nearlake.functions.batches import lengths_to_offsets
from nearlake.functions.expressions import constant_at, index_of
from nearlake.layout import MANIFEST_NAME
from nearlake.models.probing import LeafMap
from nearlake.sources.index import Index, open_index, fields_to_ddl
from nearlake.sources.postings import (
    LeafFile,
    prune_files_by_cluster,
    filter_by_clusters,
    read_posting_files,
)


@dataclass(frozen=True, eq=False)
class EditionIndexes:
    """Per-edition indexes, each with the edition as its first key column.

    They are searched as a single index, with one scope per edition and global leaf IDs assigned
    consecutively across editions.
    """

    spark: SparkSession
    key_fields: Sequence[Mapping[str, str]]
    members: Mapping[str, Index]

    @property
    def by(self) -> str:
        """The name of the edition column."""
        return self.key_fields[0]["name"]

    @property
    def key(self) -> list[str]:
        return [*(field["name"] for field in self.key_fields[1:]), self.by]

    def scope(self) -> Column:
        """Return the scope ID of each row's edition, or null if the edition is not in `members`."""
        return index_of(list(self.members), self.by)

    def catalog(self) -> DataFrame:
        """Return each edition's ``nlist``, ``ntotal`` and ``manifest_path``."""
        rows = [
            (edition, index.settings["nlist"], index.ntotal, index.manifest_path)
            for edition, index in self.members.items()
        ]
        schema = f"`{self.by}` string, nlist int, ntotal bigint, manifest_path string"
        return self.spark.createDataFrame(rows, schema)

    def stored_postings(self, cids: np.ndarray | None = None) -> DataFrame:
        """Read postings with edition-local cluster IDs. `cids` is only used for file pruning."""
        paths, offset = [], 0
        for index in self.members.values():
            local_cids = None if cids is None else cids - offset
            paths += map(
                index.path,
                prune_files_by_cluster(index.posting_files.files, local_cids),
            )
            offset += index.settings["nlist"]
        return read_posting_files(
            self.spark, paths, fields_to_ddl(self.key_fields)
        ).drop("file")

    @cached_property
    def leaf_map(self) -> LeafMap:
        leaf_maps = [index.leaf_map for index in self.members.values()]
        scope_offsets = lengths_to_offsets(
            [len(leaf_map.cids) for leaf_map in leaf_maps]
        )
        centroids = np.concatenate([leaf_map.centres for leaf_map in leaf_maps])
        postings = np.concatenate([leaf_map.postings for leaf_map in leaf_maps])
        return LeafMap(np.arange(scope_offsets[-1]), centroids, postings, scope_offsets)

    @property
    def leaf_files(self) -> list[LeafFile]:
        return [
            LeafFile(file.path, offset + file.first, offset + file.last, offset)
            for index, offset in zip(
                self.members.values(), self.leaf_map.scopes.tolist()
            )
            for file in index.leaf_files
        ]

    def postings(self, cids: np.ndarray | None = None) -> DataFrame:
        """Read postings with the global cluster IDs of `leaf_map`, filtered to `cids` if given."""
        df = self.stored_postings(cids).withColumn("_scope", self.scope())
        offset = constant_at(self.leaf_map.scopes, "bigint", "_scope")
        df = df.withColumn("cid", offset + col("cid"))
        return df if cids is None else filter_by_clusters(df, cids)


def open_completed_indexes(spark: SparkSession, root: str) -> dict[str, Index]:
    """Open the index in each subdirectory of `root` that has a manifest, keyed by edition."""
    manifest_paths = (
        storage.join(root, name, MANIFEST_NAME) for name in storage.entries(root)
    )
    indexes = (
        open_index(spark, path) for path in manifest_paths if storage.exists(path)
    )
    return {index.manifest["edition"]: index for index in indexes}


def open_edition_indexes(spark: SparkSession, root: str) -> EditionIndexes:
    if indexes := open_completed_indexes(spark, root):
        key_fields = next(iter(indexes.values())).settings["source-key-fields"]
        return EditionIndexes(spark, key_fields, indexes)
    raise CheckFailed(f"no edition has an index in {root}")
