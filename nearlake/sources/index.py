"""Read and write index packages, which consist of a codebook, postings and a manifest.

    manifest.json                    settings, cluster offsets, every file's size and hash
    roots.parquet                    root_id, cid_begin, cid_end, centroid
    centroids.parquet                cid, cid_bucket, lo, scale, code
    ivf_postings/cid_bucket=NNNNNN/  key columns, cid, lo, scale, code

The manifest is written last and files are immutable. Files not in the manifest are ignored.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from nearlake import storage
from nearlake.errors import (
    InvalidOptionError,
    CheckFailed,
    ArtifactMismatchError,
    OutputExistsError,
    BroadcastTooLargeError,
)
from nearlake.functions.lvq import CODE_COLUMNS, CODE_SCHEMA
from nearlake.layout import FORMAT_VERSION, MANIFEST_NAME
from nearlake.models.codebook import MAX_LEAVES, Codebook
from nearlake.models.probing import LeafMap
from nearlake.runtime import qualify_path
from nearlake.sources.files import require_files
from nearlake.sources.postings import (
    LeafFile,
    PostingFiles,
    prune_files_by_cluster,
    filter_by_clusters,
    read_posting_files,
    write_postings,
)

ROOTS_SCHEMA = "root_id bigint, cid_begin bigint, cid_end bigint, centroid array<float>"
LEAVES_SCHEMA = f"cid bigint, cid_bucket bigint, {CODE_SCHEMA}"

_RESERVED_NAMES = {
    "cid",
    "cid_bucket",
    *CODE_COLUMNS,
    "file",
    "distance",
    "rank",
    "reason",
}


@dataclass(frozen=True, eq=False)
class Index:
    """An open index. If set, `exact_codebook` is probed instead of the stored 8-bit codebook."""

    spark: SparkSession
    manifest_path: str
    manifest: dict[str, Any]
    exact_codebook: Codebook | None = None

    @property
    def settings(self) -> dict[str, Any]:
        return self.manifest["index"]

    @property
    def key(self) -> list[str]:
        return [field["name"] for field in self.settings["source-key-fields"]]

    @property
    def key_schema(self) -> str:
        return fields_to_ddl(self.settings["source-key-fields"])

    @property
    def ntotal(self) -> int:
        return self.settings["ntotal"]

    @property
    def model(self) -> dict[str, Any] | None:
        """The manifest of the encoder that produced the vectors, if they were embedded from text."""
        return self.manifest.get("embedding")

    @property
    def posting_files(self) -> PostingFiles:
        metadata = self.manifest["postings"]
        return PostingFiles(
            metadata["files"], np.array(metadata["cluster-rows"], np.int64)
        )

    @property
    def files(self) -> list[dict[str, Any]]:
        """All file entries in the manifest."""
        hierarchy = self.manifest["hierarchy"]
        return [
            hierarchy["roots"],
            hierarchy["centroids"],
            *self.manifest["postings"]["files"],
        ]

    def path(self, relative_path: str) -> str:
        return storage.join(storage.parent(self.manifest_path), relative_path)

    def _codebook_path(self, component: str) -> str:
        return self.path(self.manifest["hierarchy"][component]["path"])

    @cached_property
    def codebook(self) -> Codebook:
        if self.exact_codebook is not None:
            return self.exact_codebook
        if self.settings["nlist"] > MAX_LEAVES:
            raise BroadcastTooLargeError(
                f"{self.manifest_path} has more than {MAX_LEAVES} leaves"
            )
        paths = map(self._codebook_path, ("roots", "centroids"))
        return Codebook.from_stored(*map(storage.read_parquet, paths))

    @property
    def is_placed_by_codes(self) -> bool:
        """Whether postings were assigned using the 8-bit leaf centroids stored in the package."""
        return self.manifest["hierarchy"].get("assigned-by") == "lvq8"

    @property
    def placing_codebook(self) -> Codebook:
        """The codebook used to assign postings to leaves. New postings must use the same one."""
        if self.exact_codebook is None and not self.is_placed_by_codes:
            raise ArtifactMismatchError(
                f"{self.manifest_path} must be opened with its full-precision codebook"
            )
        return self.codebook

    @cached_property
    def leaf_map(self) -> LeafMap:
        codebook = self.codebook
        cluster_rows = self.posting_files.cluster_rows
        return LeafMap(
            codebook.cids, codebook.leaves, cluster_rows, np.array([0, codebook.nlist])
        )

    @property
    def leaf_files(self) -> list[LeafFile]:
        cid_ranges = {
            e["path"]: (e["min-cid"], e["max-cid"]) for e in self.posting_files.files
        }
        return [
            LeafFile(self.path(path), *cid_range)
            for path, cid_range in cid_ranges.items()
        ]

    def require_codebook(self, codebook: Codebook) -> None:
        if self.manifest["hierarchy"]["codebook-sha256"] != codebook.fingerprint:
            raise ArtifactMismatchError(
                f"{self.manifest_path} was made with another codebook"
            )

    def roots(self) -> DataFrame:
        return self.spark.read.schema(ROOTS_SCHEMA).parquet(
            self._codebook_path("roots")
        )

    def leaves(self) -> DataFrame:
        return self.spark.read.schema(LEAVES_SCHEMA).parquet(
            self._codebook_path("centroids")
        )

    def postings(
        self, cids: Sequence[int] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the postings for the given leaves, or all postings if `cids` is None.

        Files are pruned by cluster range, and predicate pushdown skips row groups in the rest.
        """
        cids = None if cids is None else np.unique(np.asarray(cids, np.int64))
        paths = map(
            self.path, prune_files_by_cluster(self.manifest["postings"]["files"], cids)
        )
        df = read_posting_files(self.spark, sorted(set(paths)), self.key_schema)
        if cids is not None:
            df = filter_by_clusters(df, cids)
        extra_columns = ["file"] if with_file else []
        return df.select(*self.key, "cid", "cid_bucket", *CODE_COLUMNS, *extra_columns)

    def describe_leaves(self) -> DataFrame:
        """Return each leaf's ``postings`` count and the min and max of the last key column."""
        key_column = self.key[-1]
        leaf_stats = (
            self.postings()
            .groupBy("cid")
            .agg(
                count("*").alias("postings"),
                F.min(key_column).alias(f"min_{key_column}"),
                F.max(key_column).alias(f"max_{key_column}"),
            )
        )
        roots = self.roots().select(col("root_id").alias("cid_bucket"))
        leaves = self.leaves().join(roots, "cid_bucket").select("cid", "cid_bucket")
        return leaves.join(leaf_stats, "cid", "left").fillna(0, ["postings"])


def open_index(
    spark: SparkSession, path: str, codebook: Codebook | None = None
) -> Index:
    """Open an index from its manifest path or folder, and check that all listed files exist.

    Pass the full-precision `codebook` it was built with to use that for assignment and probing.
    """
    path = qualify_path(spark, path)
    manifest_path = (
        path if path.endswith(".json") else storage.join(path, MANIFEST_NAME)
    )
    manifest = storage.read_json(manifest_path)
    version = manifest.get("format-version") if isinstance(manifest, dict) else None
    if version is True or version != FORMAT_VERSION:
        raise CheckFailed(
            f"{manifest_path} has format version {version!r}, not {FORMAT_VERSION}"
        )

    index = Index(spark, manifest_path, manifest, codebook)
    require_files(
        spark, [index.path(entry["path"]) for entry in index.files], manifest_path
    )
    if codebook is not None:
        index.require_codebook(codebook)
    return index


def fields_to_ddl(fields: Sequence[Mapping[str, str]]) -> str:
    return ", ".join(f"`{field['name']}` {field['type']}" for field in fields)


def key_fields(df: DataFrame, key: Sequence[str]) -> list[dict[str, str]]:
    """Return the names and types of the key columns in manifest format."""
    if not key or isinstance(key, str) or set(key) & _RESERVED_NAMES:
        raise InvalidOptionError(
            f"key must be a list of columns other than {sorted(_RESERVED_NAMES)}"
        )
    return [
        {"name": name, "type": df.schema[name].dataType.jsonValue()} for name in key
    ]


def index_settings(
    dimension: int,
    nlist: int,
    fields: Sequence[Mapping[str, str]],
    ntotal: int | None = None,
) -> dict[str, Any]:
    """Return the manifest's ``index`` section: the build settings, which are compared on reuse."""
    settings = {
        "metric": "cosine",
        "posting-encoding": "lvq8",
        "dimension": int(dimension),
        "nlist": int(nlist),
        "source-key-fields": list(fields),
    }
    return settings if ntotal is None else settings | {"ntotal": int(ntotal)}


def write_codebook(
    codebook: Codebook, folder: str, quantized_leaves: pa.Table | None = None
) -> dict[str, Any]:
    """Write the two codebook files and return the manifest's ``hierarchy`` section.

    If the codebook was decoded from `quantized_leaves`, those are written unchanged.
    """
    roots, leaves = codebook.to_stored()
    hierarchy = {
        "root-count": len(codebook.root_ids),
        "cid-offsets": codebook.cid_offsets.tolist(),
        "centroid-encoding": "lvq8",
        "codebook-sha256": codebook.fingerprint,
        "assigned-by": "lvq8" if codebook.is_coded else "full-precision",
    }
    for part, table in {
        "roots": roots,
        "centroids": quantized_leaves or leaves,
    }.items():
        name = storage.find_unused_name(folder, part, ".parquet")
        hierarchy[part] = {
            "path": name,
            **storage.write_parquet(storage.join(folder, name), table),
        }
    return hierarchy


def write_manifest(
    path: str,
    dimension: int,
    fields: Sequence[Mapping[str, str]],
    hierarchy: Mapping[str, Any],
    posting_files: PostingFiles,
    **extra: Any,
) -> dict[str, Any]:
    """Publish an index by writing its manifest. The package UUID is derived from the content."""
    cluster_rows = posting_files.cluster_rows
    manifest = {
        "format-version": FORMAT_VERSION,
        "index": index_settings(
            dimension, len(cluster_rows), fields, cluster_rows.sum()
        ),
        "hierarchy": hierarchy,
        "postings": {
            "files": posting_files.files,
            "cluster-rows": cluster_rows.tolist(),
        },
        **{name: value for name, value in extra.items() if value is not None},
    }
    content = json.dumps(manifest, sort_keys=True)
    manifest["package-uuid"] = str(uuid.uuid5(uuid.NAMESPACE_OID, content))
    storage.write_json(path, manifest)
    return manifest


def require_no_index(folder: str) -> None:
    if storage.exists(storage.join(folder, MANIFEST_NAME)):
        raise OutputExistsError(f"{folder} already holds an index")


def write_index(
    postings: DataFrame,
    folder: str,
    codebook: Codebook,
    key: Sequence[str] = ("doc_id",),
    model: Mapping[str, Any] | None = None,
) -> Index:
    """Write a new index package from prepared `postings`. Cache them if expensive to recompute."""
    require_no_index(folder)
    path = storage.join(folder, MANIFEST_NAME)
    files = write_postings(postings, folder, codebook, key)
    hierarchy = write_codebook(codebook, folder)
    fields = key_fields(postings, key)
    manifest = write_manifest(
        path, codebook.dimension, fields, hierarchy, files, embedding=model
    )
    return Index(postings.sparkSession, path, manifest, codebook)
