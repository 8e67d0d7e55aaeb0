"""Build and publish a searchable dataset from a raw dump.

The work folder stores the intermediate stages: documents, embeddings and index. The output folder
stores numbered releases, and the latest committed release is the current dataset::

    v000001/documents.parquet/      v000001/models/encoder/    v000001/model.json
    v000001/index/                  v000001/source-manifest.json  (written last)

Stages and releases are append-only. Replacing a dataset publishes a new release, so readers see
either the old files or the new ones, never a mix.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nearlake import storage
from nearlake.errors import (
    CheckFailed,
    ArtifactMismatchError,
    OutputExistsError,
    require_positive,
)
from nearlake.layout import (
    INDEX_FOLDER,
    INDEX_MANIFEST,
    MANIFEST_NAME,
    MODEL_FOLDER,
    MODEL_MANIFEST,
    SOURCE_MANIFEST,
)
from nearlake.models.encoder import BATCH_SIZE, Encoder
from nearlake.operators.checks import require_count
from nearlake.operators.clustering import require_cluster_count
from nearlake.operators.hierarchy import standard_nlist
from nearlake.plans.documents import build_documents
from nearlake.plans.indexing import create_index
from nearlake.plans.manifests import describe_table, record_model, verify_parity_probe
from nearlake.plans.publishing import copy_listed_files
from nearlake.plans.searching import semantic_search
from nearlake.plans.vectors import write_embeddings
from nearlake.runtime import qualify_path, repartition_if_small
from nearlake.sources.index import Index, open_index
from nearlake.sources.keyed_files import KeyedFiles
from nearlake.sources.model_files import load_encoder
from nearlake.sources.tables import SCHEMAS
from nearlake.sources.versions import Version, VersionStore

EMBEDDINGS = "embeddings.parquet"

_EMBEDDINGS_FORM = "packed"
_EMBEDDINGS_SCHEMA = "doc_id bigint, embedding binary"

_log = logging.getLogger(__name__)


def _document_files(spark: SparkSession, version: Version) -> KeyedFiles:
    return KeyedFiles(
        spark, version.folder, version.manifest["objects"], SCHEMAS["live_documents"]
    )


def _read_documents(spark: SparkSession, version: Version) -> DataFrame:
    return _document_files(spark, version).all()


@dataclass(frozen=True, eq=False)
class Dataset:
    """A published release whose artifacts are loaded lazily and validated against its manifest."""

    spark: SparkSession
    release: Version

    @property
    def rows(self) -> int:
        return self.release.manifest["rows"]

    @property
    def document_files(self) -> KeyedFiles:
        return _document_files(self.spark, self.release)

    @cached_property
    def documents(self) -> DataFrame:
        return self.document_files.all()

    @cached_property
    def index(self) -> Index:
        """The index, which must use the document key and have one posting per document."""
        index = open_index(self.spark, self.release.path(INDEX_MANIFEST))
        key = [self.release.manifest["key"]]
        if (index.ntotal, index.settings["source-key-fields"]) != (self.rows, key):
            raise ArtifactMismatchError(
                f"{index.manifest_path} is not the index of its release's documents"
            )
        return index

    @cached_property
    def encoder(self) -> Encoder:
        """The encoder, which must match both manifests and pass their parity probes."""
        model_config = self.release.manifest["embedding"]
        model_source = {name: model_config[name] for name in ("repository", "revision")}
        folder = self.release.path(MODEL_FOLDER)
        encoder = load_encoder(
            folder,
            model_config["onnx-file"],
            max_length=model_config["max-length"],
            **model_source,
        )
        for manifest in (
            model_config,
            storage.read_json(self.release.path(MODEL_MANIFEST)),
        ):
            encoder.require_match(manifest)
            verify_parity_probe(encoder, manifest)
        return encoder

    def search(self, requests: DataFrame, **options: Any) -> DataFrame:
        """Run `semantic_search` with this release's index, documents and encoder."""
        return semantic_search(
            self.index, self.document_files, self.encoder, requests, **options
        )

    def summary(self) -> dict[str, Any]:
        """Return the published file count, total size in bytes and index manifest path."""
        sizes = [info.size for info in storage.files(self.release.folder).values()]
        manifest_path = self.release.path(INDEX_MANIFEST)
        return {
            "files": len(sizes),
            "bytes": sum(sizes),
            "manifest_path": manifest_path,
        }


def open_dataset(spark: SparkSession, output: str) -> Dataset:
    """Open the latest committed release in `output`."""
    release = VersionStore(qualify_path(spark, output), SOURCE_MANIFEST).latest()
    if release is None:
        raise CheckFailed(f"no dataset is published in {output}")
    return Dataset(spark, release)


@dataclass(frozen=True, eq=False)
class DatasetBuild:
    """The stages of `build_dataset`, which can also be run individually.

    A stage is reused if it was committed with the same settings, including the upstream stage ID,
    and passes a row count check. If no version has those settings, it is built in a new folder.
    """

    articles: DataFrame
    encoder: Encoder
    work: str
    origin: Mapping[str, str]
    rows: int | None = None
    nlist: int | None = None
    batch_size: int = BATCH_SIZE
    order_by: str = "source_order"
    run: int | str = field(default_factory=lambda: uuid.uuid4().hex)

    def __post_init__(self):
        options = {
            "rows": self.rows,
            "nlist": self.nlist,
            "batch_size": self.batch_size,
        }
        require_positive(
            **{name: value for name, value in options.items() if value is not None}
        )
        if self.rows and self.nlist:
            require_cluster_count("nlist", self.nlist, self.rows)

    @property
    def spark(self) -> SparkSession:
        return self.articles.sparkSession

    def versions_of(self, stage: str) -> VersionStore:
        return VersionStore(storage.join(qualify_path(self.spark, self.work), stage))

    def _stage(
        self,
        name: str,
        settings: dict[str, Any],
        write: Callable[[str], dict[str, Any]],
        read: Callable[[Version], DataFrame],
    ) -> Version:
        versions = self.versions_of(name)
        for version in versions.newest_first():
            if version.manifest["settings"] == settings:
                require_count(
                    read(version).count(), version.manifest["rows"], version.folder
                )
                return version
        folder = versions.begin()
        metadata = {"settings": settings, "run": self.run, "stage-id": uuid.uuid4().hex}
        return versions.commit(folder, write(folder) | metadata)

    @cached_property
    def documents(self) -> Version:
        def write(folder: str) -> dict[str, Any]:
            table = build_documents(
                self.articles, folder, self.rows, order_by=self.order_by
            )
            return describe_table(table.documents, folder, table.rows)

        settings = {
            "origin": dict(self.origin),
            "rows": self.rows,
            "order-by": self.order_by,
        }
        return self._stage(
            "documents", settings, write, lambda v: _read_documents(self.spark, v)
        )

    def _read_embeddings(self, version: Version) -> DataFrame:
        return self.spark.read.schema(_EMBEDDINGS_SCHEMA).parquet(
            version.path(EMBEDDINGS)
        )

    @cached_property
    def embeddings(self) -> Version:
        def write(folder: str) -> dict[str, Any]:
            documents = repartition_if_small(
                _read_documents(self.spark, self.documents)
            )
            path = storage.join(folder, EMBEDDINGS)
            write_embeddings(
                documents, self.encoder, path, self.batch_size, _EMBEDDINGS_FORM
            )
            return {"rows": self.documents.manifest["rows"]}

        source = self.documents.manifest["stage-id"]
        settings = {
            "documents": source,
            "model": self.encoder.manifest,
            "form": _EMBEDDINGS_FORM,
        }
        return self._stage("embeddings", settings, write, self._read_embeddings)

    @cached_property
    def index(self) -> Version:
        rows = self.documents.manifest["rows"]
        nlist = self.nlist or standard_nlist(rows)
        require_cluster_count("nlist", nlist, rows)

        def write(folder: str) -> dict[str, Any]:
            index = create_index(
                self._read_embeddings(self.embeddings),
                storage.join(folder, INDEX_FOLDER),
                nlist=nlist,
                dimension=self.encoder.dimension,
                model=self.encoder.manifest,
                strict=True,
                stored=True,
            )
            require_count(index.ntotal, rows, "the index")
            return {"rows": rows}

        def read(version: Version) -> DataFrame:
            return open_index(self.spark, version.path(INDEX_MANIFEST)).postings()

        settings = {"embeddings": self.embeddings.manifest["stage-id"], "nlist": nlist}
        return self._stage("index", settings, write, read)

    def publish(self, output: str, force: bool = False) -> Dataset:
        """Run any remaining stages and publish them, excluding the full-precision embeddings."""
        releases = VersionStore(qualify_path(self.spark, output), SOURCE_MANIFEST)
        if not (force or releases.is_unused()):
            raise OutputExistsError(
                f"{output} is in use; force the build to publish over it"
            )
        index = open_index(self.spark, self.index.path(INDEX_MANIFEST))
        stage_keys = ("settings", "run", "stage-id")
        table_manifest = {
            name: value
            for name, value in self.documents.manifest.items()
            if name not in stage_keys
        }

        for orphan in releases.unfinished():
            _log.warning(
                "%s is left from a publish that was killed; it can be removed", orphan
            )
        with releases.attempt() as folder:
            index_folder = storage.join(folder, INDEX_FOLDER)
            copy_specs = [
                (self.documents.folder, folder, table_manifest["objects"]),
                (self.index.path(INDEX_FOLDER), index_folder, index.files),
            ]
            copy_listed_files(self.spark, copy_specs)
            selection = (
                f"first {table_manifest['rows']} qualifying rows in pinned shard order"
            )
            provenance = {
                "dataset": {**self.origin, "selection": selection},
                "embedding": record_model(self.encoder, folder),
            }
            storage.write_json(
                storage.join(index_folder, MANIFEST_NAME), index.manifest
            )
            return Dataset(
                self.spark, releases.commit(folder, table_manifest | provenance)
            )


def build_dataset(
    articles: DataFrame,
    encoder: Encoder,
    work: str,
    output: str,
    *,
    origin: Mapping[str, str],
    rows: int | None = None,
    nlist: int | None = None,
    batch_size: int = BATCH_SIZE,
    force: bool = False,
    order_by: str = "source_order",
) -> Dataset:
    """Build documents from `articles`, embed and index them, and publish the result to `output`.

    `origin` is recorded in the manifest and must change whenever the articles do, because it
    determines whether completed stages in `work` are reused; see `get_dump_provenance`. `rows`
    defaults to all documents and `nlist` to the standard size. Set `force` to publish to an
    `output` that is already in use.
    """
    build = DatasetBuild(
        articles, encoder, work, origin, rows, nlist, batch_size, order_by
    )
    dataset = build.publish(output, force)
    _log.info("published %s", dataset.summary())
    return dataset


def rebuild_dataset(
    original: Dataset,
    articles: DataFrame,
    encoder: Encoder,
    work: str,
    output: str,
    *,
    origin: Mapping[str, str],
    order_by: str = "source_order",
) -> Dataset:
    """Rebuild and publish `original`. The input revisions must match those in its manifest."""
    expected = original.release.manifest
    actual = {"dataset": origin, "embedding": encoder.manifest}
    if mismatched := [
        name
        for name in actual
        if actual[name]["revision"] != expected[name]["revision"]
    ]:
        raise ArtifactMismatchError(
            f"{original.release.folder} records other revisions for {mismatched}"
        )
    sizes = {"rows": original.rows, "nlist": original.index.settings["nlist"]}
    return build_dataset(
        articles, encoder, work, output, origin=origin, order_by=order_by, **sizes
    )
