"""Build the manifests that pin a release's model and document table."""

from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform
from pyspark.sql.types import IntegralType, StructType

from nearlake import storage
from nearlake.errors import CheckFailed, ArtifactMismatchError
from nearlake.functions.encoding import embedding
from nearlake.layout import (
    DOCUMENTS,
    FORMAT_VERSION,
    MODEL_FOLDER,
    MODEL_MANIFEST,
    SOURCE_MANIFEST,
)
from nearlake.models.encoder import Encoder
from nearlake.sources.files import file_digest, parquet_footer, create_paths_df
from nearlake.sources.index import key_fields
from nearlake.sources.model_files import save_encoder
from nearlake.sources.postings import relativize_entries
from nearlake.sources.tables import ROW_GROUP_ROWS, write_lookup_table

# Maximum element-wise absolute error allowed when another runtime reproduces a probe vector.
PARITY_TOLERANCE = 0.002
PROBE_DECIMALS = 8
STANDARD_PROBE = "Every runtime must turn this sentence into the same vector."

_PROBES_FOLDER = "parity-probes"
_PROBE_SCHEMA = (
    "id bigint, `max-absolute-error` double, text string, vector array<double>"
)


def model_manifest(encoder: Encoder) -> dict[str, Any]:
    """Return the encoder's manifest with the standard parity probe added."""
    vector = (
        encoder.encode([STANDARD_PROBE])[0]
        .astype(np.float64)
        .round(PROBE_DECIMALS)
        .tolist()
    )
    probe = {
        "text": STANDARD_PROBE,
        "vector": vector,
        "max-absolute-error": PARITY_TOLERANCE,
    }
    return encoder.manifest | {"parity-probe": probe}


def verify_parity_probe(encoder: Encoder, manifest: Mapping[str, Any]) -> None:
    """Raise if `encoder` exceeds the tolerance of the manifest's parity probe on this runtime."""
    probe = manifest["parity-probe"]
    actual = encoder.encode([probe["text"]])[0]
    expected = np.array(probe["vector"], np.float64)
    error = (
        np.abs(actual - expected).max() if actual.shape == expected.shape else np.inf
    )
    if not error <= probe["max-absolute-error"]:
        raise ArtifactMismatchError(
            f"the model is off by {error:.3g} on its parity probe"
        )


def record_model(
    encoder: Encoder, folder: str, probes: DataFrame | None = None
) -> dict[str, Any]:
    """Write the model files and then the model manifest to a release `folder`.

    Optional extra `probes` (``id``, ``text``) are embedded and written on the executors, so there
    is no limit on their number. They are stored as JSON Lines in a folder listed in the manifest.
    """
    manifest = model_manifest(encoder)
    save_encoder(encoder, storage.join(folder, MODEL_FOLDER))
    if probes is not None:
        vector = transform(
            "vector", lambda value: F.round(value.cast("double"), PROBE_DECIMALS)
        )
        embedded_df = probes.fillna("", ["text"]).withColumn(
            "vector", embedding(encoder, "text")
        )
        probe_rows = embedded_df.select("id", lit(PARITY_TOLERANCE), "text", vector)
        output_df = probe_rows.toDF(*StructType.fromDDL(_PROBE_SCHEMA).names)
        output_df.write.json(storage.join(folder, _PROBES_FOLDER))
        manifest["parity-probes"] = {"path": _PROBES_FOLDER}
    storage.write_json(storage.join(folder, MODEL_MANIFEST), manifest)
    return manifest


def read_parity_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the extra parity probes referenced by the model manifest in a release `folder`."""
    entry = storage.read_json(storage.join(folder, MODEL_MANIFEST))["parity-probes"]
    return spark.read.json(
        storage.join(folder, entry["path"]), _PROBE_SCHEMA, mode="FAILFAST"
    )


def describe_table(
    df: DataFrame, folder: str, row_count: int, key: str = "doc_id"
) -> dict[str, Any]:
    """The part of a source manifest that describes the ``documents.parquet`` in `folder`."""
    data_files = storage.list_data_files(storage.join(folder, DOCUMENTS))
    if not data_files:
        raise CheckFailed(
            f"found no documents in {folder}; on a cluster, paths need their scheme"
        )
    paths = create_paths_df(df.sparkSession, list(data_files))
    metadata = paths.withColumns(
        {"digest": file_digest("path"), "footer": parquet_footer("path", key)}
    )
    stats = ("min", "max") if isinstance(df.schema[key].dataType, IntegralType) else ()
    entries = metadata.select(
        "path", "digest.*", *(metadata["footer"][s].alias(f"{s}-key") for s in stats)
    )
    return {
        "format-version": FORMAT_VERSION,
        "rows": row_count,
        "row-group-rows": ROW_GROUP_ROWS,
        "key": key_fields(df, [key])[0],
        "columns": df.columns,
        "objects": relativize_entries(
            entries.toArrow().sort_by("path").to_pylist(), folder
        ),
    }


def describe_source(
    documents: DataFrame,
    folder: str,
    dataset_info: Mapping[str, Any],
    encoder: Encoder,
    key: str = "doc_id",
) -> str:
    """Write `documents` as a lookup table, then write the source manifest and return its path."""
    row_count = documents.count()
    written_df = write_lookup_table(
        documents, storage.join(folder, DOCUMENTS), [key], row_count
    )
    provenance = {"dataset": dict(dataset_info), "embedding": model_manifest(encoder)}
    path = storage.join(folder, SOURCE_MANIFEST)
    storage.write_json(
        path, describe_table(written_df, folder, row_count, key) | provenance
    )
    return path
