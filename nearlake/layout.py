"""Manifest format version and the file and directory names for index packages and releases."""

FORMAT_VERSION = 1

# Paths relative to an index package.
MANIFEST_NAME = "manifest.json"
POSTINGS_FOLDER = "ivf_postings"
POSTINGS_MANIFEST = "ivf_postings/manifest.json"

# Paths relative to a release.
DOCUMENTS = "documents.parquet"
INDEX_FOLDER = "index"
INDEX_MANIFEST = "index/manifest.json"
MODEL_FOLDER = "models/encoder"
MODEL_MANIFEST = "model.json"
SOURCE_MANIFEST = "source-manifest.json"

# Rejected input rows, stored alongside each output.
QUARANTINE = "quarantine"
