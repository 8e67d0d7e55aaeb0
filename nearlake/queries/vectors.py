"""Jobs that validate, store and quantize exported vectors."""

from pyspark.sql import DataFrame, SparkSession

from nearlake.functions import lvq
from nearlake.functions.vectors import is_usable
from nearlake.operators import checks, evaluation
from nearlake.plans import vectors as storing
from nearlake.queries.inputs import load_vectors_for_indexing
from nearlake.runtime import scratch_path
from nearlake.sources.tables import read_table


def check_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported vectors by edition and validation status."""
    return checks.check_vectors(read_table(spark, data_dir, "doc_vectors"), ["edition"])


def register_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the well-formed vectors, store them and register them as ``unit_vectors``."""
    vectors = load_vectors_for_indexing(spark, data_dir)
    stored = storing.register_vectors(
        vectors, "unit_vectors", scratch_path(spark, "vectors")
    )
    return stored.select("doc_id", "norm", "embedding")


def lvq8_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each valid vector to one byte per dimension, using a per-vector value range."""
    valid_df = read_table(spark, data_dir, "doc_vectors").filter(is_usable("embedding"))
    return valid_df.withColumn("coded", lvq.lvq8_encode("embedding")).select(
        "doc_id", "coded.*"
    )


def lvq8_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the LVQ8 quantization error for each edition."""
    return evaluation.lvq8_error_report(
        read_table(spark, data_dir, "doc_vectors"), ["edition"]
    )
