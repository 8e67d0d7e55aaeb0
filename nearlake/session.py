"""SparkSession factory for running the library in local mode."""

from pyspark.sql import SparkSession


def local_session(
    cores: int | str = "*", memory: str = "8g", **overrides: str
) -> SparkSession:
    """Get or create a local session. The defaults are optional and only improve performance."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": "8" if cores == "*" else str(cores),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("nearlake")
    spark = builder.config(map=defaults | overrides).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
