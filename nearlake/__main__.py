"""The command line: ``python -m nearlake``, or this file given to ``spark-submit``."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nearlake.errors import NearlakeError
from nearlake.models.encoder import BATCH_SIZE
from nearlake.operators.packages import verify_package_files
from nearlake.operators.requests import deduplicate_text_requests
from nearlake.operators.search import DEFAULT_K
from nearlake.plans.dataset import build_dataset, open_dataset
from nearlake.runtime import materialize, qualify_path, scratch_scope
from nearlake.sources.corpus import get_dump_provenance, scan_corpus
from nearlake.sources.files import build_folder_inventory
from nearlake.sources.model_files import load_encoder
from nearlake.sources.tables import write_table

_MAX_DISPLAY_ROWS = 100


def _build(
    spark: SparkSession, dump: str, model: str, onnx_file: str | None, **options
) -> None:
    """Publish a searchable dataset from a folder of Parquet files with id, title, url and text."""
    labels = {
        "repository": options.pop("model_name") or model,
        "revision": options.pop("model_revision"),
    }
    encoder = load_encoder(qualify_path(spark, model), onnx_file, **labels)
    origin = get_dump_provenance(
        dump, options.pop("dump_name"), options.pop("dump_revision")
    )
    articles = scan_corpus(spark, qualify_path(spark, dump))
    dataset = build_dataset(
        articles, encoder, origin=origin, order_by="ordinal", **options
    )
    print(json.dumps(dataset.summary()))


def _search(
    spark: SparkSession,
    dataset: str,
    text: list[str] | None,
    requests: str | None,
    results: str | None,
    **options,
) -> None:
    """Search a published dataset for some texts, or for a table of request_id and query_text."""
    if requests:
        typed = deduplicate_text_requests(spark.read.parquet(requests))
    else:
        typed = spark.createDataFrame(
            list(enumerate(text)), "request_id bigint, query_text string"
        )
    hits = open_dataset(spark, dataset).search(typed, **options)
    _write_or_show(
        hits.select("request_id", "rank", "doc_id", "distance", "title", "url"), results
    )


def _verify(spark: SparkSession, folder: str, results: str | None) -> None:
    """Fail if a file of an index package below a folder is missing or changed."""
    report = verify_package_files(
        materialize(build_folder_inventory(spark, folder)), strict=True
    )
    _write_or_show(report.groupBy("manifest_path", "status").count(), results)


def _write_or_show(rows: DataFrame, results: str | None) -> None:
    if results:
        write_table(rows, results)
    else:
        rows.orderBy(*rows.columns[:2]).show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("nearlake")
    commands = parser.add_subparsers(required=True)

    def command(run) -> argparse.ArgumentParser:
        own = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        own.set_defaults(run=run)
        return own

    build = command(_build)
    search = command(_search)
    verify = command(_verify)
    for name in ("dump", "model", "work", "output"):
        build.add_argument(name, help=f"the {name} folder")
    for name in ("dump", "model"):
        build.add_argument(
            f"--{name}-name", help=f"what to call the {name}; by default its path"
        )
        build.add_argument(f"--{name}-revision", help="by default a hash of its files")
    build.add_argument(
        "--onnx-file", help="which graph to use, if the model folder has several"
    )
    build.add_argument("--rows", type=int, help="keep exactly this many documents")
    build.add_argument("--nlist", type=int, help="the number of leaf clusters")
    build.add_argument(
        "--batch-size", type=int, default=BATCH_SIZE, help="texts per model call"
    )
    build.add_argument(
        "--force", action="store_true", help="publish over an output in use"
    )

    search.add_argument("dataset", help="the output folder of a build")
    source = search.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--text", action="append", help="what to search for; may be repeated"
    )
    source.add_argument("--requests", help="a Parquet table of searches")
    search.add_argument("-k", type=int, default=DEFAULT_K, help="hits per search")
    search.add_argument(
        "--nprobe", type=int, dest="probing", help="clusters to read per search"
    )

    verify.add_argument("folder")
    for reporting in (search, verify):
        reporting.add_argument(
            "--results", help="write a Parquet table instead of printing"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(arguments))
    spark = SparkSession.builder.appName("nearlake").getOrCreate()
    try:
        with scratch_scope():
            options.pop("run")(spark, **options)
    except NearlakeError as error:
        raise SystemExit(f"nearlake: {error}") from error


if __name__ == "__main__":
    main()
