import json
from pathlib import Path

import pytest

from nearlake.__main__ import main
from nearlake.sources.corpus import CORPUS_COLUMNS
from nearlake.sources.model_files import save_encoder


def test_build_search_and_verify(spark, table, encoder, folder, capsys):
    dump_dir, model_dir, work_dir, output_dir = (
        f"{folder}/{name}" for name in ("dump", "model", "work", "output")
    )
    table("articles").select(*CORPUS_COLUMNS).repartition(3).write.parquet(dump_dir)
    save_encoder(encoder, model_dir)

    main(
        [
            "build",
            dump_dir,
            model_dir,
            work_dir,
            output_dir,
            "--rows",
            "50",
            "--nlist",
            "5",
        ]
    )
    manifest_path = Path(json.loads(capsys.readouterr().out)["manifest_path"])
    assert json.loads(manifest_path.read_text())["index"]["ntotal"] == 50
    with pytest.raises(SystemExit, match="in use"):
        main(["build", dump_dir, model_dir, work_dir, output_dir])

    query_args = ["--text", "bal", "--text", "tusk"]
    main(["search", output_dir, *query_args, "-k", "3", "--results", f"{folder}/hits"])
    hits_df = spark.read.parquet(f"{folder}/hits").select("request_id", "rank")
    assert sorted(hits_df.collect()) == [
        (request_id, rank) for request_id in (0, 1) for rank in (1, 2, 3)
    ]

    main(["verify", output_dir])
    assert "|ok" in capsys.readouterr().out
    manifest_path.with_name("roots.parquet").write_bytes(
        b"deliberately overwritten by this test"
    )
    with pytest.raises(SystemExit, match="roots.parquet"):
        main(["verify", output_dir])
