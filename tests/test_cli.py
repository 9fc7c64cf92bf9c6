"""End-to-end CLI tests, from feed collection to progress counters. All posts are synthetic."""

from __future__ import annotations

import json

import pytest

from postharbor import cli
from postharbor.storage.archive import Archive
from postharbor.storage.documents import DocumentStore
from tests.support import land, post, collect_sorted_rows, get_stored_texts


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Run a CLI command in the test Spark session, expanding ``@name`` to ``tmp_path / name``."""
    monkeypatch.setattr(cli, "start_session", lambda name: spark)
    return lambda command: cli.main(
        [
            str(tmp_path / arg[1:]) if arg.startswith("@") else arg
            for arg in command.split()
        ]
    )


def test_collect_ingest_and_monitor(spark, run, tmp_path, capsys):
    texts = ["Cats sing a song", "cats nap", "cats eat", "dogs"]
    messages = [
        {
            "seq": seq,
            "session_id": 3,
            "received_at": "2024-03-09T12:00:00Z",
            "payload": post(seq, text),
        }
        for seq, text in enumerate(texts)
    ]
    land(
        tmp_path / "feed",
        "messages.json",
        [json.dumps(message) for message in messages],
    )

    run("monitor --ledger @ledger --store @store --once")
    path_args = (
        "--feed @feed --landing @landing --ledger @ledger --checkpoint @collector"
    )
    run(f"collect {path_args} --feed-format json --track cats --once")
    run(
        "ingest --landing @landing --store @store --checkpoint @ingest --exclude eat --health @health --once"
    )
    run("monitor --ledger @ledger --store @store --once")
    assert capsys.readouterr().out.splitlines() == [
        "total_received=0  unique_stored=0  session_received=0",
        "total_received=3  unique_stored=2  session_received=3",
    ]

    run("catch-up --landing @landing --store @other --checkpoint @catch-up")
    assert get_stored_texts(DocumentStore(spark, str(tmp_path / "other"))) == {
        "1": "cats nap",
        "2": "cats eat",
    }


def test_search_lookup_audit_backfill_and_archive(spark, run, tmp_path):
    def run_and_collect(command: str, *columns: str) -> list[tuple]:
        output_dir = f"result-{len(list(tmp_path.iterdir()))}"
        run(f"{command} --output @{output_dir}")
        return collect_sorted_rows(
            spark.read.parquet(str(tmp_path / output_dir)), *columns
        )

    ingested_file = "posts_2024-03-09-1200.log"
    missed_file = "posts_2024-03-09-1201.log"
    land(
        tmp_path / "landing",
        ingested_file,
        [post(1, "ann sings a song"), post(2, "ann waves"), "ann broke this"],
    )
    run("ingest --landing @landing --store @store --checkpoint @ingest --once")
    land(tmp_path / "landing", missed_file, [post(3, "old"), post(3, "bob waves")])

    assert run_and_collect("search ann --landing @landing", "post_id") == [
        (1,),
        (2,),
        (None,),
    ]
    assert run_and_collect("lookup 1 2 3 --store @store", "doc") == [
        (post(2, "ann waves"),)
    ]
    outcomes = run_and_collect(
        "audit --landing @landing --store @store", "file_name", "line_no", "outcome"
    )
    assert [outcome for _, _, outcome in outcomes] == [
        "excluded",
        "stored",
        "invalid",
        "superseded",
        "missing",
    ]
    assert run_and_collect(
        f"backfill {missed_file} --landing @landing --store @store", "text", "action"
    ) == [("bob waves", "inserted")]
    with pytest.raises(SystemExit, match="unknown.log"):
        run("backfill unknown.log --landing @landing --store @store")

    run("archive --landing @landing --archive @archive")
    assert collect_sorted_rows(
        Archive(spark, str(tmp_path / "archive")).posts(), "hour", "id"
    ) == [
        (12, 1),
        (12, 2),
        (12, 3),
        (12, 3),
    ]


def test_ship_ingest_and_repair(spark, run, tmp_path):
    land(
        tmp_path / "closed", "a.log", [post(1, "whole"), post("2", "quoted"), "broken"]
    )
    run("ship --source @closed --destination @landing")
    run(
        "ingest --published --landing @landing --store @store --checkpoint @ingest --quarantine @rejected --once"
    )
    run("repair --quarantine @rejected --store @store --output @outcomes")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "outcomes")), "outcome"
    ) == [("stored",), ("unrepaired",)]
    assert get_stored_texts(DocumentStore(spark, str(tmp_path / "store"))) == {
        "1": "whole",
        "2": "quoted",
    }


def test_ingest_filters_with_trained_model(spark, run, empty_capture, tmp_path, capsys):
    run(f"train --data {empty_capture} --model @model")
    assert "balanced_accuracy" in capsys.readouterr().out
    land(
        tmp_path / "landing",
        "a.log",
        [post(1, "band tour song radio music"), post(2, "my husband")],
    )
    run(
        "ingest --landing @landing --store @store --checkpoint @ingest --model @model --once --exclude"
    )
    assert get_stored_texts(DocumentStore(spark, str(tmp_path / "store"))) == {
        "2": "my husband"
    }


def test_named_query_writes_output(spark, run, odd_capture, tmp_path):
    run(f"query progress_report --data {odd_capture} --output @report")
    assert spark.read.parquet(str(tmp_path / "report")).columns == [
        "total_received",
        "unique_stored",
        "session_received",
    ]


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["ingest", "--landing", "a", "--store", "b"],
        ["ingest", "--landing", "a", "--store", " ", "--checkpoint", "c"],
        ["collect", "--feed", "a", "--ledger", "b", "--checkpoint", "c"],
        ["query", "unknown", "--data", "a"],
    ],
)
def test_rejects_invalid_arguments_before_starting_spark(monkeypatch, arguments):
    monkeypatch.setattr(cli, "start_session", pytest.fail)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
