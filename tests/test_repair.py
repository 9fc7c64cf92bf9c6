"""Tests for repairing and replaying quarantined lines. The posts are synthetic and deliberately malformed."""

from __future__ import annotations

import json
import time

from postharbor.operators.mending import repair_lines
from postharbor.sources.landing import LandingFolder
from postharbor.storage.documents import DocumentStore
from postharbor.streaming.ingest import Ingest
from postharbor.streaming.job import CrashSimulator
from postharbor.streaming.repair import Quarantine, QuarantiningIngestJob
from tests.support import land, post, collect_sorted_rows, get_stored_texts, create_df

VALID_LINE = post(7, 'braces } { and "quotes" 🙂 \\', id_str="7", user={"id": 1})
OTHER_FIELDS = '"user":{"id":"3"},"text":"\\"id\\":\\"4\\" {","price":1.50,"of":"id"'
# Maps each input line to its expected (repair type, repaired line).
REPAIR_CASES = {
    f'{{{OTHER_FIELDS}, "id" : "007"}}': ("quoted_id", f'{{{OTHER_FIELDS}, "id":7}}'),
    '{"\\u0069d":"9223372036854775807","text":42}': (
        "quoted_id",
        '{"id":9223372036854775807,"text":42}',
    ),
    f'{{"id":null,{OTHER_FIELDS},"id_str":"8"}}': (
        "id_str",
        f'{{"id":8,{OTHER_FIELDS},"id_str":"8"}}',
    ),
    f' {{{OTHER_FIELDS},"id_str":"8"}}': (
        "id_str",
        f'{{"id":8,{OTHER_FIELDS},"id_str":"8"}}',
    ),
    f'{{"id":1,"text":"cut in a str{VALID_LINE}': ("glued", VALID_LINE),
    f"{VALID_LINE}{VALID_LINE} ": ("glued", f"{VALID_LINE} "),
    "{" * 20_000 + VALID_LINE: ("glued", VALID_LINE),
}
UNREPAIRABLE_LINES = [
    '{"id":"9223372036854775808","text":"too large"}',
    '{"id":"-1","id_str":"1","text":"signed"}',
    '{"id":1.0,"id_str":"1","text":"a fraction"}',
    '{"id":"1","text":null}',
    f'{{"id":1,"text":"cut","retweeted_status":{post(2, "embedded")}',
    f"[{VALID_LINE}]",
    f"{VALID_LINE} x",
    VALID_LINE[:-1],
    VALID_LINE[1:],
    '{"limit":{"track":7}}',
    "",
    None,
]


def test_repairs_each_corruption_type_and_preserves_other_fields(spark):
    repaired_df = repair_lines(
        create_df(
            spark,
            "line string",
            [(line,) for line in [*REPAIR_CASES, *UNREPAIRABLE_LINES]],
        )
    )
    actual = {row.line: (row.repair, row.mended) for row in repaired_df.collect()}
    assert actual == REPAIR_CASES | dict.fromkeys(UNREPAIRABLE_LINES, (None, None))


def test_repair_avoids_quadratic_copying_on_line_with_many_values(spark):
    tags = ["tag"] * 700_000
    start_time = time.monotonic()
    row = repair_lines(
        create_df(spark, "line string", [(post("5", "long", tags=tags),)])
    ).first()
    assert (row.repair, json.loads(row.mended)) == (
        "quoted_id",
        {"id": 5, "text": "long", "tags": tags},
    )
    assert time.monotonic() - start_time < 60


def test_repair_is_idempotent_and_does_not_overwrite_newer_versions(spark, tmp_path):
    lines = [
        post(1, "old"),
        post("1", "mended"),
        post("2", "outdated"),
        post(2, "newer"),
        post("3", "a song"),
        "?",
    ]
    land(
        tmp_path / "landing", "a.log", [*lines, post("4", "first"), post("4", "second")]
    )
    store = DocumentStore(spark, str(tmp_path / "store"))
    quarantine = Quarantine(spark, str(tmp_path / "quarantine"))
    job = QuarantiningIngestJob(Ingest(store, str(tmp_path / "checkpoint")), quarantine)
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    CrashSimulator(job).run_once(landing.stream())
    job.run_once(landing.stream())
    assert get_stored_texts(store) == {"1": "old", "2": "newer"}

    def run_repair():
        return [
            row.outcome for row in quarantine.repair(store).orderBy("version").collect()
        ]

    assert run_repair() == [
        "stored",
        "superseded",
        "excluded",
        "unrepaired",
        "superseded",
        "stored",
    ]
    assert get_stored_texts(store) == {"1": "mended", "2": "newer", "4": "second"}
    rows_before_rerun = collect_sorted_rows(store.get([1, 2]))
    land(tmp_path / "landing", "b.log", [post(4, "third")])
    job.run_once(landing.stream())
    assert run_repair() == [
        "stored",
        "superseded",
        "excluded",
        "unrepaired",
        "superseded",
        "superseded",
    ]
    assert (
        collect_sorted_rows(store.get([1, 2])),
        get_stored_texts(store)["4"],
        store.unique_count(),
    ) == (rows_before_rerun, "third", 3)
    assert ("?",) in collect_sorted_rows(quarantine.lines.read(), "line")
