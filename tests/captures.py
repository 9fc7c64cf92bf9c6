"""Builders for small test captures: an empty one and one full of edge cases.

All posts, names and malformed lines here are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", tz="UTC")
LONG, TEXT = pa.int64(), pa.string()
AUTHOR_TYPE = pa.struct(
    {
        "screen_name": TEXT,
        "followers_count": LONG,
        "verified": pa.bool_(),
        "location": TEXT,
    }
)
SCHEMAS = {
    "posts": {
        "seq": LONG,
        "session_id": LONG,
        "received_at": TIMESTAMP_TYPE,
        "id": LONG,
        "created_at": TIMESTAMP_TYPE,
        "text": TEXT,
        "full_text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "user_id": LONG,
        "author": AUTHOR_TYPE,
        "in_reply_to_id": LONG,
        "retweet_of_id": LONG,
        "retweet_of_user_id": LONG,
        "retweet_count": LONG,
        "hashtags": pa.list_(TEXT),
    },
    "feed_messages": {
        "seq": LONG,
        "session_id": LONG,
        "received_at": TIMESTAMP_TYPE,
        "payload": TEXT,
    },
    "landed_lines": {"file_name": TEXT, "line_no": LONG, "line": TEXT},
    "landing_files": {
        "file_name": TEXT,
        "closed_at": TIMESTAMP_TYPE,
        "committed_at": TIMESTAMP_TYPE,
    },
    "stored_docs": {"doc_id": TEXT, "doc": TEXT, "written_at": TIMESTAMP_TYPE},
    "collector_sessions": {
        "session_id": LONG,
        "started_at": TIMESTAMP_TYPE,
        "stopped_at": TIMESTAMP_TYPE,
        "exit_reason": TEXT,
    },
    "counter_ledger": {
        "batch_id": LONG,
        "session_id": LONG,
        "flushed_at": TIMESTAMP_TYPE,
        "n": LONG,
    },
    "filter_rules": {"rule_id": LONG, "topic": TEXT, "action": TEXT, "term": TEXT},
    "watched_accounts": {"screen_name": TEXT, "added_at": TIMESTAMP_TYPE},
    "lookup_requests": {
        "request_id": LONG,
        "post_id": LONG,
        "requested_at": TIMESTAMP_TYPE,
    },
    "post_labels": {"post_id": LONG, "reviewer": TEXT, "about_music": pa.bool_()},
}

START_TIME = datetime(2024, 3, 9, 23, 40, tzinfo=UTC)
FIRST_ID = 2**62 + 1
VIRAL_ID = FIRST_ID
IDS = [*range(FIRST_ID, FIRST_ID + 60), 7, 0, -3, 2**63 - 1]
SCREEN_NAMES = ["ann", "Ann", "ann_b", "ann.b", "joanna", "bob"]
WORDS = 'hello night album Album música 100% \\o/ n_w now 🔥 ÜBER かろモ a\nb "quoted" #tag'.split(
    " "
)
RARE_WORDS = ["song", "SONG", "husband", "detour", "radiomusic", "tour2"]
TOPIC_PHRASES = [
    "Tavrin Quolby",
    "#TAVRINQUOLBY",
    "tavrinqquolby",
    "quolby, tavrin",
    "tavrin  quolby",
]
FILE_NAMES = [
    *(
        f"posts_2024-03-{minute}.log"
        for minute in ("09-2349", "09-2350", "09-2359", "10-0000", "10-0230")
    ),
    "posts_2024-13-40-9999.log",
    "a+b %20 [x]=é.log",
    "stray",
    "stray.log",
]


def write_capture(output_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet. Omitted tables are empty and omitted fields are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(table_name, []), pa.schema(columns))
        pq.write_table(table, output_dir / f"{table_name}.parquet", row_group_size=100)
    return str(output_dir)


def write_edge_case_capture(output_dir: Path, seed: int = 1) -> str:
    """Write a capture in which a third of the rows share a hot key and timestamps are out of order relative to ``seq``."""
    generator = EdgeCaseGenerator(seed)
    lines = [
        {
            "file_name": generator.hot(FILE_NAMES),
            "line_no": 3 * i - 50,
            "line": generator.line(),
        }
        for i in range(300)
    ]
    lines[0]["line_no"] = 2**40
    lines += [
        {
            "file_name": "",
            "line_no": -(2**63),
            "line": '\N{BYTE ORDER MARK}{"id":1,"text":"marked"}',
        },
        {
            "file_name": "_x/y",
            "line_no": 2**63 - 1,
            "line": '{"id":2,\n"text":"two lines"}',
        },
    ]
    doc_ids = [*map(str, IDS[::2]), "consumed_raw_posts", "007", "", "12 "]
    rules = [
        *[("star", "exclude", term) for term in ("song", "SONG", "band", None, "")],
        *[
            ("star_strict", "exclude", term)
            for term in ("song", "Album", "MÚSICA", "über", "a\nb", "%")
        ],
        *[
            ("marks", "track", term)
            for term in ("100%", "\\o/", "🔥", "", None, "tavrin quolby")
        ],
        *[
            ("marks", "exclude", "n_w"),
            ("Marks/2", "track", "night"),
            ("1", "track", "o"),
            ("", "track", "hello"),
        ],
        *[("only_exclude", "exclude", "night"), ("other_action", "watch", "night")],
    ]
    return write_capture(
        output_dir,
        posts=generator.shuffled(
            [generator.delivery(seq) for seq in range(-5, 2000, 5)]
        ),
        feed_messages=generator.shuffled(
            [
                generator.arrival(seq, minutes=4) | {"payload": generator.payload()}
                for seq in range(300)
            ]
        ),
        landed_lines=generator.shuffled(lines + lines[:40] + [lines[1]] * 20),
        landing_files=[
            {
                "file_name": name,
                "closed_at": generator.time(),
                "committed_at": generator.time() if i % 3 == 1 else None,
            }
            for i, name in enumerate([*sorted(FILE_NAMES[1:]), "without_lines", "zz"])
        ],
        stored_docs=[
            {
                "doc_id": doc_id,
                "doc": generator.document(doc_id),
                "written_at": generator.time(),
            }
            for doc_id in doc_ids
        ],
        collector_sessions=[
            {
                "session_id": 1,
                "started_at": START_TIME - timedelta(seconds=47.000001),
                "stopped_at": generator.time(),
                "exit_reason": "error",
            },
            {"session_id": 2, "started_at": START_TIME + timedelta(minutes=20)},
            {
                "session_id": 3,
                "started_at": START_TIME + timedelta(days=1),
                "stopped_at": generator.time(),
            },
            {"session_id": 9, "started_at": START_TIME + timedelta(minutes=20)},
        ],
        counter_ledger=[
            {
                "batch_id": generator.hot(range(20)),
                "session_id": generator.pick([0, 1, 3]),
                "flushed_at": generator.time(),
                "n": generator.pick([0, 5, 2**33]),
            }
            for _ in range(60)
        ],
        filter_rules=[
            dict(zip(SCHEMAS["filter_rules"], (rule_id, *rule)))
            for rule_id, rule in enumerate(rules)
        ],
        watched_accounts=[
            {"screen_name": name, "added_at": START_TIME}
            for name in ("ann", "ann", "ann.b", "BOB", "", "joanna")
        ],
        lookup_requests=[
            {
                "request_id": request_id,
                "post_id": generator.maybe(generator.hot(IDS), 0.3),
                "requested_at": START_TIME,
            }
            for request_id in range(90)
        ],
        post_labels=[
            {
                "post_id": generator.pick([*IDS, 99]),
                "reviewer": generator.pick("abc"),
                "about_music": generator.pick([True, False, None]),
            }
            for _ in range(200)
        ],
    )


class EdgeCaseGenerator:
    """Generates random edge-case values, deterministically for a given seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.pick = self._random.choice

    def chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def maybe(self, value, null_probability: float = 0.08):
        return None if self.chance(null_probability) else value

    def hot(self, values):
        return values[0] if self.chance(1 / 3) else self.pick(values)

    def shuffled(self, rows: list) -> list:
        return self._random.sample(rows, len(rows))

    def time(self, minutes: int = 45) -> datetime:
        """Return a timestamp, usually within a microsecond of a half minute, to exercise window and threshold boundaries."""
        half_minutes = self._random.randrange(2 * minutes)
        if 40 <= half_minutes < 46:
            half_minutes = 0
        return START_TIME + timedelta(
            seconds=30 * half_minutes,
            microseconds=self.pick([0, 0, 1, -1, 999, 12_345_678]),
        )

    def text(self) -> str:
        if self.chance(0.3):
            return self.pick(["", "tavrinquolby hello"])
        rare_words = [self.pick(RARE_WORDS), "album"] if self.chance(0.3) else []
        return " ".join(
            self.shuffled(
                [self.pick(TOPIC_PHRASES), *self._random.sample(WORDS, 2), *rare_words]
            )
        )

    def arrival(self, seq: int, minutes: int = 45) -> dict:
        return {
            "seq": seq,
            "session_id": self.hot([1, 2, 3, 4]),
            "received_at": self.time(minutes),
        }

    def delivery(self, seq: int) -> dict:
        post = {"id": self.maybe(self.hot(IDS)), "text": self.maybe(self.text())}
        if self.chance(0.25):
            return self.arrival(seq) | post
        author = {
            "screen_name": self.maybe(self.pick(SCREEN_NAMES)),
            "followers_count": self.maybe(seq),
        }
        details = {
            "created_at": self.maybe(self.time()),
            "full_text": self.maybe(self.text(), 0.7),
            "lang": self.pick(["en", "EN", "und", None]),
            "user_id": self.maybe(self.hot(range(1, 15))),
            "author": self.maybe(author),
            "in_reply_to_id": self.maybe(
                self.pick([*IDS, VIRAL_ID, 99, post["id"]]), 0.2
            ),
            "retweet_of_id": self.maybe(self.hot([*IDS, 98]), 0.5),
            "retweet_of_user_id": self.maybe(self.hot(range(2, 20)), 0.2),
            "hashtags": self.maybe(
                [
                    self.pick([*"abcdefghijklmnAB", "", " a", None, "É"])
                    for _ in range(self.pick([0, 1, 4]))
                ]
            ),
        }
        return self.arrival(seq) | post | details

    def post(self, post_id=None) -> dict:
        user = {
            "id": self.pick([1, 1, 2, 3, 2**60, "4", None, 1.5]),
            "screen_name": self.pick([*SCREEN_NAMES, None, 5]),
            "followers_count": self.pick([10, 20, "many", None]),
            "verified": self.pick([True, False, "true", None]),
        }
        optional_fields = {
            "user": self.pick([user] * 8 + [None, "someone", [user]]),
            "lang": self.pick(["en", "ja", None]),
            "created_at": self.pick(
                ["Sat Mar 09 21:00:01 +0000 2024"] * 6
                + ["unknown", "Sat Feb 31 21:00:01 +0000 2024", None, 5]
            ),
            "retweet_count": self.pick([0, 1, 7, 9, 12, "7", "100+", None, 2**63]),
            "filter_level": self.pick(["low", 3, None]),
            "edit_info": self.pick([{"edits": 2}, {"edits": "2"}, {}, None]),
            "entities": {
                "hashtags": [
                    {"text": self.pick(["a", "A", "b", None])}
                    for _ in range(self.pick([0, 1, 3]))
                ],
                "symbols": [],
            },
            "retweeted_status": self.pick(
                [{"id": self.hot([*IDS, "5"]), "text": self.maybe(self.text())}] * 3
                + ["gone"]
            ),
            "Extra": self.pick(
                [
                    {"numbers": [1, 2.5], "big": 2**70, "never": {}, "whole": 1.0},
                    {"numbers": [], "big": 1, "deep": [[{"a": None}]]},
                ]
            ),
        }
        sampled_fields = {
            name: value for name, value in optional_fields.items() if self.chance(0.7)
        }
        return {
            "id": self.hot(IDS) if post_id is None else post_id,
            "text": self.pick([self.text()] * 20 + [42]),
        } | sampled_fields

    def line(self, post_id=None) -> str:
        post = self.post(post_id)
        valid_json = json.dumps(post, ensure_ascii=self.chance(0.5))
        if self.chance(0.75):
            return valid_json
        corrupted_lines = [
            json.dumps(post | {"id": bad_id})
            for bad_id in (None, str(post["id"]), 1.0, 2**63, [1])
        ]
        corrupted_lines += [
            json.dumps(post | {"text": None}),
            f" {valid_json}\t",
            valid_json[:-9],
            valid_json + valid_json,
            f"{valid_json} x",
            f"{valid_json}]",
            f"[{valid_json}]",
        ]
        return self.pick(
            [
                *corrupted_lines,
                "",
                " \t",
                "null",
                "{}",
                "ann is not JSON",
                '{"limit":{"track":7}}',
                valid_json.replace('"', "'"),
            ]
        )

    def payload(self) -> str | None:
        notices = [
            {"delete": {"status": {"id": self.pick([*IDS[1:20], 98, "7", None])}}},
            {"limit": {"track": self.pick([0, 5, 9, -1, "12"])}},
        ]
        if self.chance(0.2):
            return json.dumps(self.pick(notices), indent=self.pick([None, 1]))
        if self.chance(0.05):
            return json.dumps(self.post(), indent=1)
        return self.maybe(
            self.pick(["", "\x00\t", "\r\n"])
            + self.line()
            + self.pick(["", "\r\n", " \x1f"]),
            0.03,
        )

    def document(self, doc_id: str) -> str:
        return self.line(
            int(doc_id) if doc_id.lstrip("-").isdigit() and self.chance(0.9) else None
        )
