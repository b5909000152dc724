"""Test every lookup against hand-computed results for a small synthetic log."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from sessionmill.plans.lookups import listings, members, summaries
from tests.support import (
    SESSION_FILE,
    as_line,
    assert_same_rows,
    make_record,
    collect_rows,
    write_data_folder,
)

HISTORY_FILE = "/logs/history.jsonl"
QUESTION = "é" * 151
SUNDAY = date(2024, 1, 7)
MONDAY = date(2024, 1, 8)
QUESTION_TIME = datetime(2024, 1, 7, 23, 59, 59, 900_000)
ANSWER_TIME = datetime(2024, 1, 8, 0, 0, 0, 100_000)
HISTORY_ENTRY_TIME = datetime(1970, 1, 1, 0, 0, 1, 999_000)

_USAGE = {
    "input_tokens": 16,
    "output_tokens": "7",
    "cache_read_input_tokens": 1,
    "cache_creation_input_tokens": 15,
}
_CONTENT_BLOCKS = [{"type": "text", "text": "Done"}, 5, {"type": "tool_use"}]
_REPLY_FIELDS = {
    "timestamp": f"{ANSWER_TIME.isoformat()}Z",
    "parentUuid": "q",
    "version": "2",
}
# Row numbers are list indices. Row 2 supersedes row 0 during deduplication.
LOG_RECORDS = [
    make_record("user", "a") | _REPLY_FIELDS,
    make_record(
        "user",
        "q",
        f"{QUESTION_TIME.isoformat()}Z",
        message={"role": "user", "content": QUESTION},
    ),
    make_record(
        "assistant",
        "a",
        message={"model": "m", "usage": _USAGE, "content": _CONTENT_BLOCKS},
    )
    | _REPLY_FIELDS,
    make_record("assistant", "b", message={"model": "m"})
    | _REPLY_FIELDS
    | {"timestamp": "soon"},
    make_record("assistant", "c", sessionId="s2", message={"model": "<synthetic>"})
    | _REPLY_FIELDS,
    make_record("system", "t1", subtype="turn_duration", durationMs=60_000)
    | _REPLY_FIELDS,
    make_record("system", "t2", subtype="turn_duration", durationMs=90_000)
    | _REPLY_FIELDS,
    {"timestamp": 1999, "display": "hello", "durationMs": 1.5},
]
EXPECTED_ANSWER_ROWS = [(2, "s1", ANSWER_TIME, "m", 7), (3, "s1", None, "m", 0)]


def with_line_numbers(*values) -> list[tuple]:
    return list(enumerate(values, 1))


EXPECTED = {
    listings.records_of_kind: [
        (5, "s1", ANSWER_TIME, 60_000),
        (6, "s1", ANSWER_TIME, 90_000),
    ],
    listings.records_by_path: [(7, "", HISTORY_ENTRY_TIME, HISTORY_FILE)],
    listings.message_list: [
        (1, "s1", QUESTION_TIME, "user", QUESTION),
        (2, "s1", ANSWER_TIME, "assistant", "Done"),
        (3, "s1", None, "assistant", ""),
        (4, "s2", ANSWER_TIME, "assistant", ""),
    ],
    listings.answer_list: EXPECTED_ANSWER_ROWS,
    listings.thread_starts: [(1, "s1", QUESTION_TIME, "q", "user")],
    listings.prompt_previews: [(1, "s1", QUESTION_TIME, QUESTION[:150], 151)],
    listings.history_times: [(7, "1999", HISTORY_ENTRY_TIME.replace(microsecond=0))],
    listings.context_sizes: [
        (2, "s1", ANSWER_TIME, 32, 1 / 32),
        (3, "s1", None, 0, 0.0),
    ],
    listings.timeline: [
        (7, "", HISTORY_ENTRY_TIME, ""),
        (1, "s1", QUESTION_TIME, "user"),
        (2, "s1", ANSWER_TIME, "assistant"),
        (5, "s1", ANSWER_TIME, "system"),
        (6, "s1", ANSWER_TIME, "system"),
        (3, "s1", None, "assistant"),
        (4, "s2", ANSWER_TIME, "assistant"),
    ],
    listings.largest_answers: EXPECTED_ANSWER_ROWS,
    members.member_texts: with_line_numbers("user", *[""] * 6),
    members.member_numbers: with_line_numbers(0, 0, 0, 0, 60_000, 90_000, 0),
    members.member_times: with_line_numbers(
        QUESTION_TIME, ANSWER_TIME, None, *[ANSWER_TIME] * 3, HISTORY_ENTRY_TIME
    ),
    members.member_element_types: with_line_numbers(
        None, "text,,tool_use", *[None] * 5
    ),
    summaries.token_totals: [(16, 7, 1, 15)],
    summaries.tokens_per_user: [("ann", 16, 7, 1, 15)],
    summaries.models_per_project: [("shop", "m", 2, 7)],
    summaries.answer_size_per_version: [("2", 3.5)],
    # 6.25 rounds to 6.2 with half-even rounding.
    summaries.cache_hits_per_model: [("m", 6.2)],
    summaries.team_reach: [("", 1, 2)],
    summaries.records_per_type: [("user", 1), ("assistant", 3), ("system", 2), ("", 1)],
    summaries.blocks_per_type: [
        ("assistant", block_type, 1) for block_type in ("text", "", "tool_use")
    ],
    summaries.missing_keys: [
        ("user", 0, 0, 0),
        ("assistant", 0, 1, 0),
        ("system", 0, 0, 0),
        ("", 1, 0, 1),
    ],
    summaries.records_per_day: [
        (SUNDAY, 1),
        (MONDAY, 4),
        (None, 1),
        (HISTORY_ENTRY_TIME.date(), 1),
    ],
    summaries.sessions_per_week: [(date(2024, 1, 1), 1), (MONDAY, 2)],
    summaries.turns_per_hour: [(0, 2, 75_000.0)],
    summaries.waiting_per_user: [("ann", 2.5, 50.0)],
    summaries.session_spans: [("s1", 1), ("s2", 0)],
    summaries.answers_per_prompt: [("s1", 2.0), ("s2", 0.0)],
    summaries.file_spans: [
        (SESSION_FILE, QUESTION_TIME, ANSWER_TIME),
        (HISTORY_FILE, HISTORY_ENTRY_TIME, HISTORY_ENTRY_TIME),
    ],
    summaries.file_projects: [(SESSION_FILE, "shop"), (HISTORY_FILE, HISTORY_FILE)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rows = [
        (
            insert_no,
            SESSION_FILE if "type" in entry else HISTORY_FILE,
            as_line(entry),
            '{"user":"ann"}',
        )
        for insert_no, entry in enumerate(LOG_RECORDS)
    ]
    return write_data_folder(tmp_path_factory.mktemp("lookups"), raw_records=rows)


@pytest.mark.parametrize("lookup", EXPECTED)
def test_lookup(spark, data_dir, lookup):
    check_order = lookup in (listings.timeline, listings.largest_answers)
    assert_same_rows(
        collect_rows(lookup(spark, data_dir)), EXPECTED[lookup], check_order
    )
