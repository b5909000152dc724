"""Generate small random datasets that are dense in edge cases.

Ids, timestamps and texts are drawn from small pools, so ties, updates that change a record's type,
cycles and exact boundary values are frequent. All content is synthetic, and the malformed lines
are intentional.
"""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta
from random import Random

from sessionmill.plans.labelling.labels import FLAG_REASONS

# Start just before Monday 00:00, with offsets at and just past 1, 10 and 30 minute gaps.
_START = datetime(2024, 1, 7, 23, 55, tzinfo=UTC)
_STEPS_MS = [
    0,
    900,
    60_000,
    60_001,
    120_000,
    300_000,
    600_000,
    600_001,
    2_400_001,
    4_200_002,
]
_SESSIONS = ["hot"] * 12 + [
    "",
    "S1",
    "s1 ",
    "é",
    "😀",
    "～",
    *[f"s{n}" for n in range(24)],
]
_TEXTS = [
    "",
    " ",
    "go on",
    "go on",
    "ROLL Back now",
    "roll  back",
    "roll bacK",
    "é" * 201,
]
_LOG_PATHS = [
    "projects/shop/a.jsonl",
    "projects/a b+c/b.jsonl",
    "projects/projects/c-history.jsonl",
    "projects/shop/history.jsonl",
    "projects/shop/a/subagents/d.jsonl",
    "history.jsonl",
]
_OTHER_FILES = ["projects/x.jsonl", "projects/shop/a.JSONL", "old/history.jsonl"]
_MALFORMED_LINES = [
    "",
    " \r",
    "42",
    "null",
    "[{}]",
    '{"type":"user"',
    "{} {}",
    '{"a":1}]',
    "{'a':1}",
    "ok",
]
_METADATA = [
    None,
    "{}",
    '{"user":"ann","team":"a"}',
    '{"user":"bo"}',
    '{"user":7}',
    "3",
    "",
    "{x",
]
# Random data rarely repeats a failed call. These calls differ only in a missing vs. null input.
_TOOL_CALL_BLOCKS = [
    {"type": "tool_use", "id": "r"},
    {"type": "tool_use", "id": "r", "input": None},
]
_FAILED_RESULT_BLOCKS = [{"type": "tool_result", "tool_use_id": "r", "is_error": True}]
_RETRY_RECORDS = [
    (
        1,
        {
            "type": "assistant",
            "sessionId": "r",
            "timestamp": 1,
            "message": {"content": _TOOL_CALL_BLOCKS},
        },
    ),
    (
        2,
        {
            "type": "user",
            "sessionId": "r",
            "message": {"content": _FAILED_RESULT_BLOCKS},
        },
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every dataset, keyed by dataset name."""
    rng = Random(seed)
    keys = [_random_key(rng) for _ in range(700)]

    def random_line() -> str:
        if rng.random() < 0.08:
            return rng.choice(_MALFORMED_LINES)
        text = json.dumps(
            _random_record(rng, rng.choice(keys)), ensure_ascii=rng.random() < 0.5
        )
        return rng.choice(["", "", " "]) + text + rng.choice(["", "", "\r"])

    raw = [
        (i * 3, f"/m/{rng.choice(_LOG_PATHS)}", random_line(), rng.choice(_METADATA))
        for i in range(1200)
    ]
    raw += [
        (insert_no, "/m/history.jsonl", json.dumps(record), None)
        for insert_no, record in _RETRY_RECORDS
    ]
    rng.shuffle(raw)
    return (
        {"raw_records": raw}
        | _generate_scan_tables(rng, random_line)
        | _generate_labelling_tables(rng)
    )


def _random_key(rng: Random) -> dict:
    if rng.random() < 0.05:
        return {}
    ts = _START + timedelta(
        rng.choice([0, 0, 0, 9]), milliseconds=rng.choice(_STEPS_MS)
    )
    iso_ts = ts.isoformat(timespec="milliseconds")
    ts_variants = [
        iso_ts,
        iso_ts[:-6] + "Z",
        iso_ts[:-6] + "999Z",
        round(ts.timestamp() * 1000),
    ]
    session_id = rng.choice(_SESSIONS)
    return {
        "sessionId": session_id,
        "timestamp": rng.choice([*ts_variants, *ts_variants, None, "unknown"]),
        "uuid": _random_uuid(rng, session_id),
    }


def _random_uuid(rng: Random, session_id: str) -> str:
    owner_session = rng.choice(_SESSIONS) if rng.random() < 0.01 else session_id
    pool_size = 20 * _SESSIONS.count(owner_session)
    return "" if rng.random() < 0.1 else f"{owner_session}-{rng.randrange(pool_size)}"


def _random_record(rng: Random, key: dict) -> dict:
    choice = rng.choice

    def random_number() -> object:
        return choice([0, 1, 15, 15, 40, 70_000, "12", "n/a", None, -3])

    def random_block() -> object:
        call_id = choice(["", "c1", "c2", "c3"])
        arguments = {name: choice(_TEXTS) for name in ("command", "pattern", "prompt")}
        call = {
            "type": "tool_use",
            "id": call_id,
            "name": choice(
                ["Bash", "bash", "Edit", "Edit", "Write", "Grep", "Task", None]
            ),
            "input": choice(
                [None, *[arguments | {"file_path": f"f{rng.randrange(6)}"}] * 4]
            ),
        }
        is_error = choice([True, "true", 0])
        result = {"type": "tool_result", "tool_use_id": call_id, "is_error": is_error}
        text = {"type": "text", "text": choice(_TEXTS)}
        return choice([call, call, call, call, result, result, text, "stray", None])

    token_types = ("input", "output", "cache_read_input", "cache_creation_input")
    message = {
        "model": choice(["m1", "m2", "M1", "<synthetic>", None]),
        "usage": choice(
            ["none", *[{f"{name}_tokens": random_number() for name in token_types}] * 6]
        ),
        "content": choice(
            [choice(_TEXTS), [random_block() for _ in range(rng.randrange(5))]]
        ),
    }
    other_types = ["system", "progress", "pr-link", "summary", None]
    return key | {
        "type": choice(["user", "assistant"] * 4 + other_types),
        "parentUuid": _random_uuid(rng, key.get("sessionId", "")),
        "subtype": choice(["turn_duration", "turn_duration", "retry"]),
        "gitBranch": choice(["main", "fix", "", None]),
        "version": choice(["1.9", "1.10", "", 2]),
        "message": choice(["text", None, *[message] * 12]),
        "durationMs": random_number(),
        "prRepository": choice(["org/a", "org/b", ""]),
        "prNumber": random_number(),
        "summary": choice(_TEXTS),
        "display": choice(_TEXTS),
    }


def _generate_scan_tables(rng: Random, random_line) -> dict[str, list[tuple]]:
    scans, files, lines = [], [], []
    for scan_id in range(0, 80, 2):
        root = rng.choice(["/m", "/n.(1)", "/srv/projects/o"])
        scans.append(
            (scan_id, root, _START + timedelta(minutes=scan_id), rng.choice(_METADATA))
        )
        paths = [f"{root}/{name}" for name in _LOG_PATHS + _OTHER_FILES] + [
            f"{root}x/history.jsonl"
        ]
        for path in rng.sample(paths, rng.choice([0, 5, 9, 10])):
            files.append((scan_id, path, _START, rng.choice([1, 1, 2])))
            lines += [
                (scan_id, path, i + 1, random_line()) for i in range(rng.randrange(7))
            ]
    lines.append((999, "/m/history.jsonl", 1, "{}"))
    scans.append((0, "/retired", _START - timedelta(days=2), None))
    return {"log_scans": scans, "log_files": files, "log_lines": lines}


def _generate_labelling_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    session_ids = [*_SESSIONS, *[f"d{i}" for i in range(90)]]

    def random_label_line(session_id: object) -> str:
        fields = {"session_id": session_id}
        for flag, reason in FLAG_REASONS.items():
            fields |= {
                flag: choice([True, False, False, None, "true", 1]),
                reason: choice(["why", 5]),
            }
        return (
            choice(_MALFORMED_LINES)
            if rng.random() < 0.15
            else json.dumps(fields) + choice(["", "\r"])
        )

    transcripts = [
        None,
        "",
        "x" * 50,
        "😀" * 50,
        "x" * 51,
        "y" * 60 + "\n=== SESSION d1 ===\nz",
        " " * 70,
    ]
    digests = [
        (
            i * 2,
            choice(session_ids),
            choice(["p", "P", None]),
            choice(["t", "", None]),
            choice([2, None]),
        )
        + (choice(transcripts),)
        for i in range(200)
    ]
    label_log = [
        (i + 1, random_label_line(choice([*session_ids[:60], None, 7])))
        for i in range(70)
    ]
    prompts, replies = [], []
    for batch_id in range(14):
        asked_ids = rng.choices(session_ids, k=rng.randrange(7))
        markers = [
            f"=== SESSION {sid} ===" + choice(["", "", "", "\r", " x"])
            for sid in asked_ids
        ]
        prompts.append((batch_id, "\n".join([*markers, "quote\r=== SESSION d2 ==="])))
        for _ in range(rng.randrange(3)):
            answer = "\n".join(
                random_label_line(sid)
                for sid in [*asked_ids[1:], *asked_ids[-1:], choice(session_ids)]
            )
            reply = (
                len(replies) + 1,
                batch_id,
                choice([answer, answer, answer, None, "No."]),
            )
            replies += [reply] * choice([1, 1, 2])
    return {
        "session_digests": digests,
        "label_log": label_log,
        "prompt_files": prompts[1:],
        "model_replies": replies,
    }
