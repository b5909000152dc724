"""Run the labelling model on the executors, and provide two offline stub models.

Transcripts can contain secrets, so no remote model is built in: the caller decides where they go.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from sessionmill.operators.shipping import register_pickle_by_value
from sessionmill.plans.labelling.labels import FLAG_REASONS
from sessionmill.plans.labelling.prompts import MARKER_PATTERN

register_pickle_by_value(__name__)
logger = logging.getLogger(__name__)

Model = Callable[[str], str | None]

# Heuristic keyword regex for each flag.
FLAG_PATTERNS = {
    "remarkable": r"surprising\w*|unusual\w*|remarkabl\w+|never seen|times faster",
    "user_corrected_agent": r"my mistake|i misread|i was wrong|you are right|incorrect",
    "agent_was_right": r"i stand by|you were right|i disagreed",
    "sensitive_info": r"credential|password is|api key|secret key|@[\w-]+\.[a-z]{2,}",
}


def query_model(
    prompts: DataFrame, model: Model, concurrency: int | None = None
) -> DataFrame:
    """Send each `prompt` to the model; return its `batch_id`, `session_ids` and the `reply`.

    At most `concurrency` calls run at once, by default one per core. A call that raises yields a
    null reply, so that one bad batch does not fail the others. Every action on the result calls
    the model again, so write it to storage before using it.
    """

    def call_model(batch_id: int, prompt: str) -> str | None:
        try:
            return model(prompt)
        except Exception:
            logger.exception("the model failed on batch %d", batch_id)
            return None

    def query_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            replies = [
                call_model(*batch) for batch in zip(pdf["batch_id"], pdf["prompt"])
            ]
            yield pdf[["batch_id", "session_ids"]].assign(reply=replies)

    num_partitions = concurrency or prompts.sparkSession.sparkContext.defaultParallelism
    partitioned = prompts.select("batch_id", "session_ids", "prompt").repartition(
        num_partitions, "batch_id"
    )
    return partitioned.mapInPandas(
        query_partition, "batch_id bigint, session_ids array<string>, reply string"
    )


def dry_run_model(prompt: str) -> str:
    """Set the flags from the low bits of each session id's last character, for no-cost dry runs."""

    def get_reasons(session_id: str) -> dict[str, str]:
        code_point = ord(session_id[-1])
        return {
            flag: "dry run"
            for bit, flag in enumerate(FLAG_REASONS)
            if code_point >> bit & 1
        }

    return "\n".join(
        _format_label_line(sid, get_reasons(sid))
        for sid, _ in _split_prompt_sessions(prompt)
        if sid
    )


def cue_model(prompt: str) -> str:
    """Set each flag whose keyword regex matches the session text, as an offline baseline."""

    def get_reasons(text: str) -> dict[str, str]:
        matches = {
            flag: re.search(pattern, text, re.IGNORECASE)
            for flag, pattern in FLAG_PATTERNS.items()
        }
        line_nos = {
            flag: text.count("\n", 0, match.start())
            for flag, match in matches.items()
            if match
        }
        return {
            flag: f"wording in line {line_no} of the session"
            for flag, line_no in line_nos.items()
        }

    return "\n".join(
        _format_label_line(sid, get_reasons(text))
        for sid, text in _split_prompt_sessions(prompt)
    )


def _split_prompt_sessions(prompt: str) -> Iterator[tuple[str, str]]:
    _, *parts = re.split(MARKER_PATTERN, prompt, flags=re.MULTILINE)
    return zip(parts[::2], parts[1::2])


def _format_label_line(session_id: str, reasons: dict[str, str]) -> str:
    label: dict[str, str | bool] = {"session_id": session_id}
    for flag, reason in FLAG_REASONS.items():
        label |= {flag: flag in reasons, reason: reasons.get(flag, "")}
    return json.dumps(label)
