"""Column expressions that extract metadata from log file paths."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class LogFamily(NamedTuple):
    """A log file type and its glob relative to the log root. `*` does not match slashes."""

    name: str
    glob: str

    @property
    def pattern(self) -> str:
        """The glob as an unanchored regular expression."""
        return "[^/]*".join(re.escape(part) for part in self.glob.split("*"))


# The agent's log file locations, in ingestion order.
PROJECT_FOLDERS = "projects/*"
SESSION = LogFamily("session", f"{PROJECT_FOLDERS}/*.jsonl")
SUBAGENT = LogFamily("subagent", f"{PROJECT_FOLDERS}/*/subagents/*.jsonl")
HISTORY = LogFamily("history", "history.jsonl")
FAMILIES = (SESSION, SUBAGENT, HISTORY)


def get_log_family(path: Column, log_root: Column) -> Column:
    """Return the name of the log family matching `path` under `log_root`, or null if none does."""
    relative_path = F.substr(path, F.length(log_root) + 2)
    matches = [
        F.when(relative_path.rlike(rf"\A{family.pattern}\z"), family.name)
        for family in FAMILIES
    ]
    return F.when(path.startswith(F.concat(log_root, F.lit("/"))), F.coalesce(*matches))


def get_family_rank(family_name: Column) -> Column:
    """Return a log family's 1-based position in the ingestion order."""
    return F.array_position(
        F.lit([family.name for family in FAMILIES]), family_name
    ).cast("int")


def project_of(path: Column) -> Column:
    """Extract the last directory whose parent is named `projects`, falling back to the full path."""
    return F.regexp_replace(path, r"(?s)\A(?:.*/)?projects/([^/]+)/.*\z", "$1")


def in_subagent_folder(path: Column) -> Column:
    """Check whether the file's parent directory is named `subagents`."""
    return F.substring_index(path, "/", -2).startswith("subagents/")
