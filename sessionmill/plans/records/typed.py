"""The typed view of the log, used as input by every report and analysis.

Raw rows have `path`, `data` (the record's JSON text), `metadata` (the loader's JSON tags) and
`arrival`, any sortable value that increases with ingestion order. Defaults are applied only here:
missing strings become '', missing numbers become 0 and unparseable timestamps become null.

JSON parsing dominates job cost, and Catalyst cannot prune the parser's schema. Each analysis
therefore declares its fields with `requires_fields`, and each record is parsed once, for those
fields only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, wraps
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionmill.functions.json_fields import (
    JSON_WHITESPACE,
    as_boolean,
    as_long,
    as_struct_array,
    as_string,
    as_text,
    or_empty,
    parse_object,
    explode_non_null,
)
from sessionmill.functions.paths import in_subagent_folder, project_of
from sessionmill.functions.times import parse_timestamp
from sessionmill.operators.ranking import latest_per_key
from sessionmill.session import configure

# Rows with the same key are duplicates. The most selective column comes first because Spark sorts
# on a prefix of the leading column.
DECLARED_KEY = ("uuid", "ts_text", "session_id")
# Records with no key fields, such as summaries, are identified by a hash of file path and content.
DEDUP_KEY = (*DECLARED_KEY, "keyless_id")

# Column names mapped to their source JSON paths in a log record.
KEY_JSON_PATHS = {"session_id": "sessionId", "ts_text": "timestamp", "uuid": "uuid"}
TEXT_JSON_PATHS = {
    "parent_uuid": "parentUuid",
    "type": "type",
    "subtype": "subtype",
    "git_branch": "gitBranch",
    "version": "version",
    "model": "message.model",
    "pr_repo": "prRepository",
    "pr_url": "prUrl",
    "summary": "summary",
    "history_project": "project",
    "display": "display",
}
NUMERIC_JSON_PATHS = {
    "input_tokens": "message.usage.input_tokens",
    "output_tokens": "message.usage.output_tokens",
    "cache_read": "message.usage.cache_read_input_tokens",
    "cache_creation": "message.usage.cache_creation_input_tokens",
    "duration_ms": "durationMs",
    "pr_number": "prNumber",
}
CONTENT_JSON_PATH = "message.content"
TAG_JSON_PATHS = {"user_name": "user", "team": "team"}
PATH_FIELDS = {"project": project_of, "by_subagent": in_subagent_folder}
TOOL_ARGUMENTS = (
    "command",
    "description",
    "file_path",
    "pattern",
    "subagent_type",
    "prompt",
)

# SQL types of the small fields that are not derived from message content.
SCALAR_FIELDS = (
    dict.fromkeys([*TEXT_JSON_PATHS, *TAG_JSON_PATHS, "project"], "string")
    | dict.fromkeys(NUMERIC_JSON_PATHS, "bigint")
    | {"by_subagent": "boolean"}
)
CONTENT_FIELDS = (
    "text",  # the content if it is a string, else its text blocks joined by newlines
    "has_text",
    "opening",  # the full content as text if the record is a thread root, else ''
    "blocks",  # all content blocks, with type, id, name and tool arguments
    "tool_calls",  # same schema as `blocks`, filtered to tool calls
    "tools",  # the tool name of each call
    "call_inputs",  # tool calls as pos, call_id, tool_name and a hash of the input
    "tool_events",  # tool calls and results as is_call, call_id, tool_name and failed
)
FIELDS = (*SCALAR_FIELDS, *CONTENT_FIELDS)


class _FieldSpec(NamedTuple):
    value: Column
    members: Sequence[str] = ()


def requires_fields[Analysis: Callable[..., DataFrame]](
    *fields: str, **narrowed: Callable[[], Column]
) -> Callable[[Analysis], Analysis]:
    """Declare the typed fields an analysis requires and expose them as its `fields` attribute.

    `narrowed` defines small columns derived from large fields. `get_records_for_analyses` computes
    them before deduplication to avoid shuffling the large fields. Any that are missing from the
    input are added when the analysis is called.
    """

    def decorator(analysis: Analysis) -> Analysis:
        @wraps(analysis)
        def wrapper(records: DataFrame, *args: object, **kwargs: object) -> DataFrame:
            missing = {
                name: build()
                for name, build in narrowed.items()
                if name not in records.columns
            }
            return analysis(_with_columns(records, missing), *args, **kwargs)

        wrapper.fields, wrapper.narrowed = fields, narrowed
        return wrapper

    return decorator


def typed_copies(raw_df: DataFrame, fields: Iterable[str] = FIELDS) -> DataFrame:
    """Parse the given fields (all by default) from rows holding one JSON object; keep duplicates.

    The deduplication key, `ts` and `day` are always added. Duplicates share these values because
    the timestamp string is part of the key. Previously typed rows, such as those in the raw table,
    are parsed again only if a requested field is missing.
    """
    configure(raw_df.sparkSession)
    existing_columns = (
        set(raw_df.columns) if _key_columns().keys() <= set(raw_df.columns) else set()
    )
    missing_specs = {
        name: _get_field_spec(name) for name in fields if name not in existing_columns
    }
    if existing_columns and not missing_specs:
        return raw_df
    json_paths = chain(
        KEY_JSON_PATHS.values(), *[spec.members for spec in missing_specs.values()]
    )
    parsed_df = raw_df.withColumn("record", _parse_record(_build_schema(json_paths)))
    if missing_specs.keys() & TAG_JSON_PATHS:
        parsed_df = parsed_df.withColumn("tags", _parse_tags())
    field_columns = {name: spec.value for name, spec in missing_specs.items()}
    return parsed_df.withColumns(_key_columns() | field_columns).drop("record", "tags")


def parse_record_keys(raw_df: DataFrame) -> DataFrame:
    """Parse only the deduplication key, `ts` and `day` from rows holding one JSON object."""
    return typed_copies(raw_df, ())


def typed_records(
    raw_df: DataFrame,
    fields: Iterable[str] = FIELDS,
    *,
    collapse_keyless: bool = False,
    **narrowed: Column,
) -> DataFrame:
    """Return the latest row per record with the given typed fields (all by default).

    With `collapse_keyless`, deduplicate on the declared key only, keeping a single keyless record.
    The `narrowed` columns are derived from the fields before the deduplication shuffle.
    """
    key = DECLARED_KEY if collapse_keyless else DEDUP_KEY
    return latest_per_key(
        _with_columns(typed_copies(raw_df, fields), narrowed), key, "arrival"
    )


def get_records_for_analyses(
    raw_df: DataFrame, *analyses: Callable[..., DataFrame]
) -> DataFrame:
    """Return typed records with only the fields and derived columns these analyses require."""
    fields = dict.fromkeys(field for analysis in analyses for field in analysis.fields)
    narrowed = {
        name: build()
        for analysis in analyses
        for name, build in analysis.narrowed.items()
    }
    return typed_records(raw_df, fields, **narrowed)


def _with_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(columns) if columns else df


def _build_schema(paths: Iterable[str]) -> str:
    """Build a DDL schema from dotted paths: `content` is a variant, other leaves are strings."""
    child_paths = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        child_paths[name] += [subpath] if subpath else []

    def get_field_type(name: str) -> str:
        if child_paths[name]:
            return f"struct<{_build_schema(child_paths[name])}>"
        return "variant" if name == "content" else "string"

    return ", ".join(f"{name}: {get_field_type(name)}" for name in child_paths)


def _record_field(path: str) -> Column:
    return F.col(f"record.{path}")


# Cache these expressions: they are immutable, and building them takes thousands of JVM calls.
@cache
def _parse_record(schema: str) -> Column:
    return explode_non_null(parse_object(F.col("data"), schema))


@cache
def _parse_tags() -> Column:
    return parse_object(F.col("metadata"), _build_schema(TAG_JSON_PATHS.values()))


@cache
def _key_columns() -> dict[str, Column]:
    key = {name: or_empty(_record_field(path)) for name, path in KEY_JSON_PATHS.items()}
    is_keyless = (
        (key["uuid"] == "") & (key["ts_text"] == "") & (key["session_id"] == "")
    )
    trimmed_json = F.btrim("data", F.lit(JSON_WHITESPACE))
    fingerprint = F.when(
        is_keyless, F.sha2(F.concat(F.sha2("path", 256), trimmed_json), 256)
    )
    ts = parse_timestamp(key["ts_text"])
    return key | {"keyless_id": or_empty(fingerprint), "ts": ts, "day": F.to_date(ts)}


@cache
def _get_field_spec(name: str) -> _FieldSpec:
    if path := TEXT_JSON_PATHS.get(name):
        return _FieldSpec(or_empty(_record_field(path)), [path])
    if path := NUMERIC_JSON_PATHS.get(name):
        value = F.try_variant_get(F.try_parse_json("data"), f"$.{path}", "variant")
        return _FieldSpec(as_long(_record_field(path), value), [path])
    if tag := TAG_JSON_PATHS.get(name):
        return _FieldSpec(or_empty(F.col("tags")[tag]))
    if derive := PATH_FIELDS.get(name):
        return _FieldSpec(derive(F.col("path")))
    return _get_content_field_spec(name)


def _get_content_field_spec(name: str) -> _FieldSpec:
    block_schema = _build_schema(
        ["id", "name", *[f"input.{argument}" for argument in TOOL_ARGUMENTS]]
    )
    match name:
        case "text":
            return _FieldSpec(_message_text(), [CONTENT_JSON_PATH])
        case "has_text":
            return _FieldSpec(_get_field_spec("text").value != "", [CONTENT_JSON_PATH])
        case "opening":
            parent_spec = _get_field_spec("parent_uuid")
            opening = F.when(
                parent_spec.value == "", as_text(_record_field(CONTENT_JSON_PATH))
            ).otherwise("")
            return _FieldSpec(opening, [CONTENT_JSON_PATH, *parent_spec.members])
        case "blocks":
            return _FieldSpec(
                as_struct_array(
                    _record_field(CONTENT_JSON_PATH), f"type: string, {block_schema}"
                ),
                [CONTENT_JSON_PATH],
            )
        case "tool_calls":
            return _FieldSpec(
                _blocks_of_type("tool_use", block_schema), [CONTENT_JSON_PATH]
            )
        case "tools":
            tool_names = _blocks_of_type("tool_use", "name: string")["name"]
            return _FieldSpec(F.transform(tool_names, or_empty), [CONTENT_JSON_PATH])
        case "call_inputs":
            return _FieldSpec(_hash_call_inputs(), [CONTENT_JSON_PATH])
        case "tool_events":
            type_spec = _get_field_spec("type")
            return _FieldSpec(
                _tool_events(type_spec.value), [CONTENT_JSON_PATH, *type_spec.members]
            )
    raise ValueError(f"records have no field {name!r}; they have {', '.join(FIELDS)}")


def _blocks_of_type(block_type: str, block_schema: str) -> Column:
    blocks = as_struct_array(
        _record_field(CONTENT_JSON_PATH), f"type: string, {block_schema}"
    )
    return F.coalesce(
        F.filter(blocks, lambda block: block["type"] == block_type), F.array()
    )


def _message_text() -> Column:
    blocks = as_struct_array(
        _record_field(CONTENT_JSON_PATH), "type: string, text: string"
    )
    text_blocks = F.filter(
        blocks, lambda block: (block["type"] == "text") & (block["text"] != "")
    )
    return F.coalesce(
        F.array_join(text_blocks["text"], "\n"),
        as_string(_record_field(CONTENT_JSON_PATH)),
        F.lit(""),
    )


def _hash_call_inputs() -> Column:
    """Hash each tool call's input, excluding `description`, which only annotates the call.

    Variants serialize their fields in a canonical order, so equal inputs have the same hash.
    """

    def build_call_struct(block: Column, pos: Column) -> Column:
        input_map = block["input"].try_cast("map<string, variant>")
        filtered_json = F.to_json(
            F.map_filter(input_map, lambda name, _: name != "description")
        )
        input_json = F.coalesce(filtered_json, F.to_json(block["input"]), F.lit("null"))
        call = F.struct(
            pos.alias("pos"),
            or_empty(block["id"]).alias("call_id"),
            or_empty(block["name"]).alias("tool_name"),
            F.unhex(F.sha2(input_json, 256)).alias("input_digest"),
        )
        return F.when(block["type"] == "tool_use", call)

    blocks = as_struct_array(
        _record_field(CONTENT_JSON_PATH),
        "type: string, id: string, name: string, input: variant",
    )
    return F.array_compact(F.transform(blocks, build_call_struct))


def _tool_events(record_type: Column) -> Column:
    """Extract a record's tool calls or tool results in a common schema so they can be matched."""
    calls = F.transform(
        _blocks_of_type("tool_use", "id: string, name: string"),
        lambda call: _tool_event(True, call["id"], call["name"], F.lit(False)),
    )
    results = F.transform(
        _blocks_of_type("tool_result", "tool_use_id: string, is_error: variant"),
        lambda result: _tool_event(
            False, result["tool_use_id"], F.lit(""), as_boolean(result["is_error"])
        ),
    )
    return F.when(record_type == "assistant", calls).when(
        record_type == "user", results
    )


def _tool_event(
    is_call: bool, call_id: Column, tool_name: Column, failed: Column
) -> Column:
    return F.struct(
        F.lit(is_call).alias("is_call"),
        or_empty(call_id).alias("call_id"),
        or_empty(tool_name).alias("tool_name"),
        failed.eqNullSafe(True).alias("failed"),
    )
