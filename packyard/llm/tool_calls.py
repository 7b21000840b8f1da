"""Format chat logs with tool use as canonical JSON, placing each result after its tool call.

A log has one row per message: `conv_id`, `turn`, `role` and `text`, and optionally `tool_calls`,
an array of `id`, `name` and `arguments` (JSON text), and `tool_call_id`, which marks the message
as the result of that call. Results may be logged anywhere, even before their call. An argument of
the form `{"$result": "<id>"}` references the result of another call, which must come first.

Calls and results are hash-joined on conversation and call id: in memory if one task holds the whole
conversation, and with a shuffle join otherwise. The calls of one message are topologically sorted
into dependency levels (`wave`): a level's calls, then their results, then the dependent calls.
Invalid records are never dropped; validation errors are reported in `problems`:

    unknown_tool, malformed_arguments, invalid_arguments (with the violated rule), missing_call_id,
    duplicate_call_id, unanswered_call, unknown_dependency (no such call in this or an earlier
    message), dependency_cycle, orphan_result, duplicate_result
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from packyard.llm.json_values import (
    Schema,
    canonical_json,
    check_schema,
    parse_json,
    iter_violations,
)
from packyard.llm.tasks import Columns, iter_bounded_slices, map_batches
from packyard.operators.joins import null_safe_join
from packyard.operators.ordered import add_row_numbers
from packyard.sources.folders import materialize

TOOL_CALLS_TYPE = "array<struct<id: string, name: string, arguments: string>>"
RESULT_REF_KEY = "$result"

# Event types, in their sort order within a dependency level.
MESSAGE, CALL, RESULT = range(3)

_IS_RESULT = "(tool_call_id IS NOT NULL OR role <=> 'tool')"
_CALL_SCHEMA = """conv_id long, message struct<turn: long, role: string, tie: long>, wave int,
    number int, call_id string, tool string, arguments string, needs array<string>,
    problems array<string>"""
_PART_SCHEMA = """conv_id long, part long, n_messages long, n_calls long, problems array<string>,
    json string"""
_CALL_JOIN_KEYS = ["conv_id", "call_id"]


class _EventSortKey(NamedTuple):
    """Sort key for events. A result inherits its call's key, except for `step` and `logged`."""

    message: object
    wave: int
    step: int
    number: int
    logged: object


class _Event(NamedTuple):
    place: _EventSortKey
    role: str | None
    text: str | None
    call_id: str | None = None
    tool: str | None = None
    arguments: str | None = None
    problems: Sequence[str] = ()


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one event per message, call and result. `tools` maps tool names to argument schemas.

    The columns are `conv_id`, `place` (the sort key within a conversation), `role`, `text`,
    `call_id`, `tool`, canonical `arguments` and `problems`. Duplicate ids cause no join fan-out:
    each side is aggregated to one row per id before the join.
    """
    for schema in tools.values():
        check_schema(schema)
    log = _normalise_messages(messages).withColumn("message", _message_sort_key())
    with_calls = log.filter("size(tool_calls) > 0").select(
        "conv_id", "message", "tool_calls"
    )
    calls = materialize(
        map_batches(with_calls, partial(_plan_calls, tools), _CALL_SCHEMA), "calls"
    )
    calls = calls.withColumn(
        "place", _event_sort_key("message", "wave", CALL, "number", "message")
    )
    results = log.filter(_IS_RESULT).withColumnRenamed("tool_call_id", "call_id")

    call_stats = calls.groupBy(*_CALL_JOIN_KEYS).agg(
        F.min(struct("place", "tool")).alias("first_call"), count("*").alias("calls")
    )
    result_counts = results.groupBy(*_CALL_JOIN_KEYS).agg(count("*").alias("results"))
    links = materialize(
        _shuffle_hash_join(call_stats.dropna(subset="call_id"), result_counts), "links"
    )

    message_events = log.filter(f"NOT {_IS_RESULT}").select(
        "conv_id",
        _event_sort_key("message", "0", MESSAGE, "0", "message").alias("place"),
        "role",
        "text",
        expr("CAST(array() AS array<string>) AS problems"),
    )
    events = _build_call_events(calls, links).unionByName(
        _build_result_events(results, links), True
    )
    return events.unionByName(message_events, True).select(
        "conv_id", "place", "role", "text", "call_id", "tool", "arguments", "problems"
    )


def format_conversations(
    messages: DataFrame, tools: Mapping[str, Schema], events_per_part: int = 2_000
) -> DataFrame:
    """Serialise each conversation to a canonical `json` column of the form `{"messages":[...]}`.

    The other columns are `conv_id`, `part`, `n_messages`, `n_calls`, the sorted `problems`, and
    `valid`, true if there are none. Conversations with more than `events_per_part` events are split
    across rows, with `part` numbered from 0, so no task collects more events than that at once. A
    single-part conversation is shuffled only once. Part size affects neither links nor problems.

    Rows with a null `conv_id` form one conversation, and null `turn` values sort first. Ties on
    turn are broken by role, then by a content hash. A null role or text stays null in the JSON,
    and null arguments are treated as `{}`. Texts are never truncated, and duplicate rows are
    kept. Other columns are ignored, and empty input gives empty output.
    """
    log = _normalise_messages(messages)
    event_counts = log.groupBy("conv_id").agg(
        expr("sum(1 + size(tool_calls)) AS events")
    )
    oversized_ids = materialize(
        event_counts.filter(col("events") > events_per_part).select("conv_id"), "long"
    )
    events = link_tool_calls(
        null_safe_join(log, oversized_ids, ["conv_id"], "left_semi"), tools
    )
    unsplit = _format_whole_conversations(
        null_safe_join(log, oversized_ids, ["conv_id"], "left_anti"), tools
    )
    parts = unsplit.union(_format_in_parts(events, events_per_part))
    return parts.withColumn("valid", size("problems") == 0)


def compute_dependency_levels(dependencies: Sequence[set[int]]) -> list[int | None]:
    """Return each call's dependency depth (Kahn's algorithm); None in or downstream of a cycle."""
    in_degrees = [len(deps) for deps in dependencies]
    dependents = defaultdict(list)
    for call, deps in enumerate(dependencies):
        for dep in deps:
            dependents[dep].append(call)
    levels = [None if deps else 0 for deps in dependencies]
    queue = [call for call, deps in enumerate(dependencies) if not deps]
    for call in queue:
        for dependent in dependents[call]:
            in_degrees[dependent] -= 1
            if not in_degrees[dependent]:
                levels[dependent] = levels[call] + 1
                queue.append(dependent)
    return levels


def _format_whole_conversations(
    log: DataFrame, tools: Mapping[str, Schema]
) -> DataFrame:
    """Collect each conversation's rows, then link and serialise them in a single task."""
    # Repartition first to keep the sort key out of the shuffle, as its hash does not compress.
    ranked = log.repartition("conv_id").select(
        "*",
        dense_rank()
        .over(Window.partitionBy("conv_id").orderBy(_message_sort_key()))
        .alias("rank"),
        expr("0L AS part"),
    )
    row_struct = struct("rank", "role", "text", "tool_calls", "tool_call_id")
    arguments_sql = "array_join(tool_calls.arguments, '')"
    return _serialise_parts(
        ranked, row_struct, arguments_sql, partial(_link_conversation, tools)
    )


def _format_in_parts(events: DataFrame, events_per_part: int) -> DataFrame:
    numbered = add_row_numbers(events, ["conv_id"], ["place"], "nth")
    parts = numbered.withColumn("part", expr(f"(nth - 1) DIV {events_per_part}"))
    return _serialise_parts(
        parts, struct(*_Event._fields), "arguments", _rows_to_events
    )


def _serialise_parts(
    parts: DataFrame,
    row_struct: Column,
    arguments_sql: str,
    to_events: Callable[[list[dict]], list[_Event]],
) -> DataFrame:
    """Serialise each part to JSON. `to_events` converts the part's sorted rows to events."""
    grouped = parts.groupBy("conv_id", "part").agg(
        sort_array(collect_list(row_struct)).alias("rows"),
        expr(f"sum(200 + octet_length(concat_ws('', text, {arguments_sql}))) AS bytes"),
    )

    def serialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_bounded_slices(batch["bytes"].to_numpy()):
                serialised = map(
                    _serialise_part, map(to_events, batch["rows"][chunk].to_pylist())
                )
                yield batch["conv_id"][chunk], batch["part"][chunk], *map(
                    list, zip(*serialised)
                )

    return map_batches(grouped, serialise_batches, _PART_SCHEMA)


def _normalise_messages(messages: DataFrame) -> DataFrame:
    """Select and cast the log columns, adding defaults for missing optional columns."""
    optional = {"tool_calls": TOOL_CALLS_TYPE, "tool_call_id": "string"}
    missing = {
        name: lit(None).cast(optional[name])
        for name in optional.keys() - messages.columns
    }
    return messages.withColumns(missing).selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "string(role) AS role",
        "string(text) AS text",
        "coalesce(array_compact(tool_calls), array()) AS tool_calls",
        "string(tool_call_id) AS tool_call_id",
    )


def _message_sort_key() -> Column:
    return expr("struct(turn, role, xxhash64(text, tool_calls, tool_call_id) AS tie)")


def _event_sort_key(
    message: str, level: str, event_type: int, call_index: str, log_position: str
) -> Column:
    return expr(
        f"struct({message} AS message, {level} AS wave, {event_type} AS step, {call_index} AS number,"
        f" {log_position} AS logged)"
    )


def _shuffle_hash_join(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    return null_safe_join(rows, lookup_df.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left")


def _problems_array_sql(**conditions: str) -> str:
    elements = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({elements}))"


def _build_call_events(calls: DataFrame, links: DataFrame) -> DataFrame:
    dependencies = calls.select("conv_id", "place", explode("needs").alias("call_id"))
    unresolved = (
        _shuffle_hash_join(dependencies, links)
        .filter("first_call IS NULL OR first_call.place >= place")
        .selectExpr("conv_id", "place", "true AS blocked")
        .distinct()
    )
    problems_sql = _problems_array_sql(
        missing_call_id="call_id IS NULL",
        duplicate_call_id="calls > 1",
        unanswered_call="results IS NULL",
        unknown_dependency="blocked",
    )
    return null_safe_join(
        _shuffle_hash_join(calls, links), unresolved, ["conv_id", "place"], "left"
    ).selectExpr(
        "conv_id",
        "place",
        "message.role",
        "call_id",
        "tool",
        "arguments",
        f"concat(problems, {problems_sql}) AS problems",
    )


def _build_result_events(results: DataFrame, links: DataFrame) -> DataFrame:
    call_key = "first_call.place"
    matched_key = _event_sort_key(
        f"{call_key}.message",
        f"{call_key}.wave",
        RESULT,
        f"{call_key}.number",
        "message",
    )
    orphan_key = _event_sort_key("message", "0", RESULT, "0", "message")
    problems_sql = _problems_array_sql(
        orphan_result="first_call IS NULL", duplicate_result="results > 1"
    )
    return _shuffle_hash_join(results, links).select(
        "conv_id",
        when(isnull("first_call"), orphan_key).otherwise(matched_key).alias("place"),
        lit("tool").alias("role"),
        "text",
        "call_id",
        "first_call.tool",
        expr(problems_sql).alias("problems"),
    )


def _plan_calls(
    tools: Mapping[str, Schema], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        rows = [
            (row["conv_id"], row["message"], *call)
            for row in batch.to_pylist()
            for call in _plan_message_calls(row["tool_calls"], tools)
        ]
        yield list(map(list, zip(*rows)))


def _plan_message_calls(
    calls: list[dict], tools: Mapping[str, Schema]
) -> Iterator[tuple]:
    """Validate and order one message's calls. The join resolves cross-message dependencies."""
    validated = [
        _validate_call(call["name"], call["arguments"], tools) for call in calls
    ]
    index_by_id = {
        call["id"]: index for index, call in reversed(list(enumerate(calls)))
    }
    levels = compute_dependency_levels(
        [
            {index_by_id[dep] for dep in deps & index_by_id.keys()}
            for _, deps, _ in validated
        ]
    )
    cycle_level = max((level + 1 for level in levels if level is not None), default=0)
    for index, (call, level, (arguments, deps, problems)) in enumerate(
        zip(calls, levels, validated)
    ):
        if level is None:
            level, problems = cycle_level, [*problems, "dependency_cycle"]
        external_deps = sorted(dep for dep in deps if dep not in index_by_id)
        yield level, index, call["id"], call["name"], arguments, external_deps, problems


def _validate_call(
    name: str | None, raw_arguments: str | None, tools: Mapping[str, Schema]
) -> tuple[str, set[str], list[str]]:
    """Return canonical arguments, referenced ids and problems. Malformed JSON becomes a string."""
    deps = set()
    problems = [] if name in tools else ["unknown_tool"]
    try:
        arguments = parse_json(raw_arguments or "{}")
    except ValueError:
        return canonical_json(raw_arguments), deps, [*problems, "malformed_arguments"]

    def mask_references(value: object) -> object:
        if isinstance(value, list):
            return list(map(mask_references, value))
        if not isinstance(value, dict):
            return value
        if len(value) == 1 and isinstance(value.get(RESULT_REF_KEY), str):
            deps.add(value[RESULT_REF_KEY])
            return ...
        return {key: mask_references(item) for key, item in value.items()}

    violations = iter_violations(mask_references(arguments), tools.get(name, True))
    return (
        canonical_json(arguments),
        deps,
        problems + [f"invalid_arguments {rule}" for rule in violations],
    )


def _link_conversation(tools: Mapping[str, Schema], rows: list[dict]) -> list[_Event]:
    """Link one conversation in memory, as `link_tool_calls` does. Duplicate rows share a `rank`."""
    events, calls, results = [], [], []
    for rank, role, text, tool_calls, tool_call_id in map(dict.values, rows):
        if tool_call_id is not None or role == "tool":
            results.append(
                _Event(
                    _EventSortKey(rank, 0, RESULT, 0, rank), "tool", text, tool_call_id
                )
            )
        else:
            events.append(_Event(_EventSortKey(rank, 0, MESSAGE, 0, rank), role, text))
        if tool_calls:
            for level, index, *call, deps, problems in _plan_message_calls(
                tool_calls, tools
            ):
                sort_key = _EventSortKey(rank, level, CALL, index, rank)
                calls.append((_Event(sort_key, role, None, *call, problems), deps))

    calls_by_id = defaultdict(list)
    for call in sorted((call for call, _ in calls), key=attrgetter("place")):
        if call.call_id is not None:
            calls_by_id[call.call_id].append(call)
    result_counts = Counter(
        result.call_id for result in results if result.call_id in calls_by_id
    )

    for call, deps in calls:
        dep_calls = [calls_by_id[call_id] for call_id in deps]
        link_problems = _named(
            missing_call_id=call.call_id is None,
            duplicate_call_id=len(calls_by_id[call.call_id]) > 1,
            unanswered_call=not result_counts[call.call_id],
            unknown_dependency=not all(
                matches and matches[0].place < call.place for matches in dep_calls
            ),
        )
        events.append(call._replace(problems=[*call.problems, *link_problems]))
    for result in results:
        matching_calls = calls_by_id[result.call_id]
        if matching_calls:
            sort_key = matching_calls[0].place._replace(
                step=RESULT, logged=result.place.logged
            )
            result = result._replace(place=sort_key, tool=matching_calls[0].tool)
        link_problems = _named(
            orphan_result=not matching_calls,
            duplicate_result=result_counts[result.call_id] > 1,
        )
        events.append(result._replace(problems=link_problems))
    return sorted(events, key=attrgetter("place"))


def _named(**conditions: bool) -> list[str]:
    return [name for name, condition in conditions.items() if condition]


def _rows_to_events(rows: list[dict]) -> list[_Event]:
    return [_Event(**row | {"place": _EventSortKey(**row["place"])}) for row in rows]


def _serialise_part(events: list[_Event]) -> tuple[int, int, list[str], str]:
    """Serialise one part. Each level's calls form one message; level 0 joins the message text."""
    messages, current_level, n_calls = [], None, 0
    for event in events:
        event_type = event.place.step
        level = (event.place.message, event.place.wave)
        if event_type != CALL or level != current_level:
            messages.append({"role": event.role, "content": event.text})
        current_level = None if event_type == RESULT else level
        if event_type == CALL:
            call = {"id": event.call_id, "name": event.tool}
            call["arguments"] = json.loads(event.arguments)
            messages[-1].setdefault("tool_calls", []).append(call)
            n_calls += 1
        elif event_type == RESULT:
            messages[-1] |= {"tool_call_id": event.call_id, "name": event.tool}
    problems = sorted({problem for event in events for problem in event.problems})
    return len(messages), n_calls, problems, canonical_json({"messages": messages})
