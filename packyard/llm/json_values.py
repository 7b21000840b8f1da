"""Strict JSON parsing, canonical serialisation, and the JSON Schema subset used by tool calls."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping

Schema = Mapping[str, object] | bool

MAX_NESTING_DEPTH = 100

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Keywords that bound a value or its length, mapped to (applicable type, comparison operator).
_BOUNDS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_VALIDATION_KEYWORDS = "type enum const pattern required properties additionalProperties items $ref".split()
_COMBINATOR_KEYWORDS = ("allOf", "anyOf", "oneOf")
_DEFINITION_KEYWORDS = ("$defs", "definitions")
_ANNOTATION_KEYWORDS = (
    "$schema $comment title description default deprecated examples format".split()
)


def parse_json(text: str) -> object:
    """Parse a JSON text, normalising whole numbers to integers regardless of notation.

    Raises ValueError for invalid JSON and for input with no unique canonical form: duplicate keys,
    non-finite numbers, lone surrogates, and nesting deeper than `MAX_NESTING_DEPTH`.
    """
    try:
        value = json.loads(
            text,
            object_pairs_hook=_reject_duplicate_keys,
            parse_float=_parse_number,
            parse_constant=_parse_number,
        )
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    for node in iter_nested_values(value):
        for string in (
            node if isinstance(node, dict) else [node] * isinstance(node, str)
        ):
            string.encode()
    return value


def canonical_json(value: object) -> str:
    """Serialise to JSON with keys sorted by code point and no optional whitespace or escapes."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def iter_nested_values(value: object, depth: int = 0) -> Iterator[object]:
    """Yield a value and all of its nested values, depth first."""
    if depth > MAX_NESTING_DEPTH:
        raise ValueError("nested too deeply")
    yield value
    if isinstance(value, dict | list):
        for child in value.values() if isinstance(value, dict) else value:
            yield from iter_nested_values(child, depth + 1)


def check_schema(schema: Schema, root: Schema | None = None) -> None:
    """Raise ValueError for a keyword unsupported by `iter_violations`, or an invalid `$ref`."""
    if isinstance(schema, bool):
        return
    root = root or schema
    if unsupported := set(schema) - {
        *_VALIDATION_KEYWORDS,
        *_BOUNDS,
        *_COMBINATOR_KEYWORDS,
        *_DEFINITION_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    _check_ref_cycles(schema, root)
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    subschemas += [
        subschema
        for keyword in ("properties", *_DEFINITION_KEYWORDS)
        for subschema in schema.get(keyword, {}).values()
    ]
    for subschema in [*subschemas, *_get_combinator_subschemas(schema)]:
        check_schema(subschema, root)


def iter_violations(
    value: object, schema: Schema, path: str = "$", root: Schema | None = None
) -> Iterator[str]:
    """Yield the path and keyword of each schema violation in `value`.

    `...` is a placeholder for a value that is not yet known. A `$ref` may point to the root schema
    (`#`) or to one of its `$defs` or `definitions`.
    """
    if schema is False:
        yield f"{path}: not allowed"
    if isinstance(schema, bool) or value is ...:
        return
    root = root or schema
    for keyword, constraint in schema.items():
        if keyword in ("$ref", "allOf"):
            for subschema in (
                constraint if keyword == "allOf" else [_resolve_ref(constraint, root)]
            ):
                yield from iter_violations(value, subschema, path, root)
        elif not _satisfies_keyword(value, keyword, constraint, root):
            yield f"{path}: {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]", root
            )
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_properties = schema.get("additionalProperties", True)
        yield from (
            f"{path}.{key}: required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key in sorted(value):
            yield from iter_violations(
                value[key],
                properties.get(key, additional_properties),
                f"{path}.{key}",
                root,
            )


def _satisfies_keyword(
    value: object, keyword: str, constraint: object, root: Schema
) -> bool:
    if keyword == "type":
        return any(
            type(value) in _TYPES[type_name]
            for type_name in (
                [constraint] if isinstance(constraint, str) else constraint
            )
        )
    if keyword in ("enum", "const"):
        return any(
            _may_equal(value, allowed)
            for allowed in (constraint if keyword == "enum" else [constraint])
        )
    if keyword == "pattern":
        return not isinstance(value, str) or re.search(constraint, value) is not None
    if keyword in ("anyOf", "oneOf"):
        num_matches = sum(
            not any(iter_violations(value, subschema, root=root))
            for subschema in constraint
        )
        # Once resolved, a `...` placeholder may still rule out all but one of the subschemas.
        return (
            num_matches == 1
            or num_matches > 1
            and (keyword == "anyOf" or ... in iter_nested_values(value))
        )
    if keyword in _BOUNDS:
        type_name, compare = _BOUNDS[keyword]
        return type(value) not in _TYPES[type_name] or compare(
            value if type_name == "number" else len(value), constraint
        )
    return True


def _may_equal(value: object, other: object) -> bool:
    """Check deep JSON equality, where true is not 1 and `...` in `value` matches anything."""
    if isinstance(value, list) and isinstance(other, list):
        return len(value) == len(other) and all(map(_may_equal, value, other))
    if isinstance(value, dict) and isinstance(other, dict):
        return value.keys() == other.keys() and all(
            _may_equal(value[k], other[k]) for k in value
        )
    return (
        value is ...
        or value == other
        and isinstance(value, bool) == isinstance(other, bool)
    )


def _get_combinator_subschemas(schema: Schema) -> list[Schema]:
    return [
        subschema
        for keyword in _COMBINATOR_KEYWORDS
        for subschema in schema.get(keyword, ())
    ]


def _resolve_ref(reference: str, root: Schema) -> Schema:
    match reference.split("/"):
        case ["#"]:
            return root
        case [
            "#",
            section,
            name,
        ] if section in _DEFINITION_KEYWORDS and name in root.get(section, {}):
            return root[section][name]
    raise ValueError(f"{reference} is not defined in the schema")


def _check_ref_cycles(
    schema: Schema, root: Schema, visited_refs: tuple[str, ...] = ()
) -> None:
    """Raise ValueError for a `$ref` cycle that does not pass through a property or array item."""
    if isinstance(schema, bool):
        return
    for subschema in _get_combinator_subschemas(schema):
        _check_ref_cycles(subschema, root, visited_refs)
    if (reference := schema.get("$ref")) in visited_refs:
        raise ValueError(f"{reference} refers to itself")
    if reference is not None:
        _check_ref_cycles(
            _resolve_ref(reference, root), root, (*visited_refs, reference)
        )


def _reject_duplicate_keys(pairs: list[tuple[str, object]]) -> dict[str, object]:
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("a key is repeated")
    return members


def _parse_number(text: str) -> int | float:
    if not math.isfinite(number := float(text)):
        raise ValueError(f"{text} is not a finite number")
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number
