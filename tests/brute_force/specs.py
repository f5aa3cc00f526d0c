"""Reference implementation of the API spec operators. ``specs`` holds rows of the spec uploads table as dicts."""

from collections import defaultdict
from itertools import pairwise
from typing import NamedTuple

from tests.brute_force.json_values import (
    NOT_JSON,
    is_number,
    get_object,
    parse_json,
    pointer,
    get_string,
)

# Fixed example values for each schema type and string format.
EXAMPLES_BY_TYPE = {
    "integer": 777,
    "string": "I'm string",
    "number": 0.198,
    "boolean": True,
    "array": [1, 2, 3, "str", 5],
    "object": {"root": {"child": 10}, "name": "I'm name"},
}
EXAMPLES_BY_FORMAT = {
    "date": "2017-07-21",
    "date-time": "2017-07-21T17:32:28Z",
    "byte": "U3dhZ2dlciByb2Nrcw==",
    "binary": "\xde\xad\xbe\xef\xde\xad\xbe\xef",
}
SCHEMA_REF_PREFIX = "#/components/schemas/"


class Parameter(NamedTuple):
    pointer: str
    path: str
    method: str | None
    index: int
    name: str | None
    location: str | None
    required: bool
    type: str | None
    schema: dict


def has_paths_object(document):
    return isinstance(get_object(document).get("paths"), dict)


def parameters(document):
    for path, path_item in get_object(document, "paths").items():
        scopes = [((), path_item)] + [
            ((key,), operation)
            for key, operation in get_object(path_item).items()
            if key != "parameters"
        ]
        for method, scope in scopes:
            declared_params = get_object(scope).get("parameters")
            for index, entry in enumerate(
                declared_params if isinstance(declared_params, list) else []
            ):
                if schema := get_object(entry, "schema"):
                    yield Parameter(
                        pointer("paths", path, *method, "parameters", index, "schema"),
                        path,
                        method[0] if method else None,
                        index,
                        get_string(entry, "name"),
                        get_string(entry, "in"),
                        entry.get("required") is True,
                        get_string(schema, "type") or None,
                        schema,
                    )


def kind(node):
    declared_type = get_object(node).get("type")
    return None if declared_type in (None, False, 0, "", [], {}) else declared_type


def get_child_schemas(node):
    if kind(node) == "object":
        return [
            (("properties", key), child)
            for key, child in get_object(node, "properties").items()
        ]
    return (
        [(("items",), node["items"])]
        if kind(node) == "array" and isinstance(node.get("items"), dict)
        else []
    )


def walk_schema(node, node_pointer, parent_pointer=None, depth=0, index=0):
    yield node_pointer, parent_pointer, depth, index, node
    for child_index, (keys, child) in enumerate(get_child_schemas(node)):
        yield from walk_schema(
            child, node_pointer + pointer(*keys), node_pointer, depth + 1, child_index
        )


def nodes(document):
    return [
        row
        for parameter in parameters(document)
        for row in walk_schema(parameter.schema, parameter.pointer)
    ]


def get_integer_bounds(node):
    return [
        node[key]
        for key in ("minimum", "maximum")
        if kind(node) == "integer" and node.get(key) is not None
    ]


def find_node_error(node):
    if kind(node) not in (None, *EXAMPLES_BY_TYPE):
        return "unknown_type"
    bounds = get_integer_bounds(node)
    if any(
        type(bound) is not int or not -(2**63) <= bound < 2**63 for bound in bounds
    ) or bounds != sorted(bounds):
        return "bad_bounds"
    return None


def find_first_error(rows):
    for error in ("unknown_type", "bad_bounds"):
        if error_pointers := [
            node_pointer
            for node_pointer, *_, node in rows
            if find_node_error(node) == error
        ]:
            return error, len(error_pointers), min(error_pointers)
    return None


def find_document_error(document):
    if document is NOT_JSON:
        return "bad_json", 0, None
    return (
        find_first_error(nodes(document))
        if has_paths_object(document)
        else ("no_paths", 0, None)
    )


def get_sampling_range(node):
    bounds = get_integer_bounds(node)
    low = bounds[0] if node.get("minimum") is not None else bounds[0] - 100
    return low, bounds[1] if len(bounds) == 2 else low + 100


def build_example(node, bound_index=0):
    """Build an example with every sampled integer at its lower (``bound_index`` 0) or upper (1) bound."""
    children = get_child_schemas(node)
    if kind(node) == "object" and children:
        return {keys[1]: build_example(child, bound_index) for keys, child in children}
    if children and kind(children[0][1]):
        return [build_example(children[0][1], bound_index)]
    if get_integer_bounds(node):
        return get_sampling_range(node)[bound_index]
    if kind(node) == "string":
        enum_values = node["enum"] if isinstance(node.get("enum"), list) else []
        return next(
            iter(enum_values),
            EXAMPLES_BY_FORMAT.get(
                get_string(node, "format"), EXAMPLES_BY_TYPE["string"]
            ),
        )
    return EXAMPLES_BY_TYPE.get(kind(node))


def lies_between(value, low, high):
    """Check that a value has the structure of the ``low`` and ``high`` examples, with integers in their range."""
    if isinstance(low, dict):
        return list(value) == list(low) and all(
            lies_between(value[key], low[key], high[key]) for key in low
        )
    if isinstance(low, list):
        return len(value) == len(low) and all(map(lies_between, value, low, high))
    return type(value) is type(low) and (
        value == low or (type(low) is int and low <= value <= high)
    )


def is_valid_example(value, node):
    return lies_between(value, build_example(node, 0), build_example(node, 1))


def iter_body_schemas(document):
    def iter_matches(value, pattern, *keys):
        if not pattern:
            yield from [(pointer(*keys), value)] if get_object(value) else []
            return
        for key, member in get_object(value).items():
            if pattern[0] in ("*", key):
                yield from iter_matches(member, pattern[1:], *keys, key)

    for section, pattern in (
        ("request", "paths * * requestBody content * schema"),
        ("response", "paths * * responses * content * schema"),
        ("component", "components schemas *"),
    ):
        for schema_pointer, schema in (
            iter_matches(document, pattern.split())
            if has_paths_object(document)
            else []
        ):
            yield schema_pointer, section, schema


def get_ref_name(node):
    ref = get_string(node, "$ref") or ""
    return (
        ref.removeprefix(SCHEMA_REF_PREFIX)
        if ref.startswith(SCHEMA_REF_PREFIX)
        else None
    )


def expanded(node, components, ref_stack=()):
    name = get_ref_name(node) if kind(node) is None else None
    if name in components and name not in ref_stack:
        return expanded(components[name], components, (*ref_stack, name))
    children = [
        (keys[-1], expanded(child, components, ref_stack))
        for keys, child in get_child_schemas(node)
    ]
    if not children:
        return node
    return (
        {**node, "properties": dict(children)}
        if kind(node) == "object"
        else {**node, **dict(children)}
    )


def compute_ref_closure(document):
    def collect_ref_names(value):
        children = value if isinstance(value, list) else get_object(value).values()
        return {get_ref_name(value)}.union(*map(collect_ref_names, children)) - {None}

    ref_graph = {
        name: collect_ref_names(schema)
        for name, schema in get_object(document, "components", "schemas").items()
    }
    for component, frontier in ref_graph.items():
        visited, hops = set(), 1
        while frontier:
            yield from ((component, name, hops, name in ref_graph) for name in frontier)
            visited |= frontier
            frontier, hops = (
                set().union(*(ref_graph.get(name, ()) for name in frontier)) - visited,
                hops + 1,
            )


def find_violated_constraints(node):
    value = build_example(node)
    limits = {
        key: member for key, member in get_object(node).items() if is_number(member)
    }
    if kind(node) == "string" and isinstance(value, str):
        checks = {
            "minLength": lambda limit: len(value) >= limit,
            "maxLength": lambda limit: len(value) <= limit,
        }
    elif kind(node) == "number":
        checks = {
            "minimum": lambda limit: value >= limit,
            "maximum": lambda limit: value <= limit,
        }
    elif kind(node) == "integer" and not get_integer_bounds(node):
        checks = {
            "exclusiveMinimum": lambda limit: value > limit,
            "exclusiveMaximum": lambda limit: value < limit,
        }
        if (
            isinstance(node.get("enum"), list)
            and node["enum"]
            and value not in node["enum"]
        ):
            yield "enum"
    else:
        checks = {}
    yield from (
        keyword
        for keyword, check in checks.items()
        if keyword in limits and not check(limits[keyword])
    )


def documents(specs):
    return [(spec["spec_id"], parse_json(spec["spec_json"])) for spec in specs]


def get_valid_documents(specs):
    return [
        (spec_id, document)
        for spec_id, document in documents(specs)
        if not find_document_error(document)
    ]


def group_versions_by_service(specs):
    """Group (spec_id, document) pairs by service, oldest first, skipping documents without a ``paths`` object."""
    by_service = defaultdict(list)
    for spec in sorted(specs, key=lambda row: (row["published_at"], row["spec_id"])):
        if spec["service"] is not None and has_paths_object(
            document := parse_json(spec["spec_json"])
        ):
            by_service[spec["service"]].append((spec["spec_id"], document))
    return by_service


def diff_versions(specs):
    def index_parameters(document):
        named_params = (
            param for param in parameters(document) if param.name is not None
        )
        return {
            (param.path, param.method, param.location, param.name): (
                param.type,
                param.required,
            )
            for param in named_params
        }

    for service, versions in group_versions_by_service(specs).items():
        for (old_id, old_document), (new_id, new_document) in pairwise(versions):
            old_params = index_parameters(old_document)
            new_params = index_parameters(new_document)
            for key in old_params | new_params:
                if old_params.get(key) != new_params.get(key):
                    change = (
                        "added"
                        if key not in old_params
                        else "changed" if key in new_params else "removed"
                    )
                    types, required_flags = zip(
                        old_params.get(key, (None, None)),
                        new_params.get(key, (None, None)),
                    )
                    yield new_id, *key, service, old_id, change, *types, *required_flags
