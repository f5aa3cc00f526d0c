"""Strict JSON parsing and traversal helpers in pure Python."""

import json

NOT_JSON = object()


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return NOT_JSON


def compact(value):
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def get_object(value, *keys):
    """Return the object at the given key path, or an empty dict if it is missing or not an object."""
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value if isinstance(value, dict) else {}


def get_string(value, key):
    member = get_object(value).get(key)
    return member if isinstance(member, str) else None


def is_number(value):
    return type(value) in (int, float)


def pointer(*keys):
    return "".join("/" + str(key).replace("~", "~0").replace("/", "~1") for key in keys)


def iter_member_types(value, *keys):
    type_names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    for key, member in get_object(value).items():
        yield pointer(*keys, key), type_names.get(type(member), "number")
        yield from iter_member_types(member, *keys, key)


def append_suffix(value, suffix):
    if isinstance(value, dict):
        return {key: append_suffix(member, suffix) for key, member in value.items()}
    if isinstance(value, list):
        return [append_suffix(item, suffix) for item in value]
    return value + suffix if isinstance(value, str) else value
