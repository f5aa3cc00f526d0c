"""Generate edge-case test tables with nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic, including the deliberately corrupted lines and documents.
"""

import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from logweir import schemas
from tests.builders import (
    SITE,
    make_arrow_table,
    at,
    envelope,
    make_error_payload,
    make_log_line_rows,
    make_access_payload,
    request,
    make_spec_upload,
)

_SCHEMA_REF_PREFIX = "#/components/schemas/"
_KEYS = [
    "a",
    "b",
    "a/b",
    "~c",
    "größe",
    "🙂",
    "type",
    "items",
    "properties",
    "example",
    "0",
    "",
    'q"\\',
    "$ref",
]
_TEXTS = [
    "",
    "x",
    "42",
    "x v2",
    'say "hi"',
    "[x]",
    "two\nlines",
    "back\\slash\\",
    "crème 🙂",
    '{"type":"string"}',
    ":",
]
_QUERY_PARAMS = [
    *(
        "limit=5",
        "limit=%2B7",
        "limit=501",
        "limit=-1",
        "limit=1.0",
        "limit=9223372036854775808",
        "limit",
    ),
    *(
        "flag=true",
        "flag=True",
        "state=NEW",
        "state=new",
        "state=7",
        "q=a+b",
        "q=a%20b",
        "q=cr%C3%A8me",
    ),
    *(
        "q=%FF+x",
        "q=100%",
        "q=%+1",
        "q=%EF%BF%BD",
        "q=%ED%A0%80",
        "q=a=b",
        "q=",
        "=x",
        "",
        "%71=z",
        "w=?",
    ),
]
_API_PATHS = [
    *("/api/a/things", "/api/a/things/{id}", "/api/a/things/search"),
    *("/api/{x}/things/7", "/api/{x}/{y}", "/{x}"),
]
_API_REQUEST_PATHS = [
    *(f"/api/a/things{suffix}" for suffix in ("", "/7", "/", "/search")),
    "/api/b/things/7",
    "/api/1/2/3x",
]
_PAGE_URLS = [
    "/",
    "/pricing",
    "/signup",
    "/welcome",
    "/pricing?x=1",
    "/é",
    "/🙂",
    "/\uffff",
    "/Z",
    "/static/a.CSS",
]
_PROBE_URLS = [
    "/a/../b",
    "/..%2F",
    "/<SCRIPT>",
    "/x'%20Or",
    "/%27--",
    "/it\\'s",
    "/a.tar.gz",
    "/a.",
    "",
    "?",
    "*",
]

# Candidate values for each request field. Values are repeated to increase their sampling weight.
_REQUEST_FIELDS = {
    "remote_addr": 6 * ["10.0.0.1"]
    + ["10.0.0.2", "10.0.1.255", "10.0.0.256", "01.2.3.4", "::1", "", "bob", None],
    "remote_user": 20 * ["", "-", None] + ["bob", "Bob", "10.0.0.2", "o'neil"],
    "http_method": 8 * ["GET"] + ["POST", "get", "G'ET", " GET", None],
    "http_protocol": ["HTTP/1.1", "HTTP/1.1", "HTTP'2", None],
    "status": 8 * [200]
    + [204, 302, 401, 401, 403, 404, 404, 404, 500, 500, 599, 600, None],
    "body_bytes_sent": [0, 1, 10, 5_000_000_000, -3, None],
    "http_referer": [
        *(f"https://{SITE}{page}" for page in _PAGE_URLS),
        *(
            None,
            "-",
            f"http://{SITE}/",
            f"https://{SITE}",
            "HTTPS://Find.Example:8/",
            "https://a#b",
            "https:///",
        ),
    ],
    "http_user_agent": 6 * ["Lumora/12.3 (x)"]
    + [" 'MossBOT/2' ", "a b/1", "-", "-/1", "/1", "x/y", "", None],
    "gzip_ratio": ["-", "2.50", "3", "0.00", "0.5", "2,75", "NaN", "2.", "2\n", None],
}

# Maps access-log substrings to the replacements used to corrupt a line.
_LINE_CORRUPTIONS = {
    " 10 ": [
        f" {size} "
        for size in (
            "-",
            "2.0",
            "",
            "+7",
            "-1",
            "007",
            "9223372036854775808",
            "١",
            "1_0",
        )
    ],
    " +0000": [
        " +0530",
        " -03:30",
        " Z",
        "",
        " +1800",
        " +1801",
        " +0060",
        " z",
        " +05",
        "  +053015",
    ],
    "05/Feb": ["5/FEB", "29/feb", "30/Feb", "05/Mrz", "005/Feb"],
    ":00:00:00": [":0:1:2", ":24:00:00", ":23:59:60"],
    "tester": ["it's", "two\nlines", "a]b", 'a"b', "a\u00a0b", "$1\\"],
    '1.0" "-"': [
        '1.0"',
        '1.0" ""',
        '1.0" "-" "x"',
        '1.0" "-"\n',
        '1.0" "-"\r\n',
        '1.0"\r\n',
    ],
    " - - [": [" - bob [", " - bob- [", " -  - [", " - bob\u00a0- [", " - a b ["],
    "GET /": ["GET /\u2003", "/"],
}


def _generate_requests(rng: Random) -> list[dict]:
    choice = rng.choice

    def random_url() -> str | None:
        api_url = (
            choice(_API_REQUEST_PATHS)
            + "?"
            + "&".join(rng.choices(_QUERY_PARAMS, k=rng.randrange(4)))
        )
        return choice(
            [
                None,
                choice(_PROBE_URLS),
                choice(_PROBE_URLS),
                api_url,
                api_url,
                api_url,
                *rng.choices(_PAGE_URLS, k=6),
            ]
        )

    def random_offset_seconds() -> float | None:
        boundary = choice(
            [0, 1, 59, 60, 61, 29.999, 30, 299, 300, 301, 599.5, 1799, -1, -0.25]
        )
        return choice(
            [None]
            + 20
            * [
                choice([0, 0, 0, 1, 9]) * 86400
                + choice([0, 0, 1, 2, 3, 5]) * 1800
                + boundary
            ]
        )

    rows = [
        request(
            random_offset_seconds(),
            request_url=random_url(),
            **{name: choice(values) for name, values in _REQUEST_FIELDS.items()},
        )
        for _ in range(2500)
    ]
    return (
        rows + rng.choices(rows, k=200) + [dict.fromkeys(schemas.ACCESS_LOGS.names)] * 2
    )


def _make_edge_case_envelopes(line: str) -> list[str]:
    return [
        *("", " ", "null", '"x"', "{}", make_access_payload(), "{'textPayload': 'x'}"),
        *(
            '{"textPayload": 7}',
            '{"textPayload": {"a": "b"}}',
            *map(envelope, ["7", "true", "{}", "[1]", '"x"', ""]),
        ),
        *(
            line[:-9],
            f"[{line}]",
            f"{line} x",
            f"{line}]",
            f"{line},{line}",
            f'{{"inner": {line}}}',
        ),
        *(
            f"{line}\r",
            f" {line}",
            f"\ufeff{line}",
            line[:-1] + ', "textPayload": null}',
        ),
        *(line.replace("textP", spelling) for spelling in ("TextP", "text\\u0050")),
        *(
            line.replace("{", f"{{{field}, ", 1)
            for field in ('"textPayload": 1', '"n": 01', '"n": "a\tb"')
        ),
    ]


def _generate_access_line(rng: Random) -> str:
    choice = rng.choice
    payload = make_access_payload(
        choice([0, 3, 9, 10, 14, 86400]),
        status=choice([200, 200, 500, 503]),
        request_url=choice(["/", "/a", '/q"x', "/é"]),
        remote_user=choice(["", "", "bob", "-"]),
    )
    for substring in rng.choices(list(_LINE_CORRUPTIONS), k=choice([0, 0, 1, 1, 2])):
        payload = payload.replace(substring, choice(_LINE_CORRUPTIONS[substring]))
    extra_fields = choice(
        [
            {},
            {"insertId": choice(["a", "b", "", None, 7, "7"])},
            {"r": {"a/b": [1], "n": {"~": 1.50}}},
        ]
    )
    line = envelope(payload, **extra_fields)
    return choice(_make_edge_case_envelopes(line)) if rng.random() < 0.15 else line


def _generate_error_line(rng: Random) -> str:
    choice = rng.choice
    message = choice(["failed", "a, client: b", "x\ry"])
    payload = make_error_payload(
        choice([-6, -5, 0, 4, 5, 9, 11]), message, choice(["/", "/a", "/b"])
    )
    variants = [
        payload.replace("*1 ", ""),
        payload.replace("02/05", "02/30"),
        payload.replace("error", "Error"),
        payload + "\n",
    ]
    return choice(
        4 * [envelope(payload)]
        + [envelope(choice(variants)), choice(["", "{", envelope("  in handler")])]
    )


def _generate_log_lines(rng: Random) -> list[tuple]:
    rows = []
    file_names = [
        "stdout/a.json",
        "stdout/x/y/_b 1:2%3+.json",
        "stdout/é.json",
        "stdout/c/.d",
        "Stdout/a",
        "old/stdout/a",
    ]
    for file_name, days in zip(file_names, [0, 23, 24, 26, 0, 0]):
        rows += make_log_line_rows(
            file_name, [_generate_access_line(rng) for _ in range(300)], days * 86400
        )
    rows += [
        ("stdout/a.json", 301, at(25 * 86400 + 0.5), _generate_access_line(rng)),
        ("stdout/blank", 1, at(-1.5), ""),
    ]
    return rows + make_log_line_rows(
        "stderr/e.json", [_generate_error_line(rng) for _ in range(40)]
    )


def _generate_log_files(rng: Random) -> list[tuple]:
    line = envelope(make_access_payload()).encode()
    nonfatal_lines = [
        line,
        line + b"\r",
        line.replace(b"tester", "é\u2028\u0085".encode()),
        envelope("notice").encode(),
        b"",
    ]
    fatal_lines = [
        b"\xff",
        b"\xef\xbb\xbf" + line,
        b" ",
        b"\r",
        line.replace(b"GET", b"\xed\xa0\x80"),
        line + b"\r" + line,
    ]
    rows = [
        ("idle", "stderr/a", at(0), b"\xff"),
        ("hollow", "stdout/folder/", at(0), b""),
    ]
    for bucket in range(20):
        for file_name in ("stdout/_a 1:2", "stdout/🙂", "stdout/\uffff", "Stdout/a"):
            lines = rng.choices(nonfatal_lines, k=rng.randrange(5))
            lines += [rng.choice(fatal_lines)] if rng.random() < 0.25 else []
            rows.append(
                (
                    f"bucket-{bucket}",
                    file_name,
                    at(0),
                    b"\n".join(rng.sample(lines, len(lines))),
                )
            )
    return rows


def _generate_json_value(rng: Random, depth: int = 0):
    type_selector = rng.random()
    if depth < 4 and type_selector < 0.3:
        return {
            key: _generate_json_value(rng, depth + 1)
            for key in rng.sample(_KEYS, rng.randrange(4))
        }
    if depth < 4 and type_selector < 0.5:
        return [_generate_json_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return rng.choice([*_TEXTS, None, True, 7, -0.5, 1e30, 2**70])


def _generate_schema(rng: Random, depth: int = 0):
    choice, type_selector = rng.choice, rng.random()
    if depth < 4 and type_selector < 0.25:
        properties = {
            key: _generate_schema(rng, depth + 1)
            for key in rng.sample(_KEYS, rng.randrange(4))
        }
        return {
            "type": "object",
            "properties": choice(8 * [properties] + [[properties]]),
            "items": {"type": "file"},
        }
    if depth < 4 and type_selector < 0.4:
        return {
            "example": "old",
            "type": "array",
            "items": _generate_schema(rng, depth + 1),
        }
    if type_selector > 0.993:
        minimum, maximum = choice(
            [(2, 1), (1.0, None), (None, "5"), (None, True), (2**63, None)]
        )
        unknown_type_schema = {"type": choice(["file", "String", ["string"]])}
        return choice(
            [
                unknown_type_schema,
                {"type": "integer", "minimum": minimum, "maximum": maximum},
            ]
        )
    return _generate_leaf_schema(rng)


def _generate_leaf_schema(rng: Random):
    choice, int64_max = rng.choice, 2**63 - 1
    minimum, maximum = choice(
        [
            (0, None),
            (None, -100),
            (5, 5),
            (1, 500),
            (None, None),
            (-int64_max - 1, int64_max),
            (int64_max, None),
        ]
    )
    string_enum = choice(
        [[], ["NEW", 7], [_generate_json_value(rng)], "NEW", {"0": "x"}]
    )
    integer_enum = choice([[], [777.0], ["777", None], [1, 777]])
    return choice(
        [
            {
                "type": "string",
                "format": choice(["date", "date-time", "byte", "binary", "uuid", 7]),
                "maxLength": 8,
            },
            {"type": "string", "enum": string_enum, "minLength": 7.5},
            {"type": "string", "minLength": "99", "$ref": _SCHEMA_REF_PREFIX + "A"},
            {
                "type": "integer",
                "minimum": minimum,
                "maximum": maximum,
                "exclusiveMinimum": choice([777, True]),
            },
            {
                "type": "integer",
                "enum": integer_enum,
                "exclusiveMaximum": choice([777, 778]),
            },
            {
                "type": "number",
                "minimum": choice([0.198, 1, "1"]),
                "maximum": choice([0.198, 0]),
                "example": None,
            },
            {"type": "boolean"},
            {
                "$ref": choice(
                    [
                        _SCHEMA_REF_PREFIX + name
                        for name in ("A", "B", "C", 'q"\\', "a/b", "Gone")
                    ]
                    + ["other.json#/A", 7]
                )
            },
            {"$ref": _SCHEMA_REF_PREFIX + choice("ABC"), "type": choice([None, ""])},
            choice(
                [
                    {},
                    None,
                    True,
                    '{"type":"string"}',
                    {"oneOf": [{"type": "file"}, {"$ref": _SCHEMA_REF_PREFIX + "B"}]},
                ]
            ),
        ]
    )


def _generate_api_document(rng: Random) -> dict:
    choice = rng.choice

    def random_parameters():
        parameters = [
            {
                "name": choice(["limit", "flag", "state", "q", "id", None, 7]),
                "in": choice(4 * ["query"] + ["path", "header", "cookie", None]),
                "required": choice([True, False, "true"]),
                "schema": _generate_schema(rng),
            }
            for _ in range(rng.randrange(5))
        ]
        return choice(
            8 * [parameters] + [["junk", *parameters], {"parameters": parameters}]
        )

    def random_operation():
        body = {"content": {"application/json": {"schema": _generate_schema(rng)}}}
        deprecated = choice([True, False, "true"])
        return {
            "parameters": random_parameters(),
            "deprecated": deprecated,
            "requestBody": body,
            "responses": {"200": body},
        }

    def random_path_item():
        operations = {
            name: random_operation()
            for name in rng.sample(["get", "get", "post", "GET", "x-note"], 2)
        }
        return choice(
            9
            * [
                {
                    "summary": "text",
                    "put": [],
                    "parameters": random_parameters(),
                    **operations,
                }
            ]
            + [None]
        )

    return {
        "info": _generate_json_value(rng),
        "paths": {
            path: random_path_item()
            for path in rng.sample(_API_PATHS, rng.randrange(5))
        },
        "components": {
            "schemas": {
                name: _generate_schema(rng) for name in ("A", "B", "C", 'q"\\', "a/b")
            }
        },
    }


def _generate_spec_uploads(rng: Random) -> list[dict]:
    choice = rng.choice
    texts = [
        json.dumps(
            _generate_api_document(rng),
            indent=choice([None, 2]),
            ensure_ascii=choice([True, False]),
        )
        for _ in range(90)
    ]
    texts += [
        None,
        "",
        "null",
        "[]",
        '{"paths": []}',
        '{"paths": "{}"}',
        '{"paths": {}',
        texts[0] + "x",
    ]
    texts += [
        texts[1].replace("{", '{"paths": 7, ', 1),
        texts[2].replace('"paths"', '"routes"'),
        texts[3],
        texts[3],
    ]
    services = ["a", "A", "b", "c", "d", "e", "f", "", None]
    return [
        make_spec_upload(spec_id, text, choice(services), rng.randrange(4) * 2000)
        for spec_id, text in enumerate(texts)
    ]


def _generate_literals(rng: Random) -> pa.Table:
    choice = rng.choice
    names = ["DEFAULT_EXAMPLES", "STRING_EXAMPLES_WITH_FORMAT"]
    targets = [
        names,
        names[:1],
        [None, names[1]],
        names[:1],
        names[1:],
        None,
        [],
        [None],
        ["default_examples"],
    ]
    padded_separators = (" ,\n", " : ")
    texts = [
        json.dumps(
            _generate_json_value(rng),
            ensure_ascii=choice([True, False]),
            separators=padded_separators,
        )
        for _ in range(400)
    ]
    texts += 6 * [
        None,
        "",
        " ",
        "{",
        "1 2",
        "1,2",
        "[1]]",
        "NaN",
        "'x'",
        '"a\tb"',
        "[1,]",
        "01",
    ]
    texts += 6 * ["[" * 40 + '"x"' + "]" * 40]
    return pa.table(
        {
            "literal_id": range(len(texts)),
            "targets": [choice(targets) for _ in texts],
            "value_json": texts,
        }
    )


def _generate_nested_values(rng: Random) -> pa.Table:
    def maybe_null(value):
        return rng.choice([None, value, value, value])

    def random_text():
        return maybe_null(rng.choice(_TEXTS))

    def random_list(make_element):
        return maybe_null([make_element() for _ in range(rng.randrange(3))])

    def random_rule():
        return maybe_null(
            {
                "title": random_text(),
                "weight": maybe_null(3),
                "choices": random_list(random_text),
            }
        )

    string_list_type = pa.list_(pa.string())
    rules_type = pa.list_(
        pa.struct(
            {"title": pa.string(), "weight": pa.int64(), "choices": string_list_type}
        )
    )
    settings_type = pa.struct(
        {
            "label": pa.string(),
            "n": pa.int64(),
            "enabled": pa.bool_(),
            "tags": string_list_type,
            "rules": rules_type,
        }
    )
    formats_type = pa.map_(pa.string(), pa.string())
    rows = [
        {
            "value_id": value_id,
            "settings": maybe_null(
                {
                    "label": random_text(),
                    "n": maybe_null(1),
                    "enabled": maybe_null(True),
                    "tags": random_list(random_text),
                    "rules": random_list(random_rule),
                }
            ),
            "formats": maybe_null(
                [(key, random_text()) for key in rng.sample(_KEYS, rng.randrange(4))]
            ),
            "aliases": random_list(random_text),
            "note": random_text(),
        }
        for value_id in range(100)
    ]
    column_types = {
        "value_id": pa.int64(),
        "settings": settings_type,
        "formats": formats_type,
        "aliases": string_list_type,
        "note": pa.string(),
    }
    return pa.Table.from_pylist(rows, pa.schema(column_types))


def generate_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = Random(seed)
    choice = rng.choice
    characters = ["a", "A", "b", "é", "É", "e\u0301", "ж", "", " a", "null", None]
    events = [
        (choice(characters), choice([1, 9, 0, -4, 2**40, None])) for _ in range(200)
    ] + [("?", None)]
    timestamps = [None, at(0), at(60), at(299.5), at(900), at(86400), at(3 * 86400)]
    snapshots = [
        (
            choice(timestamps),
            choice(["A", "a", "", "OLD", None]),
            *(choice([None, 1, 5, 9]) for _ in range(3)),
        )
        for _ in range(60)
    ]
    snapshots += [(at(28 * 86400 + 60), "B", 1, 1, 1), (at(29 * 86400), "É", 1, 1, 1)]
    labels = [
        ("10.0.0.1", True),
        ("10.0.1.255", True),
        ("bob", False),
        ("", False),
        ("::1", None),
        ("absent", True),
    ]
    return {
        "char_events": make_arrow_table(events, schemas.EVENTS),
        "aggregated_events": make_arrow_table(snapshots, schemas.SNAPSHOTS),
        "access_logs": make_arrow_table(
            _generate_requests(rng) + [request()] * 3, schemas.ACCESS_LOGS
        ),
        "log_lines": make_arrow_table(_generate_log_lines(rng), schemas.LOG_LINES),
        "log_files": make_arrow_table(_generate_log_files(rng), schemas.LOG_FILES),
        "bot_labels": make_arrow_table(labels, schemas.BOT_LABELS),
        "api_specs": make_arrow_table(_generate_spec_uploads(rng), schemas.API_SPECS),
        "named_literals": _generate_literals(rng),
        "nested_values": _generate_nested_values(rng),
    }


def write_data_folder(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
