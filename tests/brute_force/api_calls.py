"""Reference implementation of API request matching and validation, using a linear scan over all endpoints."""

from functools import cache

from tests.brute_force import specs as documents
from tests.brute_force.json_values import is_number, get_object
from tests.brute_force.logs import parse_integer, extract_url_path, parse_query_params

METHODS = "get put post delete options head patch trace".split()


def is_placeholder(segment):
    return segment.startswith("{") and segment.endswith("}")


class Api:
    """Endpoints from the latest API document of each service, keyed by service, path and method."""

    def __init__(self, specs):
        self.deprecated, self.declared = {}, {}
        for service, versions in documents.group_versions_by_service(specs).items():
            document = versions[-1][1]
            query_params = [
                param
                for param in documents.parameters(document)
                if param.location == "query" and param.name is not None
            ]
            for path, path_item in document["paths"].items():
                for method, operation in get_object(path_item).items():
                    if method in METHODS and isinstance(operation, dict):
                        self.deprecated[service, path, method] = (
                            operation.get("deprecated") is True
                        )
                        self.declared[service, path, method] = {
                            param.name: param
                            for param in query_params
                            if param.path == path and param.method in (None, method)
                        }
        self._templates = [
            (endpoint, endpoint[1].split("/")) for endpoint in self.deprecated
        ]
        self.fitting = cache(self._fitting)

    def _fitting(self, path):
        """Return the endpoints of any method whose template matches the path, most specific first."""
        segments = path.split("/")
        ranked_matches = sorted(
            (sum(map(is_placeholder, template)), endpoint)
            for endpoint, template in self._templates
            if len(template) == len(segments)
            and all(
                actual == expected or (actual and is_placeholder(expected))
                for actual, expected in zip(segments, template)
            )
        )
        return [endpoint for _, endpoint in ranked_matches]

    def endpoint_of(self, request):
        candidates = (
            self.fitting(extract_url_path(request["request_url"]))
            if request["request_url"] is not None
            else []
        )
        return next(
            (
                endpoint
                for endpoint in candidates
                if endpoint[2].upper() == request["http_method"]
            ),
            None,
        )

    def violations(self, endpoint, url):
        declared_params = self.declared[endpoint]
        query_params = parse_query_params(url)
        results = {
            (name, "missing")
            for name, param in declared_params.items()
            if param.required and name not in dict(query_params)
        }
        results |= {
            (
                name,
                (
                    find_violation(declared_params[name], value)
                    if name in declared_params
                    else "undeclared"
                ),
            )
            for name, value in query_params
        }
        return {(name, violation) for name, violation in results if violation}


def find_violation(parameter, value):
    minimum, maximum, enum_values = (
        parameter.schema.get(key) for key in ("minimum", "maximum", "enum")
    )
    if parameter.type == "boolean" and value not in ("true", "false"):
        return "bad_type"
    if parameter.type == "integer":
        if (number := parse_integer(value)) is None:
            return "bad_type"
        if (is_number(minimum) and number < minimum) or (
            is_number(maximum) and number > maximum
        ):
            return "out_of_range"
    if (
        parameter.type == "string"
        and isinstance(enum_values, list)
        and enum_values
        and value not in enum_values
    ):
        return "not_in_enum"
    return None
