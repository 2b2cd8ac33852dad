"""Native SQL expressions on JSON tokens, for the rare documents that exceed Spark's parser limits.

The parser rejects strings over 20 million characters, keys over 50,000 characters, numbers over 1,000
digits and nesting over 1,000 levels. Exceeding a limit should not drop a record or others in the same document.
"""

from __future__ import annotations

STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

MAX_STRING = 16_000_000
MAX_KEY = 10_000
MAX_NUMBER = 900
MAX_DEPTH = 100

_TOKEN = rf'(?s){STRING}(?:[ \t\r\n]*+:)?|{NUMBER}|[^"\[\]{{}},0-9-]++|.'
_COMPLETE_CHARS_PATTERN = r"^(?:[^\\]++|\\u.{4}|\\[^u])*+"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _with_tokens(text: str, body: str) -> str:
    return let("tokens", f"regexp_extract_all({text}, r'{_TOKEN}', 0)", body)


def _find_token_indices(condition: str) -> str:
    """Build SQL for the zero-based indices of the ``tokens`` that match ``condition``.

    The condition can reference ``token`` and ``walk.depth``, the nesting depth before that token.
    """
    return f"""aggregate(
        tokens,
        named_struct('place', 0, 'depth', 0, 'found', cast(array() AS array<int>)),
        (walk, token) -> named_struct(
            'place', walk.place + 1,
            'depth', walk.depth + int(token IN ('[', '{{')) - int(token IN (']', '}}')),
            'found', if({condition}, concat(walk.found, array(walk.place)), walk.found)
        )
    ).found"""


def truncate_to_limits(text: str) -> str:
    """Build SQL that truncates oversized strings and keys, rounds long numbers and empties too-deep containers."""

    def truncate_token(max_length: int, suffix: str) -> str:
        unterminated = "regexp_replace(token, r'\"[ \\t\\r\\n]*+:?\\z', '')"
        return f"regexp_extract(left({unterminated}, {max_length}), r'{_COMPLETE_CHARS_PATTERN}', 0) || '{suffix}'"

    truncated_key = truncate_token(MAX_KEY, '":')
    truncated_string = truncate_token(MAX_STRING, '"')
    is_max_depth_bracket = f"walk.depth - {MAX_DEPTH} = CASE WHEN token IN ('[', '{{') THEN 0 WHEN token IN (']', '}}') THEN 1 END"
    rewritten_token = f"""CASE
        WHEN size(filter(edges, edge -> edge < place)) % 2 = 1 AND NOT array_contains(edges, place) THEN ''
        WHEN octet_length(token) <= {MAX_NUMBER} THEN token
        WHEN token RLIKE '^[0-9-]' THEN replace(string(try_cast(token AS double)), 'Infinity', '1e999')
        WHEN NOT startswith(token, '"') THEN token
        WHEN endswith(token, ':') THEN {truncated_key}
        ELSE {truncated_string}
    END"""
    rewritten_json = (
        f"array_join(transform(tokens, (token, place) -> {rewritten_token}), '')"
    )
    return _with_tokens(
        text, let("edges", _find_token_indices(is_max_depth_bracket), rewritten_json)
    )


def split_json_array(array_text: str) -> str:
    """Build SQL that splits a complete, non-empty JSON array into the raw text of its elements."""
    delimiter_indices = _find_token_indices(
        "walk.depth = 0 AND token = '[' OR walk.depth = 1 AND token IN (',', ']')"
    )
    element_sql = (
        "array_join(slice(tokens, bounds[place] + 2, bound - bounds[place] - 1), '')"
    )
    elements_sql = (
        f"transform(slice(bounds, 2, size(bounds)), (bound, place) -> {element_sql})"
    )
    return _with_tokens(array_text, let("bounds", delimiter_indices, elements_sql))
