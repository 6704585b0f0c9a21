"""DuckDB SQL equivalents of the text and time functions, used in the job specifications."""

_WHITESPACE = r"\t-\r\x{85}\pZ"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{_WHITESPACE}]+|[{_WHITESPACE}]+$', '', 'g')"


def is_blank(text: str) -> str:
    return f"({strip_whitespace(text)} = '')"


def tokenize(text: str) -> str:
    return f"regexp_extract_all({text}, '[^{_WHITESPACE}]+')"


def parse_timestamp(text: str, pattern: str = "%Y-%m-%d %H:%M:%S") -> str:
    """Build SQL that parses a timestamp, returning null unless it round-trips to the same text."""
    parsed = f"try_strptime({strip_whitespace(text)}, '{pattern}')"
    round_trips = f"strftime({parsed}, '{pattern}') = {strip_whitespace(text)}"
    return f"(CASE WHEN {round_trips} AND year({parsed}) BETWEEN 1 AND 9999 THEN {parsed} END)"


def title_case(text: str) -> str:
    return rf"""array_to_string(list_transform(
        regexp_extract_all({text}, '\pL+|\PL+'),
        lambda run: upper(run[1]) || lower(run[2:])), '')"""


def fill_template(body: str, name: str) -> str:
    return rf"""coalesce(array_to_string(list_transform(
        regexp_extract_all({body}, '\$\$|\$\{{PERSON_NAME\}}|\$\w*|[^$]+'),
        lambda part: CASE WHEN part = '$$' THEN '$'
            WHEN part IN ('$PERSON_NAME', '${{PERSON_NAME}}') THEN {name}
            ELSE part END), ''), '')"""
