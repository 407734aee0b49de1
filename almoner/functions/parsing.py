"""Expressions that parse strings into typed values. Malformed input becomes null and never fails a job."""

from almoner.functions.sql import sql_literals

NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

# Boolean representations used in source deliveries.
TRUE_STRINGS = ("t", "T", "True", "1")
FALSE_STRINGS = ("f", "F", "False", "0")


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches the pattern. Unlike `$`, this rejects a trailing newline."""
    return rf"({text} RLIKE r'^(?:{pattern})\z')"


def readable_number(text: str) -> str:
    return f"IF({full_match(text, NUMBER_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"


def readable_time(text: str) -> str:
    """Parse `yyyy-MM-dd HH:mm:ss[.ffffff]`, with a space or `T` separator, without time zone conversion."""
    return f"IF({full_match(text, TIMESTAMP_PATTERN)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def parse_point(text: str) -> str:
    """Parse `latitude,longitude` into a struct with `lat` and `lon` fields."""
    lat, lon = (
        f"try_cast(substring_index({text}, ',', {index}) AS DOUBLE)"
        for index in (1, -1)
    )
    return f"IF({full_match(text, NUMBER_PATTERN + ',' + NUMBER_PATTERN)}, named_struct('lat', {lat}, 'lon', {lon}), NULL)"


def postal_number(text: str) -> str:
    """Parse a postal code of up to five digits as an integer, so dropped leading zeros do not affect matching."""
    return f"IF({full_match(text, '[0-9]{1,5}')}, try_cast({text} AS INT), NULL)"


def parse_boolean(text: str) -> str:
    return (
        f"CASE WHEN {text} IN ({sql_literals(TRUE_STRINGS)}) THEN true"
        f" WHEN {text} IN ({sql_literals(FALSE_STRINGS)}) THEN false END"
    )
