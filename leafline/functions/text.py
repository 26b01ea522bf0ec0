"""Column expressions for strings."""

import json
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four characters that XML defines as whitespace.
XML_SPACE = " \t\r\n"

# Characters that are illegal in XML 1.0, even as character references.
XML_FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a nested list or dict, which ``lit`` would expand per element or reject."""
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def strip_xml_space(text: Column) -> Column:
    """Trim leading and trailing XML whitespace, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(XML_SPACE)), F.lit(""))


def has_text(text: Column) -> Column:
    """Check whether the string contains anything other than XML whitespace; false for null."""
    return text.isNotNull() & text.rlike(f"[^{XML_SPACE}]")


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def byte_length(payload: Column | str) -> Column:
    """Return the length in bytes as a bigint, or null for null input."""
    return F.octet_length(payload).cast("bigint")


def digest(*columns: Column | str) -> Column:
    """Hash the columns into a 32-byte SHA-256 digest, to keep shuffles and state small.

    Null and the empty string hash differently, and column names are part of the hash.
    Null values are omitted, so adding a column doesn't change the digest of rows where it is null.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), _LOSSLESS_JSON_OPTIONS), 256))
