"""Column expressions that repair common errors in handwritten XML."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leafline.functions.text import XML_FORBIDDEN

# Matches an ampersand that starts neither a numeric character reference nor one of XML's five predefined entities.
_BARE_AMPERSAND_PATTERN = r"&(?!(?:#[0-9]+|#x[0-9a-fA-F]+|amp|lt|gt|quot|apos);)"


def decode_payload(payload: Column) -> Column:
    """Decode as UTF-8, falling back to Latin-1 for the whole payload, and remove illegal XML characters."""
    text = F.coalesce(
        F.try_validate_utf8(payload.cast("string")), F.decode(payload, "ISO-8859-1")
    )
    return F.regexp_replace(text, XML_FORBIDDEN, "")


def escape_bare_ampersands(text: Column) -> Column:
    """Replace unescaped ampersands, which would cause a parse error, with ``&amp;``."""
    return F.regexp_replace(text, _BARE_AMPERSAND_PATTERN, "&amp;")


def repair_xml(payload: Column) -> Column:
    """Decode the payload, extract the text from its first ``<`` to its last ``>`` and escape bare ampersands."""
    return escape_bare_ampersands(
        F.regexp_extract(decode_payload(payload), r"(?s)\A[^<]*+(<.*>)", 1)
    )
