"""Convert search text to the key stored with sales, and encode or decode it for request URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    translate,
    url_decode,
    url_encode,
)

# Differences between HTML form encoding, which Spark implements, and the search service's encoding.
_FORM_TO_URL_ESCAPES = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def search_key(text: Column) -> Column:
    """Split the text on Unicode whitespace and join the words with '_'; '' for null."""
    words = regexp_extract_all(text, lit(r"(?U)\S+"), 0)
    return concat_ws("_", words)


def percent_encode(text: Column) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and _ . - ~ /."""
    encoded = url_encode(text)
    for form_token, url_token in _FORM_TO_URL_ESCAPES.items():
        encoded = replace(encoded, lit(form_token), lit(url_token))
    return encoded


def percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving '+' and malformed escapes. Invalid bytes become U+FFFD."""
    sanitized = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    # An encoded surrogate is three invalid bytes, which the JVM would collapse into one U+FFFD.
    sanitized = regexp_replace(sanitized, r"(?i)%ED(?=%[AB])", "%FF")
    return url_decode(replace(sanitized, lit("+"), lit("%2B")))


def search_in_url(url: Column) -> Column:
    """Extract the first non-empty `query` parameter from a request URL, or null.

    The value is decoded twice because some crawls double-encoded the search text.
    """
    query_string = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    value = nullif(regexp_extract(query_string, r"(?:^|&)query=([^&]+)", 1), lit(""))
    return percent_decode(percent_decode(translate(value, "+", " ")))
