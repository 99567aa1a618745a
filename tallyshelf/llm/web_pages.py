"""HTML and URL parsing helpers for language identification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that contain code or site-wide boilerplate.
HIDDEN_ELEMENTS = ("script", "style", "nav", "footer")
# Second-level domains used under country-code TLDs, as in ``example.co.uk``.
SECOND_LEVELS = ("ac", "co", "com", "edu", "gob", "gouv", "gov", "net", "org")

_SUFFIX = rf"(?:(?:{'|'.join(SECOND_LEVELS)})\.[a-z]{{2}}|[a-z][^.]*)"


def visible_text(html: Column | str) -> Column:
    """Strip comments, hidden elements, tags and character references from HTML."""
    # Unclosed comments and hidden elements match to the end of the input to avoid rescanning.
    comment = r"<!--.*?(?:-->|\z)"
    hidden = rf"<({'|'.join(HIDDEN_ELEMENTS)})\b.*?(?:</\1\s*>|\z)"
    return F.regexp_replace(
        html, rf"(?is){comment}|{hidden}|<[^<>]*+>|&#?\w{{1,12}};", " "
    )


def declared_language(html: Column | str) -> Column:
    """Return the lowercase primary language subtag of the ``html`` element, or null if absent."""
    pattern = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
    return F.nullif(F.lower(F.regexp_extract(html, pattern, 1)), F.lit(""))


def extract_host(url: Column | str) -> Column:
    """Return the lowercase hostname, or null if the URL has none."""
    pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
    return F.nullif(F.lower(F.regexp_extract(url, pattern, 1)), F.lit(""))


def extract_suffix(host: Column) -> Column:
    """Return the domain suffix, such as ``de`` or ``co.uk``, or an empty string if absent."""
    return F.regexp_extract(host, rf"\.({_SUFFIX})$", 1)


def extract_domain(host: Column) -> Column:
    """Return the registered domain (suffix plus one label), or the host if it has no suffix."""
    domain = F.regexp_extract(host, rf"(?:^|\.)([^.]+\.{_SUFFIX})$", 1)
    return F.coalesce(F.nullif(domain, F.lit("")), host)
