"""Hosts and search terms of URLs as JVM-side column expressions.

The referral label is the referrer's lower-case host. A regular expression keeps the work
inside whole-stage code generation instead of calling a Python URL parser per row, and it is
more forgiving than ``parse_url``, which rejects spaces, pipes, underscores and non-ASCII hosts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional scheme, mandatory '//', optional credentials up to the last '@' of the authority,
# then either a bracketed IPv6 literal or a host that stops at ':', '/', '?', '#' or a bracket.
HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#\[\]]*)"
LEADING_SPACE = r"^\s+"


def url_host(url: Column | str) -> Column:
    """Lower-case host of a URL, or null when there is no ``//`` authority or it is empty.

    Leading white space is ignored, a port and credentials are dropped, and an IPv6 literal
    loses its brackets: ``http://u:p@Shop.Example.com:8080/x`` gives ``shop.example.com``.
    """
    u = F.col(url) if isinstance(url, str) else url
    raw = F.regexp_extract(F.regexp_replace(u, LEADING_SPACE, ""), HOST_PATTERN, 1)
    host = F.lower(F.regexp_replace(raw, r"^\[|\]$", ""))
    return F.nullif(host, F.lit(""))


def search_term(url: Column | str, name: str = "q") -> Column:
    """What was searched for: the first parameter ``name`` of a URL, decoded, in lower case and with
    single spaces. Null if there is none, or if its escapes are not UTF-8.

    A percent sign that starts no escape stands for itself.
    """
    query = F.regexp_extract(url, r"^[^?]*\?([^#]*)", 1)
    value = F.regexp_extract(query, rf"(?:^|&){name}=([^&]*)", 1)
    value = F.regexp_replace(value, r"%(?![0-9A-Fa-f]{2})", "%25")
    # Bytes that are not UTF-8 decode to U+FFFD, which a visitor may also have typed.
    typed = F.regexp_replace(value, "(?i)%EF%BF%BD|\ufffd", "x")
    sound = ~F.contains(F.try_url_decode(typed), F.lit("\ufffd"))
    term = F.trim(F.regexp_replace(F.lower(F.try_url_decode(value)), r"[\t-\r ]+", " "))
    return F.when(sound, F.nullif(term, F.lit("")))
