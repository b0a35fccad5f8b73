"""Column helpers for access-log parsing and report keys.

Everything here is a composition of built-in expressions, so it runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Agents treated as monitoring bots in every traffic report: an agent that,
# ignoring case, starts with this prefix, or equals this name exactly.
BOT_AGENT_PREFIX = "pingdom"
BOT_AGENT_NAME = "zmeu"

# Stored URI and agent texts keep at most this many characters.
MAX_TEXT_CHARS = 511


def is_bot(user_agent: Column) -> Column:
    """True for monitoring-bot agents; spaces count, so ``'ZmEu '`` is not a bot."""
    lowered = F.lower(user_agent)
    return lowered.startswith(BOT_AGENT_PREFIX) | (lowered == F.lit(BOT_AGENT_NAME))


def not_bot(user_agent: Column) -> Column:
    """Filter predicate keeping human traffic (a NULL agent is kept)."""
    return F.coalesce(~is_bot(user_agent), F.lit(True))


def date_label(year: Column, month: Column, day: Column) -> Column:
    """Unpadded ``Y-M-D`` label such as ``2026-11-5``; NULL when a part is NULL."""
    return F.concat(year.cast("string"), F.lit("-"), month.cast("string"), F.lit("-"), day.cast("string"))


def short_agent(user_agent: Column) -> Column:
    """Product token: text before the first space, then before the first ``(``."""
    return F.substring_index(F.substring_index(user_agent, " ", 1), "(", 1)


def agent_prefix(user_agent: Column) -> Column:
    """Agent text before its first ``' ('``, all of it when absent."""
    return F.substring_index(user_agent, " (", 1)


def raw_uri(uri: Column) -> Column:
    """URI before its first ``?``; slashes untouched."""
    return F.substring_index(uri, "?", 1)


def _collapsed_path(uri: Column) -> Column:
    # One left-to-right pass of '//' -> '/', so '///' becomes '//'; then cut the query.
    return F.substring_index(F.replace(uri, F.lit("//"), F.lit("/")), "?", 1)


def root_uri(uri: Column) -> Column:
    """First path segment, e.g. ``//a/b/c?x=1`` gives ``/a``."""
    return F.substring_index(_collapsed_path(uri), "/", 2)


def short_uri(uri: Column) -> Column:
    """First two path segments, e.g. ``//a/b/c?x=1`` gives ``/a/b``."""
    return F.substring_index(_collapsed_path(uri), "/", 3)


def clip(text: Column, n: int = MAX_TEXT_CHARS) -> Column:
    """Keep the first ``n`` characters."""
    return F.substring(text, 1, n)


def int_or_zero(text: Column) -> Column:
    """Digits as a 64-bit integer; anything unparsable or overflowing becomes 0."""
    return F.coalesce(text.try_cast("bigint"), F.lit(0).cast("bigint"))


def _time_parts(stamp: Column, shape: str, prefix: str) -> dict[str, Column]:
    """UTC date parts of an ISO stamp, NULL unless it has ``shape`` and is a real instant.

    Parts are read from the text itself, so the result does not depend on the
    session time zone.
    """
    year = F.substring(stamp, 1, 4).try_cast("int")
    month = F.substring(stamp, 6, 2).try_cast("int")
    day = F.substring(stamp, 9, 2).try_cast("int")
    hour = F.substring(stamp, 12, 2).try_cast("int")
    minute = F.substring(stamp, 15, 2).try_cast("int")
    second = F.substring(stamp, 18, 2).try_cast("int")
    valid = (
        F.coalesce(stamp.rlike(shape), F.lit(False))
        & F.try_to_date(F.substring(stamp, 1, 10), "yyyy-MM-dd").isNotNull()
        & (hour < 24) & (minute < 60) & (second < 60)
    )
    return {
        f"{prefix}year": F.when(valid, year),
        f"{prefix}month": F.when(valid, month),
        f"{prefix}day": F.when(valid, day),
        f"{prefix}hour": F.when(valid, hour),
    }


# Accepted time stamps: load balancer with 1-6 fraction digits; CDN without fraction.
LB_TIME_SHAPE = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z\z"
CDN_TIME_SHAPE = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def lb_time_parts(stamp: Column) -> dict[str, Column]:
    return _time_parts(stamp, LB_TIME_SHAPE, "")


def cdn_time_parts(stamp: Column) -> dict[str, Column]:
    return _time_parts(stamp, CDN_TIME_SHAPE, "")


# URL split into scheme, authority, path and query (fragment dropped).  The
# query group keeps its leading '?', so an empty query after '?' is still seen.
_URL_PATTERN = r"\A(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(\?[^#]*)?(?:#[\s\S]*)?\z"
_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"


def _percent_encode_non_ascii(path: Column) -> Column:
    """Percent-encode non-ASCII characters as upper-case UTF-8 hex; ASCII stays."""
    runs = F.regexp_extract_all(path, F.lit(r"([^\x00-\x7F]+|[\x00-\x7F]+)"), 1)
    encoded = F.transform(
        runs,
        lambda r: F.when(
            F.length(r) == F.octet_length(r), r
        ).otherwise(F.regexp_replace(F.hex(F.encode(r, "UTF-8")), r"(..)", "%$1")),
    )
    ascii_only = F.length(path) == F.octet_length(path)
    return F.when(ascii_only, path).otherwise(F.array_join(encoded, ""))


def url_pieces(url: Column) -> Column:
    """[scheme, authority, path, query-with-'?'] of a URL in one regex pass.

    The pieces of a request-line URL hold no spaces, so they are joined and
    split on spaces.  Keep the result in its own column: :func:`url_fields`
    reads it several times.
    """
    return F.split(F.regexp_replace(url, _URL_PATTERN, "$1 $2 $3 $4"), " ", 4)


def url_fields(url: Column, pieces: Column) -> dict[str, Column]:
    """Scheme (lower case), domain (host without port or brackets, case kept), raw path and query.

    A path holding ``%`` not followed by two hex digits makes the URL
    unparsable: scheme, domain and uri are all empty.  ``-`` gives uri ``-``.
    ``raw_path`` still needs :func:`request_uri` to become the stored uri.
    """
    scheme, authority, path, query = (F.get(pieces, i) for i in range(4))
    hostport = F.substring_index(authority, "@", -1)
    host = F.when(
        hostport.startswith("["), F.regexp_extract(hostport, r"\A\[([^\]]*)\]", 1)
    ).otherwise(F.regexp_replace(hostport, r":[0-9]*\z", ""))
    # Most paths hold no '%', so the escape check only runs its regex where one occurs.
    bad_escape = F.when(F.instr(path, "%") > 0, path.rlike(_BAD_ESCAPE)).otherwise(F.lit(False))
    unusable = (url == F.lit("-")) | bad_escape
    return {
        "domain": F.when(unusable, F.lit("")).otherwise(host),
        "scheme": F.when(unusable, F.lit("")).otherwise(F.lower(scheme)),
        "raw_path": F.when(url == F.lit("-"), F.lit("-")).when(unusable, F.lit("")).otherwise(
            F.when(path == "", F.lit("/")).otherwise(path)),
        "query": F.when(unusable, F.lit("")).otherwise(query),
    }


def request_uri(raw_path: Column, query: Column) -> Column:
    """Stored uri: path with non-ASCII characters percent-encoded, then the query.

    Kept separate from :func:`url_fields` so the rarely needed per-character
    encoding sits in its own projection and the parse stays in generated code.
    """
    return F.concat(_percent_encode_non_ascii(raw_path), query)
