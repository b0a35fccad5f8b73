"""Column helpers to decode captured HTTP requests carried as base64 in syslog lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard base64: alphabet characters, then at most two '=' of padding at the end.
_BASE64_SHAPE = r"\A[A-Za-z0-9+/]*={0,2}\z"


def payload(line: Column) -> Column:
    """The line's last space-separated token."""
    return F.substring_index(line, " ", -1)


def payload_problem(token: Column) -> Column:
    """Why a payload cannot be decoded (``empty``, ``length``, ``base64``), NULL when it can."""
    return (F.when(token == F.lit(""), F.lit("empty"))
            .when(F.length(token) % 4 != 0, F.lit("length"))
            .when(~token.rlike(_BASE64_SHAPE), F.lit("base64")))


def decoded_text(token: Column) -> Column:
    """Decoded bytes read as UTF-8 text (only meaningful when :func:`payload_problem` is NULL)."""
    return F.unbase64(token).cast("string")


def text_lines(text: Column) -> Column:
    """Lines split at LF, each without a trailing CR."""
    return F.transform(F.split(text, "\n"),
                       lambda l: F.when(l.endswith("\r"), F.substring(l, F.lit(1), F.length(l) - 1))
                       .otherwise(l))


def request_uri(lines: Column) -> Column:
    """Target of a ``GET`` request line with every ``/?`` turned into ``?``; ``''`` otherwise."""
    first = F.get(lines, 0)
    target = F.coalesce(F.get(F.split(first, " "), 1), F.lit(""))
    return F.when(first.startswith("GET "), F.replace(target, F.lit("/?"), F.lit("?"))).otherwise(F.lit(""))


def request_headers(lines: Column) -> Column:
    """``Name: value`` lines after the request line, up to the first empty line.

    Each splits at its first ``': '``; lines without one are ignored; names are
    case-sensitive and the last value of a repeated name wins.
    """
    rest = F.slice(lines, 2, F.greatest(F.size(lines) - 1, F.lit(0)))
    blank = F.array_position(rest, "")
    block = F.when(blank > 0, F.slice(rest, 1, (blank - 1).cast("int"))).otherwise(rest)
    pairs = F.transform(
        F.filter(block, lambda l: F.instr(l, ": ") > 0),
        lambda l: F.struct(F.substring_index(l, ": ", 1).alias("name"),
                           F.substr(l, F.instr(l, ": ") + 2).alias("value")))
    last = F.filter(pairs, lambda p, i: ~F.exists(F.slice(pairs, i + 2, F.size(pairs) + 1),
                                                  lambda q: q["name"] == p["name"]))
    return F.map_from_entries(last)
