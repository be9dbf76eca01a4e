"""Access-log grammars and time formats as Spark column expressions.

Both grammars match the Apache combined format from the start of a line and
ignore anything after the user agent's closing quote (some servers append a
response-time field).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a raw line before matching.
TRIM_CHARS = " \t\r\n"

# Training grammar: ip, any ident, any user, [time], "method path protocol",
# status, size or '-', "referrer", "agent". The protocol is required and dropped;
# the path is the shortest text before it and may hold spaces.
TRAINING_LINE = (r'^(\S+) \S+ \S+ \[([^\]]+)\] "(\S+) ([^"]+?) \S+" '
                 r'(\d{3}) (\d+|-) "([^"]*)" "([^"]*)"')
TRAINING_GROUPS = {"ip": 1, "time_text": 2, "method": 3, "path": 4, "status": 5,
                   "size": 6, "referrer": 7, "user_agent": 8}

# Wire grammar: ident and user must both be '-', and the request argument keeps
# everything after the method, protocol included.
WIRE_LINE = (r'^(\S+) - - \[([^\]]+)\] "(\S+) ([^"]+?)" '
             r'(\d{3}) (\d+|-) "([^"]*)" "([^"]*)"')
WIRE_GROUPS = {"ip_address": 1, "date_time": 2, "request_type": 3, "request_arg": 4,
               "status_code": 5, "response_size": 6, "referrer": 7, "user_agent": 8}

# The same two grammars as the parser runs them: surrounding white space is
# skipped inside the pattern (no separate trim pass; text after the agent is
# ignored anyway), and every quantifier whose run can never be followed by one
# of its own characters is possessive, so it never backtracks. They match exactly
# the lines the plain patterns match after trimming.
TRAINING_LINE_SCAN = (r'^[ \t\r\n]*(\S++) \S++ \S++ \[([^\]]++)\] "(\S++) ([^"]+?) \S+" '
                      r'(\d{3}) (\d++|-) "([^"]*+)" "([^"]*+)"')
WIRE_LINE_SCAN = (r'^[ \t\r\n]*(\S++) - - \[([^\]]++)\] "(\S++) ([^"]+?)" '
                  r'(\d{3}) (\d++|-) "([^"]*+)" "([^"]*+)"')

# Time inside the brackets, e.g. 05/Mar/2024:10:00:00 +0330 (English months).
CLF_TIME = "dd/MMM/yyyy:HH:mm:ss Z"
CLF_WALL_CLOCK = "dd/MMM/yyyy:HH:mm:ss"

# A trailing protocol token such as ' HTTP/1.1' on a wire request argument.
TRAILING_PROTOCOL = r" HTTP/[^ ]*\z"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def trimmed(col: Column | str) -> Column:
    """The line with surrounding spaces, tabs, CR and LF removed."""
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(TRIM_CHARS))


def matches(line: Column, pattern: str) -> Column:
    """True when the (trimmed) line matches a grammar; false for null lines."""
    return F.coalesce(line.rlike(pattern), F.lit(False))


# Separator of packed groups: NUL, which printable log text does not hold.
_SEP = "\u0000"


def packed_replacement(count: int) -> str:
    """Replacement text joining groups 1..count with the separator."""
    return _SEP.join(f"${i}" for i in range(1, count + 1))


class Groups:
    """All groups of a grammar from one regex pass over a line.

    ``regexp_replace`` with the whole-line pattern rewrites a matching line into
    its groups joined by NUL; a line that does not match comes back unchanged.
    The packed text is always shorter than the line (the literal parts of the
    grammar are dropped), so "changed" means "matched". A group holding NUL
    itself falls back to ``regexp_extract`` for that line only.
    """

    def __init__(self, line: Column, pattern: str, count: int):
        self.line, self.pattern, self.count = line, pattern, count
        body = pattern[1:] if pattern.startswith("^") else pattern
        self.packed = F.regexp_replace(line, F.lit(f"(?s)^{body}.*"), F.lit(packed_replacement(count)))
        self.parts = F.split(self.packed, _SEP, -1)
        self.matched = F.coalesce(self.packed != line, F.lit(False))
        self._simple = F.size(self.parts) == count

    def __getitem__(self, index: int) -> Column:
        """Group ``index`` (1-based) of a matching line."""
        return F.when(self._simple, F.element_at(self.parts, index)).otherwise(
            F.regexp_extract(self.line, self.pattern, index))


def clf_time(text: Column) -> Column:
    """The instant named by 'dd/MMM/yyyy:HH:mm:ss +hhmm'; null when invalid."""
    return F.try_to_timestamp(text, F.lit(CLF_TIME))


def clf_wall_clock(text: Column) -> Column:
    """The bracket time read as a wall clock: its offset ignored, the reading taken as UTC."""
    return clf_time(F.concat(F.substring_index(text, " ", 1), F.lit(" +0000")))


def size_or_null(text: Column) -> Column:
    """Digits as BIGINT; '-' (no body) as null."""
    return F.when(text == "-", F.lit(None).cast("bigint")).otherwise(text.try_cast("bigint"))


def strip_protocol(request_arg: Column) -> Column:
    """Remove one trailing ' HTTP/...' token, leaving any other text unchanged."""
    return F.regexp_replace(request_arg, TRAILING_PROTOCOL, "")


def offset_zone(offset: str) -> str:
    """'+0330' -> '+03:30', the zone id form Spark's zone functions accept."""
    if len(offset) != 5 or offset[0] not in "+-" or not offset[1:].isdigit():
        raise ValueError(f"offset must look like +hhmm or -hhmm, got {offset!r}")
    return f"{offset[:3]}:{offset[3:]}"


def wall_clock(ts: Column, offset: str) -> Column:
    """The local wall-clock text of an instant at a fixed offset, seconds precision.

    Counted from the epoch, so the session's zone and its clock changes have no part in it.
    """
    zone = offset_zone(offset)
    shift = (int(zone[1:3]) * 3600 + int(zone[4:]) * 60) * (-1 if zone[0] == "-" else 1)
    local = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(ts) + shift)
    return F.date_format(local, CLF_WALL_CLOCK)
