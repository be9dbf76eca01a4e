"""Raw access-log lines into typed request rows.

Each line is matched once: a single regex pass skips surrounding white space
and yields the match flag and every group (see ``Groups``). Everything is a
built-in expression, so parsing stays inside whole-stage codegen and works the
same on a batch or a stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.grammar import (TRAINING_GROUPS, TRAINING_LINE, TRAINING_LINE_SCAN,
                                       WIRE_GROUPS, WIRE_LINE_SCAN, Groups, clf_time, clf_wall_clock,
                                       matches, once, size_or_null, trimmed)


def drop_malformed(lines: DataFrame, value_col: str = "value", pattern: str = TRAINING_LINE) -> DataFrame:
    """Keep lines whose trimmed text matches a grammar (training grammar by default)."""
    return lines.filter(matches(trimmed(value_col), pattern))


def _training_fields(g: Groups, apply_offset: bool = True) -> list[Column]:
    n = TRAINING_GROUPS
    read_time = clf_time if apply_offset else clf_wall_clock
    return [
        g[n["ip"]].alias("ip"),
        read_time(g[n["time_text"]]).alias("time"),
        g[n["method"]].alias("method"),
        g[n["path"]].alias("path"),
        g[n["status"]].cast("int").alias("status"),
        size_or_null(g[n["size"]]).alias("size"),
        g[n["referrer"]].alias("referrer"),
        g[n["user_agent"]].alias("user_agent"),
    ]


def _wire_fields(g: Groups) -> list[Column]:
    n = WIRE_GROUPS
    return [
        g[n["ip_address"]].alias("ip_address"),
        g[n["date_time"]].alias("date_time"),
        g[n["request_type"]].alias("request_type"),
        g[n["request_arg"]].alias("request_arg"),
        g[n["status_code"]].cast("int").alias("status_code"),
        size_or_null(g[n["response_size"]]).alias("response_size"),
        g[n["referrer"]].alias("referrer"),
        g[n["user_agent"]].alias("user_agent"),
    ]


class _Staged(Groups):
    """Groups read from a line's packed groups and their split, computed before."""

    def __init__(self, pattern: str, count: int = 8, line: Column | None = None,
                 packed: Column | None = None, parts: Column | None = None):
        self.pattern, self.count = pattern, count
        self.line = F.col("_line") if line is None else line
        self.packed = F.col("_packed") if packed is None else packed
        self.parts = F.col("_parts") if parts is None else parts
        self.matched = F.coalesce(self.packed != self.line, F.lit(False))
        self._simple = F.size(self.parts) == count


def _matched_once(line: Column, pattern: str, fields: Callable[[Groups], list[Column]]) -> Column:
    """A struct of a line's fields, null when unmatched; the line is matched and split once."""
    def row(packed: Column) -> Column:
        return once(F.split(packed, "\u0000", -1), lambda parts: F.when(
            (g := _Staged(pattern, line=line, packed=packed, parts=parts)).matched, F.struct(*fields(g))))
    return once(Groups(line, pattern, 8).packed, row)


def training_request(line: Column) -> Column:
    """The request parsed from one line as a struct, null when unmatched."""
    return _matched_once(line, TRAINING_LINE_SCAN, _training_fields)


def wire_event(line: Column) -> Column:
    """The eight wire fields of one line as a struct, null when unmatched."""
    return _matched_once(line, WIRE_LINE_SCAN, _wire_fields)


def _staged(lines: DataFrame, value_col: str, pattern: str, keep: list[str]) -> tuple[DataFrame, Groups]:
    """Compute a line's packed groups and their split once per row.

    ``pattern`` skips surrounding white space itself, so the raw line is
    matched directly. Each step is its own projection of a non-trivial
    expression, which the optimizer keeps separate instead of inlining it into
    every later use.
    """
    packed = Groups(F.col("_line"), pattern, 8).packed
    staged = (lines.select(*keep, F.col(value_col).alias("_line"))
              .select(*keep, "_line", packed.alias("_packed"))
              .select(*keep, "_line", "_packed", F.split("_packed", "\u0000", -1).alias("_parts")))
    return staged, _Staged(pattern)


def _emit(staged: DataFrame, keep: list[str], g: Groups, fields: list[Column]) -> DataFrame:
    """One row per matching line: a generator evaluates the match once and emits 0 or 1 rows
    (a filter would be pushed below the projection and repeat the regex)."""
    rows = F.inline(F.when(g.matched, F.array(F.struct(*fields))))
    return staged.select(*keep, rows)


def parse_access_log(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None,
                     apply_offset: bool = True) -> DataFrame:
    """Parse lines with the training grammar.

    Unmatched lines give no row. ``time`` is the bracketed time as an instant
    with its offset applied, or null when the date, time or offset is invalid;
    with ``apply_offset=False`` it is the wall-clock reading, taken as UTC.
    ``size`` is null for '-'. Columns listed in ``keep`` (default ``line_id`` when
    present) are carried in front of the request fields.
    """
    if keep is None:
        keep = [c for c in ("line_id",) if c in lines.columns]
    staged, g = _staged(lines, value_col, TRAINING_LINE_SCAN, keep)
    return _emit(staged, keep, g, _training_fields(g, apply_offset))


def parse_wire_events(lines: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Parse lines with the wire grammar into the eight fields of a wire message.

    Ident and user must be '-'; ``request_arg`` keeps the protocol; the date is
    left as text; ``response_size`` is null for '-'.
    """
    if keep is None:
        keep = [c for c in ("line_id",) if c in lines.columns]
    staged, g = _staged(lines, value_col, WIRE_LINE_SCAN, keep)
    return _emit(staged, keep, g, _wire_fields(g))


def quarantine_malformed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that yield no usable request, with the reason.

    ``unmatched`` when the trimmed line fails the training grammar, else
    ``bad_time`` when its time is invalid. The stored value is kept as is.
    Together with the parsed rows that have a time, these partition the input.
    """
    staged, g = _staged(lines, value_col, TRAINING_LINE_SCAN, list(lines.columns))
    time = clf_time(g[TRAINING_GROUPS["time_text"]])
    reason = F.when(~g.matched, F.lit("unmatched")).when(time.isNull(), F.lit("bad_time"))
    row = F.struct(*[F.col(c) for c in lines.columns], reason.alias("reason"))
    return staged.select(F.inline(F.when(reason.isNotNull(), F.array(row))))


def parsed_requests(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parsed rows that carry a time: the usable requests of a raw log."""
    return parse_access_log(lines, value_col).filter(F.col("time").isNotNull())
