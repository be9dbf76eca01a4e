"""Resolution of not-modified revisits in web-archive records.

A crawler that asks for an unchanged page again gets status 304 without a body. Such a
revisit is resolved with the latest earlier full response of the same canonical URL: its
validators are checked, and the headers that a 304 may renew are merged into the stored ones.

Records have ``record_id``, ``url``, ``date``, ``status``, ``headers`` (a map; names in any case) and
``digest`` (of the payload; a revisit may name the payload it stands for). Others are left alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

#: Headers of a stored response that a 304 may not change: they describe its body or one connection.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-md5", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]
#: Query parameters that name the way to a page, not the page.
TRACKING = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|$)"


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment, tracking parameters and final slash.

    The host is lower-cased and the query's parameters are sorted. Null stays null.
    """
    bare = F.regexp_replace(F.trim(url), r"#.*$|^(?i:https?)://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                               lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """The map with lower-case names; of names that differ in case alone the last one counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(entries["key"])
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"]))


def _latest_response(records: DataFrame) -> DataFrame:
    """Add ``source``: the latest full response of the same URL before each record.

    Rows are dealt out by ranges of (URL, date), so a URL with a third of all records is spread
    over many tasks. Each range looks back within itself, and what it lacks comes from a table
    with one row for each URL and range.
    """
    order = [F.col("key"), F.col("date"), F.col("record_id")]
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(records.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                        .withColumn("at", F.monotonically_increasing_id())).withColumn("part", F.shiftright("at", 33))
    full = F.when(F.col("status") == 200, F.struct("record_id", "date", "headers", "digest"))
    before = Window.partitionBy("part", "key").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    own = dealt.withColumn("own", F.last(full, ignorenulls=True).over(before))
    last = dealt.groupBy("key", "part").agg(F.max_by(full, F.when(F.col("status") == 200, F.col("at"))).alias("last"))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("key", "part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    return own.join(carried, ["key", "part"], "left").withColumn("source", F.coalesce("own", "carried")).drop("at", "part", "own", "carried")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each record with status 304, resolved where possible.

    Adds ``canonical_url``, ``verdict``, ``source_id``, ``source_digest`` and ``merged_headers``. The
    verdict is ``resolved``; ``no response`` if no full response came earlier (or the URL is null);
    ``changed`` if the revisit's ETag, else its Last-Modified date, else its payload digest differs from
    the response's; or ``unchecked`` if they share no validator. Only resolved and unchecked
    revisits get headers. Records of equal time count in the order of their ids.
    """
    slim = records.select("record_id", "url", canonical_url(F.col("url")).alias("canonical_url"), "date", "status", "digest",
                          _lower_names(F.coalesce("headers", F.expr("map()").cast("map<string,string>"))).alias("headers"))
    # A null URL matches nothing; its own id keeps such records apart.
    keyed = slim.withColumn("key", F.coalesce("canonical_url", F.concat(F.lit("\0"), F.col("record_id").cast("string"))))
    found = _latest_response(keyed.filter("status in (200, 304)")).filter("status = 304")
    tag = lambda h: F.regexp_replace(h["etag"], r"^W/", "")
    checks = [(tag(F.col("headers")), tag(F.col("source.headers"))),
              (F.col("headers")["last-modified"], F.col("source.headers")["last-modified"]), (F.col("digest"), F.col("source.digest"))]
    same = F.coalesce(*[F.when(a.isNotNull() & b.isNotNull(), a == b) for a, b in checks])
    verdict = (F.when(F.col("source").isNull(), "no response").when(same.isNull(), "unchecked").when(same, "resolved").otherwise("changed"))
    renewed = F.map_filter("headers", lambda k, _: ~k.isin(FIXED_HEADERS))
    merged = F.map_zip_with(F.col("source.headers"), renewed, lambda _, old, new: F.coalesce(new, old))
    usable = F.col("verdict").isin("resolved", "unchecked")
    return found.withColumn("verdict", verdict).select(
        "record_id", "url", "canonical_url", "date", "verdict", F.when(usable, F.col("source.record_id")).alias("source_id"),
        F.when(usable, F.col("source.digest")).alias("source_digest"), F.when(usable, merged).alias("merged_headers"))


def attach_payload(resolved: DataFrame, payloads: DataFrame, id_col: str, payload_col: str) -> DataFrame:
    """Resolved revisits with the payload of their source; null where there is none."""
    bodies = payloads.select(F.col(id_col).alias("source_id"), F.col(payload_col).alias("payload"))
    return resolved.join(bodies, "source_id", "left")
