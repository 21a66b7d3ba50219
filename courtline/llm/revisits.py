"""Resolve not-modified revisits of a web archive to the response they confirm.

A crawler that asks for a page again and hears "304 Not Modified" stores a revisit
record without a body.  Its content is that of the latest earlier full response
for the same canonical URL, if the validators of the two agree; its headers are
those of that response, renewed by the ones a 304 may change.

The join runs in two levels, so that a URL with a large share of all captures is
spread over many tasks: within a day by a window, and from one day to the next by
carrying the last response of each URL and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Query parameters that say where a visitor came from, not what the page shows.
TRACKING = r"^(utm_[^=]*|gclid|fbclid|msclkid)(=|$)"
#: Headers that belong to one message or describe the stored body (RFC 9110 and 9111): a 304 doesn't renew them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)

_URL = r"^\s*([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(?:\?([^#]*))?(?:#.*)?$"


def canonical_url(url: Column) -> Column:
    """Host in lower case without ``www.``, user or default port, path without a final slash, and sorted
    parameters without tracking.  The scheme and the fragment don't count.  Text that is no URL stays as it is.
    """
    part = lambda k: F.regexp_extract(url, _URL, k)
    host = F.regexp_replace(F.lower(part(2)), r"^([^@]*@)?(www\.)?|:(80|443)$", "")
    asked = F.array_sort(F.filter(F.split(part(4), "&"), lambda x: (x != "") & ~F.rlike(x, F.lit(TRACKING))))
    query = F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(asked, "&"))).otherwise("")
    return F.when(part(2) != "", F.concat(host, F.regexp_replace(part(3), "/+$", ""), query)).otherwise(url)


def _plain(headers: Column) -> Column:
    """Headers as a map with names in lower case; of a name that repeats, the last one holds."""
    pairs = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.array_distinct(F.transform(pairs, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.filter(pairs, lambda e: F.lower(e["key"]) == n), -1)["value"]))


def _agree(revisit: Column, response: Column) -> Column:
    """Whether the validators agree: entity tags if both have one (weakly compared), else the times of last change."""
    tag = lambda headers: F.regexp_replace(headers["etag"], "^W/", "")
    return F.coalesce(tag(revisit) == tag(response), revisit["last-modified"] == response["last-modified"], F.lit(True))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Find the response that each revisit confirms.

    ``records`` has record_id, kind (``response`` or ``revisit``), url, captured
    (timestamp) and headers (map); other columns are ignored.  Returns one row for
    each revisit: record_id, url_key, captured, outcome, response_id and headers.
    Outcomes: ``resolved``; ``changed``, if the validators differ; ``missing``, if there
    is no earlier response, the time or the URL is null.  Only a resolved revisit
    has a response_id; the others keep their own headers.  Of responses at the same
    instant the one with the greatest record_id counts.  Without any validator in
    common, a revisit is taken at its word.
    """
    known = records.select(
        "record_id",
        "kind",
        canonical_url(F.col("url")).alias("url_key"),
        "captured",
        F.unix_micros("captured").alias("micros"),
        F.to_date("captured").alias("day"),
        _plain(F.col("headers")).alias("headers"),
    )
    # Entries instead of a map, as a map has no order.
    response = F.when(
        (F.col("kind") == "response") & F.col("micros").isNotNull(), F.struct("micros", "record_id", F.map_entries("headers").alias("entries"))
    )
    earlier = Window.partitionBy("url_key", "day").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    days_before = Window.partitionBy("of_url").orderBy("of_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        known.where("url_key is not null and day is not null")
        .groupBy(F.col("url_key").alias("of_url"), F.col("day").alias("of_day"))
        .agg(F.max(response).alias("last"))
        .select("of_url", "of_day", F.max("last").over(days_before).alias("carried"))
        .where("carried is not null")
    )
    same_day = known.withColumn("same_day", F.when(F.col("url_key").isNotNull() & F.col("micros").isNotNull(), F.max(response).over(earlier)))
    found = (
        same_day.where("kind = 'revisit'")
        .join(carried, (F.col("url_key") == F.col("of_url")) & (F.col("day") == F.col("of_day")), "left")
        .withColumn("response", F.coalesce("same_day", "carried"))
        .withColumn("stored", F.map_from_entries("response.entries"))
    )
    outcome = F.when(F.col("response").isNull(), "missing").when(_agree(F.col("headers"), F.col("stored")), "resolved").otherwise("changed")
    one_hop = F.split(F.lower(F.coalesce(F.col("headers")["connection"], F.lit(""))), r"\s*,\s*")
    renewed = F.map_filter("headers", lambda name, _: ~name.isin(*FIXED_HEADERS) & ~F.array_contains(one_hop, name))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(renewed, name)), renewed)
    return found.withColumn("outcome", outcome).select(
        "record_id",
        "url_key",
        "captured",
        "outcome",
        F.when(F.col("outcome") == "resolved", F.col("response.record_id")).alias("response_id"),
        F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"),
    )
