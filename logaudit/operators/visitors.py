"""Audits that follow visitors: activity, visits, outages and audience, never with a raw address.

Rows of one very busy visitor or URI are first put together by the hour, so that no
task has to sort them all; what is left of each hour is then joined over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logaudit.functions.privacy import sha256_hex
from logaudit.functions.status import is_error
from logaudit.session import stored

VISIT_GAP_MINUTES = 30
MIN_VISITORS = 3
"""Visitors that an outage must have hit."""
MIN_GROUP = 5
"""Visitors that a published group must have."""
AUDIENCE = ["membership", "country", "gender", "age"]
"""Columns of the audience report, the first to be left out last."""


def both_logs(requests: DataFrame, accesses: DataFrame) -> DataFrame:
    """Rows of both logs under common names, with the pseudonym in place of the address."""
    no = F.lit(False)
    ours = requests.select(
        sha256_hex("client_ip").alias("visitor_hash"), F.col("timestamp").alias("at"), "uri", F.lit(True).alias("is_request"), is_error().alias("is_error"), no.alias("is_purchase")
    )
    bought = F.coalesce((F.col("sales") > 0) & ~F.isnan("sales"), no)
    shop = accesses.select(
        sha256_hex("ip").alias("visitor_hash"), F.col("accessed_date").alias("at"), F.lit(None).cast("string").alias("uri"), no.alias("is_request"), no.alias("is_error"), bought.alias("is_purchase")
    )
    return ours.unionByName(shop)


def visitor_activity(requests: DataFrame, accesses: DataFrame) -> DataFrame:
    """What each visitor did in both logs; all rows without an address are one visitor."""
    return both_logs(requests, accesses).groupBy("visitor_hash").agg(
        F.count_if("is_request").alias("requests"),
        F.count_distinct("uri").alias("distinct_uris"),
        F.count_if("is_error").alias("error_count"),
        F.count_if(~F.col("is_request")).alias("shop_accesses"),
        F.min("at").alias("first_seen"),
        F.max("at").alias("last_seen"),
    )


def _hour(at: str) -> Column:
    return F.floor(F.unix_micros(at) / 3_600_000_000)


def _numbered(rows: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Add ``visit``, a number that rises where more than the gap lies between a row and the one before."""
    in_order = Window.partitionBy(*keys).orderBy(start, end)
    pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(in_order))
    begins = F.coalesce(pause > VISIT_GAP_MINUTES * 60_000_000, F.lit(True))
    return rows.withColumn("_begins", begins.cast("int")).withColumn("visit", F.sum("_begins").over(in_order)).drop("_begins")


def visits(requests: DataFrame, accesses: DataFrame) -> DataFrame:
    """Series of a visitor's rows in both logs with pauses of at most ``VISIT_GAP_MINUTES``.

    ``entry_uri`` is the URI of the first request that has one. Rows without an
    address or a time belong to no visit.
    """
    rows = both_logs(requests, accesses).filter("visitor_hash IS NOT NULL AND at IS NOT NULL").withColumn("hour", _hour("at"))
    counts = ["requests", "error_count", "shop_accesses", "purchases"]
    parts = (
        _numbered(rows, ["visitor_hash", "hour"], "at", "at")
        .groupBy("visitor_hash", "hour", "visit")
        .agg(
            F.min("at").alias("visit_start"),
            F.max("at").alias("visit_end"),
            F.count_if("is_request").alias("requests"),
            F.count_if("is_error").alias("error_count"),
            F.count_if(~F.col("is_request")).alias("shop_accesses"),
            F.count_if("is_purchase").alias("purchases"),
            F.min(F.when(F.col("uri").isNotNull(), F.struct("at", "uri"))).alias("entry"),
        )
        .drop("hour", "visit")
    )
    whole = _numbered(parts, ["visitor_hash"], "visit_start", "visit_end").groupBy("visitor_hash", "visit")
    merged = whole.agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"), *(F.sum(name).alias(name) for name in counts), F.min("entry").alias("entry"))
    return merged.select("visitor_hash", "visit_start", "visit_end", *counts, F.col("entry.uri").alias("entry_uri"))


def outages(requests: DataFrame) -> DataFrame:
    """Series of errors of one URI, with no other answer between them, that hit several visitors.

    All errors since the same last good answer are one series. At equal times good
    answers count as the earlier ones. Rows without a URI or a time are left out.
    """
    rows = requests.filter("uri IS NOT NULL AND timestamp IS NOT NULL").select(
        "uri", F.col("timestamp").alias("at"), _hour("timestamp").alias("hour"), is_error().alias("is_error"), sha256_hex("client_ip").alias("visitor_hash")
    )
    good = F.when(~F.col("is_error"), F.col("at"))
    so_far = Window.partitionBy("uri", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("uri").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("uri", "hour").agg(F.max(good).alias("good"), F.count_if("is_error").alias("errors"))
    before = hours.withColumn("before", F.max("good").over(earlier)).filter("errors > 0").select("uri", "hour", "before")
    errors = rows.withColumn("last_good", F.max(good).over(so_far)).filter("is_error").join(before, ["uri", "hour"])
    return (
        errors.groupBy("uri", F.coalesce("last_good", "before").alias("since"))
        .agg(
            F.min("at").alias("outage_start"),
            F.max("at").alias("outage_end"),
            F.count(F.lit(1)).alias("error_count"),
            F.count_distinct("visitor_hash").alias("visitors_hit"),
        )
        .filter(F.col("visitors_hit") >= MIN_VISITORS)
        .drop("since")
    )


def audience_report(accesses: DataFrame) -> DataFrame:
    """Accesses and visitors of groups that are too large to reveal single visitors.

    Rows are grouped by all columns of ``AUDIENCE`` first; groups under ``MIN_GROUP``
    visitors are grouped again by one column less, and so on. What stays too small in
    the end is left out. ``detail`` is the number of columns that a group was told by.
    """
    visitors = accesses.groupBy(*AUDIENCE, sha256_hex("ip").alias("visitor_hash")).agg(F.count(F.lit(1)).alias("accesses"))
    left, published = stored(visitors, "audience"), []
    for detail in range(len(AUDIENCE), -1, -1):
        columns = AUDIENCE[:detail]
        groups = left.groupBy(*columns).agg(F.sum("accesses").alias("total_accesses"), F.count_distinct("visitor_hash").alias("unique_visitors"))
        large = stored(groups.filter(F.col("unique_visitors") >= MIN_GROUP), f"audience-{detail}")
        values = [(F.col(name) if name in columns else F.lit(None).cast(accesses.schema[name].dataType)).alias(name) for name in AUDIENCE]
        published.append(large.select(F.lit(detail).alias("detail"), *values, "total_accesses", "unique_visitors"))
        if detail:
            same = [left[name].eqNullSafe(large[name]) for name in columns]
            left = stored(left.join(large, same, "left_anti"), f"audience-below-{detail}")
    report = published[0]
    for groups in published[1:]:
        report = report.unionByName(groups)
    return report
