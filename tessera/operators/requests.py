"""Media request admission: routing, grant checks, response descriptions,
client identity and the refusal log.

Each request is routed from its query string, its grant looked up by key (the
cookie named by ``s`` on the stream route, ``d`` or ``sa`` otherwise), and
checked in a fixed order; the first failed check is its status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.clock import ticks, utc_date
from tessera.functions.network import client_address, ipv4_number
from tessera.functions.urls import has_param, param, query_pieces, replace_param

# Modes a stream grant may carry; anything else is refused as unknown.
STREAM_MODES = (
    "sample", "sample_link", "lib", "waveform", "release_radio", "people_radio",
    "person_radio", "artist_radio", "feature_radio", "decibel_radio",
)
# Modes whose opening preview is served (waveform and downloads are not).
PREVIEW_MODES = (
    "sample", "sample_link", "lib", "release_radio", "people_radio",
    "person_radio", "artist_radio", "feature_radio", "decibel_radio",
)
# Seconds of audio in the opening burst and the sample route's length.
OPENING_SECONDS = 30
VISITOR_COOKIE = "vradio"
# Refusals that the handler writes to its error log.
LOGGED_REFUSALS = ("no_cookie", "null_value", "bad_grant", "unknown_mode")


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (rows sharing it are copies)."""
    return requests.dropDuplicates(["request_id"])


def _nonempty(c):
    return c.isNotNull() & (c != "")


def route(requests: DataFrame) -> DataFrame:
    """Add route, cookie_name, grant_key, trid and email to each request."""
    pieces = query_pieces(F.col("url"))
    s, d, sa = param(pieces, "s"), param(pieces, "d"), param(pieces, "sa")
    trid, email = param(pieces, "trid"), param(pieces, "email")
    chosen = (
        F.when(has_param(pieces, "s"), "stream")
        .when(has_param(pieces, "d"), "download")
        .when(_nonempty(trid) & _nonempty(email), "viral")
        .when(_nonempty(sa), "sample")
        .otherwise("none")
    )
    staged = requests.withColumn("_p", pieces).withColumn("route", chosen)
    r = F.col("route")
    return staged.select(
        *requests.columns, "route",
        F.when(r == "stream", param(F.col("_p"), "s")).alias("cookie_name"),
        F.when(r == "download", F.replace(param(F.col("_p"), "d"), F.lit(" "), F.lit("+")))
        .when(r == "sample", F.replace(param(F.col("_p"), "sa"), F.lit(" "), F.lit("+")))
        .alias("grant_key"),
        F.when(r == "viral", param(F.col("_p"), "trid")).alias("trid"),
        F.when(r == "viral", param(F.col("_p"), "email")).alias("email"),
    )


def spread_key(key: Column, spread: Column) -> Column:
    """Join key that never matches when ``key`` is NULL and then spreads by
    ``spread``: rows without a key do not all hash to one shuffle partition."""
    return F.struct(key.isNull().alias("missing"), F.when(key.isNull(), spread.cast("string")).otherwise(key.cast("string")).alias("value"))


def authorize(routed: DataFrame, grants: DataFrame, tokens: DataFrame) -> DataFrame:
    """Give each routed request a status and its grant's fields.

    Columns: the request's, route, status, grant_key (the key looked up),
    mode, media_id, token_id, bit_rate, media_tag, save_to_file.
    """
    r = F.col("route")
    has_cookie = F.coalesce(F.map_contains_key("cookies", F.col("cookie_name")), F.lit(False))
    cookie_value = F.try_element_at("cookies", F.col("cookie_name"))
    keyed = routed.select(
        "*",
        F.when(r == "stream", cookie_value).otherwise(F.col("grant_key")).alias("lookup_key"),
        F.when(r == "stream", has_cookie).alias("has_cookie"),
    ).drop("grant_key")
    g = grants.select(
        spread_key(F.col("grant_key"), F.lit(None)).alias("_gk"),
        F.col("mode").alias("g_mode"), F.col("media_id").alias("g_media_id"),
        F.col("token_id").alias("g_token_id"), "expire_ticks", "bit_rate", "media_tag", "save_to_file",
        F.lit(True).alias("matched"),
    )
    t = tokens.select(spread_key(F.col("token_id"), F.lit(None)).alias("_tk"), "uses", "max_uses")
    with_grant = keyed.withColumn("_gk", spread_key(F.col("lookup_key"), F.col("request_id"))).join(g, "_gk", "left")
    joined = with_grant.withColumn("_tk", spread_key(F.col("g_token_id"), F.col("request_id"))).join(t, "_tk", "left")
    fresh = ticks(F.col("ts")) < F.col("expire_ticks")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    status = (
        F.when(r == "none", "no_route")
        .when(r == "viral", "ok")
        .when((r == "stream") & ~F.col("has_cookie"), "no_cookie")
        .when((r == "stream") & F.col("lookup_key").isNull(), "null_value")
        .when(~matched, "bad_grant")
        .when(r == "sample", "ok")
        .when(~fresh, "expired")
        .when((r == "stream") & ~F.col("g_mode").isin(*STREAM_MODES), "unknown_mode")
        .when(r == "stream", "ok")
        .when(F.coalesce(F.col("uses") < F.col("max_uses"), F.lit(False)), "ok")
        .otherwise("bad_token")
    )
    viral = r == "viral"
    return joined.select(
        *[c for c in routed.columns if c not in ("grant_key",)],
        status.alias("status"),
        F.when(~viral, F.col("lookup_key")).alias("grant_key"),
        F.when(viral, F.lit("viral_download")).otherwise(F.col("g_mode")).alias("mode"),
        F.when(viral, F.col("trid").try_cast("long")).otherwise(F.col("g_media_id")).alias("media_id"),
        F.when(~viral, F.col("g_token_id")).alias("token_id"),
        F.when(~viral, F.col("bit_rate")).alias("bit_rate"),
        F.when(~viral, F.col("media_tag")).alias("media_tag"),
        F.when(~viral, F.col("save_to_file")).alias("save_to_file"),
    )


def describe(admitted: DataFrame, files: DataFrame) -> DataFrame:
    """Content type, attachment name and content length of admitted requests.

    ``files`` holds (media_id, length, is_wav). Viral downloads have no grant that
    names their format, so it comes from the file itself.
    """
    r = F.col("route")
    joined = admitted.join(files.select("media_id", F.col("length").alias("file_length"), "is_wav"), "media_id", "left")
    content_type = (
        F.when((r == "stream") & (F.col("mode") == "waveform"), "application/xml")
        .when((r == "download") & (F.col("media_tag") == "wav"), "audio/x-wav")
        .when((r == "viral") & F.col("is_wav"), "audio/x-wav")
        .otherwise("audio/mpeg")
    )
    length = F.when(r == "sample", F.expr(f"CAST({OPENING_SECONDS} * bit_rate * 1000 div 8 AS BIGINT)")).otherwise(F.col("file_length"))
    return joined.select(
        "*", content_type.alias("content_type"),
        F.when(r == "download", F.col("save_to_file")).alias("attachment_name"),
        length.cast("long").alias("content_length"),
    ).drop("is_wav")


def resolve_clients(requests: DataFrame, *keep: str) -> DataFrame:
    """Visitor id (the visitor cookie, else a stable id derived from the
    request id), client address and its IPv4 number, beside the columns to ``keep``."""
    has_visitor = F.coalesce(F.map_contains_key("cookies", F.lit(VISITOR_COOKIE)), F.lit(False))
    digest = F.sha2(F.concat(F.lit("visitor:"), F.col("request_id").cast("string")), 256)
    new_id = F.concat_ws(
        "-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12),
    )
    address = client_address(F.col("forwarded_for"), F.col("remote_addr"))
    return requests.select(
        "request_id",
        F.when(has_visitor, F.try_element_at("cookies", F.lit(VISITOR_COOKIE))).otherwise(new_id).alias("visitor_id"),
        (~has_visitor).alias("is_new"),
        address.alias("client_address"),
        ipv4_number(address).alias("ip_number"),
        *keep,
    )


def refusal_log(authorized: DataFrame) -> DataFrame:
    """The refusals the handler logs: request_id, session_id, ts, reason."""
    return authorized.filter(F.col("status").isin(*LOGGED_REFUSALS)).select(
        "request_id", "session_id", "ts", F.col("status").alias("reason")
    )


def admissions(authorized: DataFrame, files: DataFrame) -> DataFrame:
    """Admitted requests with their response description and request date."""
    described = describe(authorized.filter(F.col("status") == "ok"), files)
    return described.select(
        "request_id", utc_date(F.col("ts")).alias("request_date"), "route", "mode", "media_id", "token_id",
        "content_type", "attachment_name", "content_length",
    )


def refusals_by_day(authorized: DataFrame) -> DataFrame:
    """Refused requests and sessions per UTC date and status."""
    return (
        authorized.filter(F.col("status") != "ok")
        .groupBy(utc_date(F.col("ts")).alias("request_date"), "status")
        .agg(F.count_distinct("request_id").alias("requests"), F.count_distinct("session_id").alias("sessions"))
    )


def daily_visitors(requests: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Requests carrying a visitor cookie and an estimate of distinct visitors per day."""
    visitor = F.try_element_at("cookies", F.lit(VISITOR_COOKIE))
    with_visitor = requests.select("ts", visitor.alias("visitor")).filter(
        F.col("visitor").isNotNull() & (F.col("visitor") != "")
    )
    return with_visitor.groupBy(utc_date(F.col("ts")).alias("request_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("visitor", relative_error).alias("visitors_est"),
    )


def visitor() -> Column:
    """Who made a request: the visitor cookie, else the session."""
    cookie = F.try_element_at("cookies", F.lit(VISITOR_COOKIE))
    return F.when(cookie.isNotNull() & (cookie != ""), cookie).otherwise(F.concat(F.lit("session:"), F.col("session_id")))


def without_identity(requests: DataFrame, when: Column) -> DataFrame:
    """The requests with nothing left that tells who made them, where ``when`` holds:
    no session, address or visitor cookie, and 'x' for an email in the url. Ids, times
    and routes stay, so usage and fees do not change."""
    cleared = {
        "session_id": F.lit(""),
        "url": replace_param(F.col("url"), "email", "x"),
        "cookies": F.map_filter("cookies", lambda name, _: name != VISITOR_COOKIE),
        "forwarded_for": F.lit(None).cast("string"),
        "remote_addr": F.lit(None).cast("string"),
    }
    return requests.select([
        F.when(when, cleared[c]).otherwise(F.col(c)).alias(c) if c in cleared else F.col(c) for c in requests.columns
    ])


def _joined(df: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Number the runs of (first_us, last_us) spans within ``keys`` that no gap over ``gap_minutes`` splits."""
    w = Window.partitionBy(*keys).orderBy("first_us")
    prev_end = F.max("last_us").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_end.isNull() | (F.col("first_us") - prev_end > gap_minutes * 60_000_000), 1).otherwise(0)
    return df.withColumn("_new", starts).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))


def visits(routed: DataFrame, gap_minutes: int = 30, fragment_hours: int = 1) -> DataFrame:
    """Spans of requests within each (visitor, hour): visitor, first_us, last_us, requests, routes.

    Cutting by the hour spreads a visitor with a very large share of requests over many tasks.
    """
    us = F.unix_micros("ts")
    rows = routed.select(
        visitor().alias("visitor"),
        us.alias("first_us"), us.alias("last_us"), "route", F.floor(us / (fragment_hours * 3_600_000_000)).alias("fragment"),
    )
    return _joined(rows, ["visitor", "fragment"], gap_minutes).groupBy("visitor", "fragment", "_sid").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
        F.count(F.lit(1)).alias("requests"), F.collect_set("route").alias("routes"),
    ).drop("fragment", "_sid")


def merge_visits(spans: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions, in the columns of ``visits``, that spans of the same visitor form together."""
    return _joined(spans, ["visitor"], gap_minutes).groupBy("visitor", "_sid").agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
        F.sum("requests").cast("long").alias("requests"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("routes")))).alias("routes"),
    ).drop("_sid")


def sessions(routed: DataFrame, gap_minutes: int = 30, fragment_hours: int = 1) -> DataFrame:
    """Group each visitor's requests into sessions split by gaps over ``gap_minutes``."""
    return with_session_times(merge_visits(visits(routed, gap_minutes, fragment_hours), gap_minutes))


def with_session_times(merged: DataFrame) -> DataFrame:
    return merged.select(
        "visitor", F.timestamp_micros("first_us").alias("session_start"), F.timestamp_micros("last_us").alias("session_end"),
        "requests", "routes",
    )


def viral_downloads(routed: DataFrame, events: DataFrame) -> DataFrame:
    """Who received which media by a viral download that was sent to its end."""
    clients = resolve_clients(routed.filter(F.col("route") == "viral"), "trid", "email")
    done = events.filter(F.col("event_tag") == "viral_download").select("request_id", F.col("event_ts").alias("completed_at"))
    return clients.join(done, "request_id").select(
        "request_id", F.col("trid").try_cast("long").alias("media_id"), "email", "visitor_id", "is_new", "ip_number", "completed_at"
    )


def grant_usage(authorized: DataFrame, grants: DataFrame) -> DataFrame:
    """How widely each matched grant is used: requests, admissions, expired
    uses, returning visitors, addresses and first and last use."""
    used = resolve_clients(authorized, "grant_key", "status", "ts")
    keyed = used.join(grants.select("grant_key", F.col("mode").alias("grant_mode")), "grant_key")
    return keyed.groupBy("grant_key", "grant_mode").agg(
        F.count_distinct("request_id").alias("requests"),
        F.count_if(F.col("status") == "ok").alias("admitted"),
        F.count_if(F.col("status") == "expired").alias("expired"),
        F.count_distinct(F.when(~F.col("is_new"), F.col("visitor_id"))).alias("visitors"),
        F.count_distinct(F.when(F.col("ip_number") != 0, F.col("ip_number"))).alias("addresses"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    ).select("grant_key", F.col("grant_mode").alias("mode"), "requests", "admitted", "expired", "visitors", "addresses", "first_ts", "last_ts")
