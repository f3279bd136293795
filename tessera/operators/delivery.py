"""Delivery logs to usage events, token redemption and pacing audits.

Start and end signals are paired per request with one grouped aggregate
(which also collapses logged copies); every usage event of a request comes
from one ``explode`` over that pair, so the whole event log costs a single
shuffle on request_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.clock import elapsed_ms, utc_date, utc_hour_start

# Radio modes: plays under 30 s are logged as incomplete and owe no fee.
RADIO_MODES = ("release_radio", "people_radio", "person_radio", "artist_radio", "feature_radio", "decibel_radio")
# Non-radio stream modes logged as started and completed.
PLAIN_MODES = ("lib", "sample")
PAYABLE_MS = 30_000
MINUTE_US, DAY_US = 60_000_000, 86_400_000_000
# Pacing ratios applied to a stream's bit rate.
RADIO_RATIO, SAMPLE_RATIO, OTHER_RATIO = 1.0, 1.5, 1.25

EVENT_COLUMNS = ["request_id", "mode", "event_tag", "event_ts", "elapsed_ms", "token_id"]


def pair_signals(signals: DataFrame) -> DataFrame:
    """One row per request: mode, start_ts, start_token, end_ts, end_token, outcome."""
    is_start, is_end = F.col("kind") == "start", F.col("kind") == "end"
    return signals.groupBy("request_id").agg(
        F.coalesce(F.max(F.when(is_start, F.col("mode"))), F.max(F.when(is_end, F.col("mode")))).alias("mode"),
        F.max(F.when(is_start, F.col("ts"))).alias("start_ts"),
        F.max(F.when(is_start, F.col("token_id"))).alias("start_token"),
        F.max(F.when(is_end, F.col("ts"))).alias("end_ts"),
        F.max(F.when(is_end, F.col("token_id"))).alias("end_token"),
        F.max(F.when(is_end, F.col("outcome"))).alias("outcome"),
    )


def _event(tag: Column, ts: Column, elapsed: Column, token: Column, when: Column) -> Column:
    return F.when(
        when,
        F.struct(tag.alias("event_tag"), ts.alias("event_ts"), elapsed.cast("long").alias("elapsed_ms"), token.cast("long").alias("token_id")),
    )


def events_from_pairs(pairs: DataFrame, playback: bool = True, downloads: bool = True) -> DataFrame:
    """Usage events of paired signals: request_id, mode, event_tag, event_ts,
    elapsed_ms (playback ends only) and token_id (downloads only)."""
    mode = F.col("mode")
    started, ended = F.col("start_ts").isNotNull(), F.col("end_ts").isNotNull()
    radio, plain = mode.isin(*RADIO_MODES), mode.isin(*PLAIN_MODES)
    clean_end = started & ended & (F.coalesce(F.col("outcome"), F.lit("")) != "error")
    eof = ended & (F.col("outcome") == "eof")
    took = elapsed_ms(F.col("start_ts"), F.col("end_ts"))
    none = F.lit(None)
    candidates = []
    if playback:
        end_tag = F.when(radio & (took < PAYABLE_MS), F.concat(mode, F.lit("_incomplete"))).otherwise(F.concat(mode, F.lit("_complete")))
        candidates += [
            _event(F.lit("sample_link"), F.col("start_ts"), none, none, started & (mode == "sample_link")),
            _event(F.concat(mode, F.lit("_start")), F.col("start_ts"), none, none, started & (radio | plain)),
            _event(end_tag, F.col("end_ts"), took, none, clean_end & (radio | plain)),
        ]
    if downloads:
        candidates += [
            _event(F.lit("download_start"), F.col("start_ts"), none, F.col("start_token"), started & (mode == "download")),
            _event(F.lit("download_complete"), F.col("end_ts"), none, F.col("end_token"), eof & (mode == "download")),
            _event(F.lit("viral_download"), F.col("end_ts"), none, F.col("end_token"), eof & (mode == "viral_download")),
        ]
    exploded = pairs.select("request_id", "mode", F.explode(F.filter(F.array(*candidates), lambda e: e.isNotNull())).alias("e"))
    return exploded.select("request_id", "mode", "e.event_tag", "e.event_ts", "e.elapsed_ms", "e.token_id")


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", utc_date(F.col("event_ts")))


def redeem(tokens: DataFrame, events: DataFrame) -> DataFrame:
    """Tokens with the completed non-viral downloads charged to them."""
    used = (
        events.filter(F.col("event_tag") == "download_complete")
        .groupBy("token_id")
        .agg(F.count_distinct("request_id").alias("completions"))
    )
    joined = tokens.join(used, "token_id", "left")
    completions = F.coalesce(F.col("completions"), F.lit(0)).cast("long")
    return joined.select(
        "token_id", F.col("uses").alias("uses_before"), completions.alias("completions"),
        (F.col("uses") + completions).alias("uses_after"), "max_uses",
        ((F.col("uses") + completions) >= F.col("max_uses")).alias("exhausted"),
    )


def payable_plays(events: DataFrame, by: tuple[str, ...] = ("play_date", "mode")) -> DataFrame:
    """Radio end events grouped by ``by`` (columns of the events, or
    play_date, the UTC day): payable and free plays."""
    ends = events.filter(F.col("mode").isin(*RADIO_MODES) & F.col("elapsed_ms").isNotNull())
    ends = ends.withColumn("play_date", utc_date(F.col("event_ts")))
    return ends.groupBy(*by).agg(
        F.count_if(F.col("event_tag").endswith("_complete")).alias("payable"),
        F.count_if(F.col("event_tag").endswith("_incomplete")).alias("free"),
    )


def hourly_counts(events: DataFrame) -> DataFrame:
    """Started, finished and unpaid events per UTC hour and mode."""
    tag = F.col("event_tag")
    return events.groupBy(utc_hour_start(F.col("event_ts")).alias("window_start"), "mode").agg(
        F.count_if(tag.endswith("_start")).alias("starts"),
        F.count_if(tag.endswith("_complete") | tag.isin("sample_link", "viral_download")).alias("completes"),
        F.count_if(tag.endswith("_incomplete")).alias("incompletes"),
    )


def play_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Play count and approximate median, 90th and 99th percentile play time
    per mode (rank error at most plays / accuracy)."""
    ends = events.filter(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.9, 0.99], accuracy)
    return ends.groupBy("mode").agg(F.count(F.lit(1)).alias("plays"), q.alias("q")).select(
        "mode", "plays", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms")
    )


def top_media(events: DataFrame, media_of_request: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` media with the most payable radio plays per UTC day."""
    payable = events.filter(F.col("mode").isin(*RADIO_MODES) & F.col("event_tag").endswith("_complete"))
    counted = (
        payable.join(media_of_request.filter(F.col("media_id").isNotNull()), "request_id")
        .groupBy(utc_date(F.col("event_ts")).alias("play_date"), "media_id")
        .agg(F.count(F.lit(1)).alias("payable_plays"))
    )
    w = Window.partitionBy("play_date").orderBy(F.desc("payable_plays"), "media_id")
    return counted.withColumn("rank_pos", F.row_number().over(w)).filter(F.col("rank_pos") <= k).select(
        "play_date", "rank_pos", "media_id", "payable_plays"
    )


def reconcile(authorized: DataFrame, signals: DataFrame) -> DataFrame:
    """One row per request that was admitted or has a start or end signal, with
    the first state that applies: not_admitted, never_served, no_end, no_start, served."""
    kind = F.col("kind")
    signalled = signals.filter(kind.isin("start", "end")).groupBy("request_id").agg(
        F.max(kind == "start").alias("has_start"), F.max(kind == "end").alias("has_end")
    )
    admitted = authorized.filter(F.col("status") == "ok").select("request_id", F.lit(True).alias("admitted"))
    flags = [F.coalesce(c, F.lit(False)).alias(c) for c in ("admitted", "has_start", "has_end")]
    state = (
        F.when(~F.col("admitted"), "not_admitted").when(~F.col("has_start") & ~F.col("has_end"), "never_served")
        .when(~F.col("has_end"), "no_end").when(~F.col("has_start"), "no_start").otherwise("served")
    )
    return admitted.join(signalled, "request_id", "full").select("request_id", *flags).withColumn("state", state)


def daily_peaks(pairs: DataFrame) -> DataFrame:
    """Per UTC day: the most deliveries in progress at one instant, and the first such instant.

    Deliveries are cut at midnight, so every day counts from zero. Changes are summed
    per instant, then per minute; the running count inside a minute starts from the
    minutes before it, so a busy day is spread over many tasks.
    """
    done = pairs.filter(F.col("end_ts") > F.col("start_ts"))
    last = utc_date(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND"))
    cut = done.select("start_ts", "end_ts", F.explode(F.sequence(utc_date(F.col("start_ts")), last)).alias("day"))
    day_start = F.unix_date("day").cast("long") * DAY_US
    begin, end = F.greatest(F.unix_micros("start_ts"), day_start), F.unix_micros("end_ts")
    steps = F.array(
        F.struct(begin.alias("at"), F.lit(1).alias("change")),
        F.struct(F.least(end, day_start + DAY_US).alias("at"), F.lit(-1).alias("change")),
    )
    changes = cut.select("day", F.explode(steps).alias("s")).groupBy("day", F.col("s.at").alias("at")).agg(F.sum("s.change").alias("change"))
    changes = changes.withColumn("minute", F.floor(F.col("at") / MINUTE_US))
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("day", "minute").agg(F.sum("change").alias("change")).select(
        "day", "minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried")
    )
    inside = Window.partitionBy("day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("inside", F.sum("change").over(inside)).join(carried, ["day", "minute"])
    best = running.groupBy("day").agg(F.max(F.struct((F.col("inside") + F.col("carried")).alias("peak"), (-F.col("at")).alias("ago"))).alias("m"))
    return best.select("day", F.col("m.peak").alias("peak"), F.timestamp_micros(-F.col("m.ago")).alias("peak_at"))


def pacing_ratio(mode: Column, ratios: tuple[float, float, float] = (RADIO_RATIO, SAMPLE_RATIO, OTHER_RATIO)) -> Column:
    """Rate ratio of a stream mode: (radio, sample, other)."""
    radio, sample, other = ratios
    return F.when(mode.endswith("radio"), F.lit(radio)).when(mode == "sample", F.lit(sample)).otherwise(F.lit(other))


def audit_rate(chunks: DataFrame, ratios: tuple[float, float, float] = (RADIO_RATIO, SAMPLE_RATIO, OTHER_RATIO)) -> DataFrame:
    """Per logged chunk: bytes sent so far, bits ahead of the paced rate and
    the pause that called for. ``ratios`` are the (radio, sample, other) rate
    ratios."""
    w = Window.partitionBy("request_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    sent = F.sum("bytes").over(w)
    with_sent = chunks.select("request_id", "seq", "elapsed_ms", "bit_rate", "mode", "bytes", sent.alias("sent_bytes"))
    rate = F.col("bit_rate") * pacing_ratio(F.col("mode"), ratios)
    ahead = F.col("sent_bytes").cast("double") * 8 - F.col("elapsed_ms").cast("double") * F.col("bit_rate") * pacing_ratio(F.col("mode"), ratios)
    audited = with_sent.select("*", ahead.alias("ahead_bits"))
    return audited.select(
        "request_id", "seq", F.col("sent_bytes").cast("long").alias("sent_bytes"), "ahead_bits",
        F.when(F.col("ahead_bits") > 0, (F.col("ahead_bits") / rate).cast("long")).alias("delay_ms"),
        "elapsed_ms", "bytes",
    )


def delay_summary(audited: DataFrame) -> DataFrame:
    """Per stream: chunks, bytes, chunks ahead, longest and total pause and
    the elapsed time of its last chunk."""
    return audited.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("chunks"),
        F.sum("bytes").cast("long").alias("sent_bytes"),
        F.count("delay_ms").alias("chunks_ahead"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.coalesce(F.sum("delay_ms"), F.lit(0)).cast("long").alias("total_delay_ms"),
        F.max_by("elapsed_ms", "seq").alias("last_elapsed_ms"),
    )
