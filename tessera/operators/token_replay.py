"""Downloads judged by what their token had left at that moment.

A token's uses only rise. So all its requests are admitted until the first one that finds the
uses spent, and none after it. That makes the replay two running counts: one over the completions
of all requests finds that first refusal, one over the completions of the requests before it
gives the uses that each request saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Running counts are taken within spans of this length, so a token that most requests share is many tasks' work.
SPAN_HOURS = 6


def _completed_before(requests: DataFrame, completed: DataFrame, span_hours: int) -> DataFrame:
    """``requests`` (token_id, us, request_id, ...) with ``done``: how many rows of ``completed``, which
    has done_us too, were requested earlier and are completed by the request's time."""
    asked = requests.withColumns({"at": F.col("us"), "tie": F.col("request_id"), "step": F.lit(1), "n": F.lit(0)})
    # A completion counts from its time on, at the earliest right after its own request.
    late = F.col("done_us") > F.col("us")
    ends = completed.select(
        "token_id", F.greatest("done_us", "us").alias("at"),
        F.when(late, F.lit(-(2**63))).otherwise(F.col("request_id")).alias("tie"), F.when(late, 0).otherwise(2).alias("step"), F.lit(1).alias("n"),
    )
    events = asked.unionByName(ends, allowMissingColumns=True).withColumn("span", F.floor(F.col("at") / (span_hours * 3_600_000_000)))
    spans = events.groupBy("token_id", "span").agg(F.sum("n").alias("in_span"))
    before = F.sum("in_span").over(Window.partitionBy("token_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))
    earlier = spans.select("token_id", "span", F.coalesce(before, F.lit(0)).alias("earlier"))
    so_far = F.sum("n").over(Window.partitionBy("token_id", "span").orderBy("at", "tie", "step").rowsBetween(Window.unboundedPreceding, 0))
    counted = events.withColumn("so_far", so_far).filter(F.col("step") == 1).join(earlier, ["token_id", "span"])
    return counted.select(*requests.columns, (F.col("earlier") + F.col("so_far")).alias("done"))


def replay(requests: DataFrame, completions: DataFrame, tokens: DataFrame, span_hours: int = SPAN_HOURS) -> DataFrame:
    """(request_id, token_id, uses_then, max_uses, admitted) of each download request.

    ``requests`` has request_id, ts and token_id, ``completions`` request_id and event_ts, and
    ``tokens`` token_id, uses and max_uses; none repeats its first column. Requests are judged by ts,
    then request_id. A completed download uses its token from its event_ts on if it was admitted
    here. A NULL or unknown token admits nothing.
    """
    judged = requests.select("request_id", "token_id", F.unix_micros("ts").alias("us"))
    known = judged.join(tokens.select("token_id", "uses", "max_uses"), "token_id")
    done = completions.select("request_id", F.unix_micros("event_ts").alias("done_us"))
    completed = known.join(done, "request_id").select("token_id", "request_id", "us", "done_us")
    place = F.struct("us", "request_id")
    refused = _completed_before(known, completed, span_hours).filter(F.col("uses") + F.col("done") >= F.col("max_uses"))
    first = refused.groupBy("token_id").agg(F.min(place).alias("first"))
    admitted = completed.join(first, "token_id", "left").filter(F.col("first").isNull() | (place < F.col("first"))).drop("first")
    then = (F.col("uses") + F.col("done")).alias("uses_then")
    seen = _completed_before(known, admitted, span_hours).select("request_id", "token_id", then, "max_uses")
    unknown = judged.join(tokens.select("token_id"), "token_id", "left_anti")
    none = F.lit(None).cast("long")
    rest = unknown.select("request_id", "token_id", none.alias("uses_then"), none.alias("max_uses"), F.lit(False).alias("admitted"))
    return seen.withColumn("admitted", F.col("uses_then") < F.col("max_uses")).unionByName(rest)
