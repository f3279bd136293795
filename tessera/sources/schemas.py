"""Declared schemas of the input tables. Reading with a declared schema keeps
types stable across files and skips schema inference."""

from pyspark.sql import types as T

L, S, I, B, D, TS = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType(), T.DateType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS = {
    "tariff_codes": _struct(("code_id", L), ("parent_id", L), ("description", S), ("is_taxable", B), ("system_id", I)),
    "code_docs": _struct(("code_id", L), ("description", S)),
    "code_feedback": _struct(("id", L), ("code_id", L), ("description", S)),
    "code_searches": _struct(("query_id", L), ("query_text", S), ("system_id", I), ("top_n", I), ("searched_at", TS)),
    "search_choices": _struct(("feedback_id", L), ("query_id", L), ("chosen_at", TS)),
    "goods_texts": _struct(("text_id", L), ("code_id", L), ("description", S)),
    "subscriptions": _struct(("id", L), ("customer_id", L), ("monthly_price_in_cents", L)),
    "seats": _struct(("id", L), ("name", S), ("customer_id", L), ("activated_on", D), ("deactivated_on", D)),
    "media_files": _struct(("media_id", L), ("length", L), ("content", T.BinaryType())),
    "download_tokens": _struct(("token_id", L), ("uses", L), ("max_uses", L)),
    "media_grants": _struct(
        ("grant_key", S), ("media_id", L), ("token_id", L), ("mode", S), ("expire_ticks", L),
        ("bit_rate", I), ("data", S), ("media_tag", S), ("save_to_file", S),
    ),
    "media_requests": _struct(
        ("request_id", L), ("session_id", S), ("ts", TS), ("url", S),
        ("cookies", T.MapType(S, S, True)), ("forwarded_for", S), ("remote_addr", S),
    ),
    "play_signals": _struct(("request_id", L), ("mode", S), ("kind", S), ("ts", TS), ("outcome", S), ("token_id", L)),
    "chunk_log": _struct(("request_id", L), ("seq", I), ("mode", S), ("bit_rate", I), ("bytes", L), ("elapsed_ms", L)),
}
