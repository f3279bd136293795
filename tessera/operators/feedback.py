"""Customer feedback: fold queued descriptions into code documents.

The queue holds (id, code_id, description) rows with ids rising in arrival
order. A fold fixes a cutoff once, appends each code's queued texts (one
space before each, in id order) to its existing document, copies the batch
to the archive under new consecutive ids and removes it from the queue.
Documents are never created by a fold.

Concatenation runs in two stages so that a code holding a large share of
the queue is not gathered by one task: texts are first joined per (code, id
range) in parallel, then the few partial texts per code are joined in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.integrity import check_rows, find_orphans
from tessera.operators.ordering import kth_smallest, number_rows

# Width of the id ranges joined in parallel before the per-code join.
ID_RANGE = 100_000
MAX_TEXT = 8000


def median_cutoff(queue: DataFrame) -> int | None:
    """The ceil(n/2)-th smallest id: a cutoff that splits the queue in two."""
    n = queue.count()
    return None if n == 0 else kth_smallest(queue, "id", math.ceil(n / 2))


def last_id(queue: DataFrame) -> int | None:
    """The largest id present: the cutoff of a fold over everything queued."""
    return queue.agg(F.max("id")).first()[0]


def pending_batch(queue: DataFrame, cutoff: int) -> DataFrame:
    """Queued rows up to and including the cutoff."""
    return queue.filter(F.col("id") <= F.lit(cutoff))


def purge(queue: DataFrame, cutoff: int) -> DataFrame:
    """What stays queued after the batch up to the cutoff is consumed."""
    return queue.filter(F.col("id") > F.lit(cutoff))


def _ordered_join(pairs: Column) -> Column:
    """Join the texts of an array of (order, text) structs in order; NULL texts
    are skipped."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda s: s["text"]), "")


def concat_feedback(queue: DataFrame, cutoff: int, id_range: int = ID_RANGE) -> DataFrame:
    """One row per queued code: feedback_text (' ' + text per non-NULL text,
    in id order; '' when all are NULL) and pieces (all its rows)."""
    batch = pending_batch(queue, cutoff).select(
        "code_id", "id", F.concat(F.lit(" "), F.col("description")).alias("text")
    )
    partial = batch.groupBy("code_id", F.floor(F.col("id") / id_range).alias("part")).agg(
        F.min("id").alias("first_id"),
        _ordered_join(F.collect_list(F.struct(F.col("id").alias("k"), "text"))).alias("text"),
        F.count(F.lit(1)).alias("pieces"),
    )
    return partial.groupBy("code_id").agg(
        _ordered_join(F.collect_list(F.struct(F.col("first_id").alias("k"), "text"))).alias("feedback_text"),
        F.sum("pieces").cast("long").alias("pieces"),
    )


def escape_markup(text: Column) -> Column:
    """Escape '&', '<' and '>' as XML character entities."""
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def concat_all_scope(queue: DataFrame, cutoff: int, id_range: int = ID_RANGE) -> DataFrame:
    """Every queued code receives the whole batch's escaped text.

    This is the uncorrelated form of the fold text; its output size is the
    number of codes times the batch text by nature.
    """
    batch = pending_batch(queue, cutoff).select(
        "id", F.concat(F.lit(" "), escape_markup(F.col("description"))).alias("text")
    )
    partial = batch.groupBy(F.floor(F.col("id") / id_range).alias("part")).agg(
        F.min("id").alias("first_id"),
        _ordered_join(F.collect_list(F.struct(F.col("id").alias("k"), "text"))).alias("text"),
    )
    whole = partial.agg(
        F.coalesce(_ordered_join(F.collect_list(F.struct(F.col("first_id").alias("k"), "text"))), F.lit(""))
    )
    # A scalar subquery: evaluated once, then used as a value on every row.
    return queue.select("code_id").distinct().select("code_id", whole.scalar().alias("feedback_text"))


def append_feedback(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Append each code's feedback text to its document; a NULL document
    reads as ''. Documents without feedback are unchanged; none are added."""
    joined = docs.select("code_id", "description").join(
        pieces.select("code_id", "feedback_text", F.lit(True).alias("_fed")), "code_id", "left"
    )
    return joined.select(
        "code_id",
        F.when(F.col("_fed"), F.concat(F.coalesce(F.col("description"), F.lit("")), F.col("feedback_text")))
        .otherwise(F.col("description")).alias("description"),
    )


def archive_rows(batch: DataFrame, last_archive_id: int) -> DataFrame:
    """The batch as archive rows numbered after ``last_archive_id`` in queue
    id order: history_id, source_id, code_id, description."""
    rows = batch.select(F.col("id").alias("source_id"), "code_id", "description")
    numbered = number_rows(rows, "source_id", last_archive_id, "history_id")
    return numbered.select("history_id", "source_id", "code_id", "description")


def fold(docs: DataFrame, queue: DataFrame, cutoff: int, last_archive_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One fold under one cutoff: (new documents, new archive rows, remaining queue)."""
    new_docs = append_feedback(docs, concat_feedback(queue, cutoff))
    archived = archive_rows(pending_batch(queue, cutoff), last_archive_id)
    return new_docs, archived, purge(queue, cutoff)


def is_blank(text: Column) -> Column:
    """Empty or only Unicode white space."""
    return text.rlike(r"^(?U)\s*$")


def volume_by_code(queue: DataFrame, codes: DataFrame) -> DataFrame:
    """Per queued code: row, NULL, blank and distinct text counts, characters,
    id range, whether the code exists and its taxable flag."""
    text = F.col("description")
    per_code = queue.groupBy("code_id").agg(
        F.count(F.lit(1)).alias("feedback_rows"),
        F.count_if(text.isNull()).alias("null_texts"),
        F.count_if(text.isNotNull() & is_blank(text)).alias("blank_texts"),
        F.count_distinct(text).alias("distinct_texts"),
        F.coalesce(F.sum(F.char_length(text)), F.lit(0)).cast("long").alias("total_chars"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )
    known = codes.select("code_id", F.lit(True).alias("known"), "is_taxable")
    return per_code.join(known, "code_id", "left").select(
        "code_id", "feedback_rows", "null_texts", "blank_texts", "distinct_texts", "total_chars", "first_id", "last_id",
        F.coalesce("known", F.lit(False)).alias("known"), "is_taxable",
    )


def repeated_feedback(normalized: DataFrame) -> DataFrame:
    """(code, normalized text) pairs submitted two or more times, from queue
    rows carrying ``norm_text``."""
    rows = normalized.select("code_id", "id", "norm_text").filter(
        F.col("norm_text").isNotNull() & (F.col("norm_text") != "")
    )
    return (
        rows.groupBy("code_id", "norm_text")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .filter(F.col("copies") >= 2)
    )


def feedback_without_docs(queue: DataFrame, docs: DataFrame) -> DataFrame:
    """Codes whose feedback would be archived without reaching a document."""
    orphaned = queue.join(docs.select("code_id"), "code_id", "left_anti")
    return orphaned.groupBy("code_id").agg(
        F.count(F.lit(1)).alias("feedback_rows"), F.count("description").alias("non_null_texts")
    )


def queue_orphans(queue: DataFrame, codes: DataFrame) -> DataFrame:
    """Queue rows whose code is not in the code tree (NULL codes included)."""
    return find_orphans(queue, codes, "code_id").select("id", "code_id", "description")


def validate_queue(queue: DataFrame, codes: DataFrame) -> DataFrame:
    """Every queue row with ``reason``: NULL when valid, else the first of
    null_code, unknown_code, too_long, duplicate_id."""
    from pyspark.sql import Window

    known = codes.select(F.col("code_id").alias("_known")).distinct()
    flagged = queue.join(known, queue.code_id == known._known, "left").withColumn(
        "_copies", F.count(F.lit(1)).over(Window.partitionBy("id"))
    )
    reason = (
        F.when(F.col("code_id").isNull(), "null_code")
        .when(F.col("_known").isNull(), "unknown_code")
        .when(F.char_length("description") > MAX_TEXT, "too_long")
        .when(F.col("_copies") > 1, "duplicate_id")
    )
    return flagged.select("id", "code_id", "description", reason.alias("reason"))


def check_new_texts(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """Newly arrived texts (text_id, code_id, description) with ``reason``: NULL
    when the text may be queued, else unknown_code or too_long."""
    known = codes.select("code_id", F.lit(True).alias("_known"))
    reason = F.when(F.col("_known").isNull(), "unknown_code").when(F.char_length("description") > MAX_TEXT, "too_long")
    return texts.join(known, "code_id", "left").select("text_id", "code_id", "description", reason.alias("reason"))


def row_checks(queue: DataFrame, docs: DataFrame) -> DataFrame:
    """Key, NULL and length violations of the queue and the document table."""
    return check_rows(queue, "code_feedback", "id", ["id", "code_id"], {"description": MAX_TEXT}).unionByName(
        check_rows(docs, "code_docs", "code_id", ["code_id"])
    )
