"""Helpers for the input schema shared by all operators: an integer ``doc_id`` and a ``text``.

Null text is treated as empty. Other columns are projected away before processing to avoid name
collisions, and filters return them unchanged. Ids should be unique, but this is not required: the
document key is the nullable id plus a hash of the text. Rows with the same key are duplicates of
one document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from cartwake.plans.lineage import broadcast_if_small, materialize
from cartwake.plans.sieve import selective_join, anti_join_keys


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` with invalid UTF-8 bytes replaced, and any extra columns."""
    return docs.select(_doc_id(docs), valid_utf8_text(docs).alias("text"), *extra_cols)


def valid_utf8_text(docs: DataFrame) -> Column:
    """Return the text column with invalid UTF-8 replaced, so that Python can decode it."""
    return make_valid_utf8(_text(docs))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``text`` and the ``doc`` struct, the key for joining results back to each row."""
    return docs.select(_document_key(docs).alias("doc"), _text(docs).alias("text"))


def deduplicate_with_counts(docs: DataFrame) -> DataFrame:
    """Return the distinct rows of ``select_keyed_texts``, with their row counts in ``copies``."""
    texts = select_keyed_texts(docs)
    id_counts = docs.groupBy(struct(_doc_id(docs)).alias("id")).count()
    duplicate_ids = broadcast_if_small(id_counts.filter("count > 1").select("id"))
    single_copy = lit(1).cast("long").alias("copies")
    if duplicate_ids.isEmpty():
        return texts.select("*", single_copy)
    id_matches = struct("doc.doc_id") == col("id")
    deduplicated = (
        texts.join(duplicate_ids, id_matches, "left_semi")
        .groupBy("doc", "text")
        .count()
    )
    return (
        texts.join(duplicate_ids, id_matches, "left_anti")
        .select("*", single_copy)
        .union(deduplicated)
    )


def first_document() -> Column:
    """Return an aggregate that selects the group's ``doc`` with the smallest id, nulls last."""
    return F.min(struct(col("doc.doc_id").isNull(), "doc"))["doc"]


def flag_by_ids(docs: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Return ``select_texts`` plus ``flag_col``, true when the row's ``doc_id`` is in ``ids``.

    Ids are packed into 64-bit bitmasks. When ids are dense, far more of them fit in a broadcast
    this way, which avoids shuffling the texts.
    """
    word_index = expr("shiftright(doc_id, 6) AS word")
    bit_expr = "shiftleft(1L, int(doc_id & 63))"
    masks = broadcast_if_small(
        ids.groupBy(word_index).agg(expr(f"bit_or({bit_expr}) AS mask"))
    )
    joined = select_texts(docs, word_index).join(masks, "word", "left")
    return joined.select(
        "doc_id", "text", expr(f"zeroifnull(mask & {bit_expr}) != 0").alias(flag_col)
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``doc`` keys in ``excluded``."""
    return anti_join_keys(docs, _document_key(docs), excluded.select("doc").distinct())


def select_retained_documents(docs: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return one row per retained document, given each row's ``doc`` and canonical ``keeper``."""
    doc_counts = assignments.groupBy("doc", expr("doc = keeper").alias("stays")).count()
    affected = materialize(doc_counts.filter("NOT stays OR count > 1"))
    unaffected = without(docs, affected)
    duplicate_keys = affected.filter("stays").select("doc")
    if duplicate_keys.isEmpty():
        return unaffected
    keyed_rows = docs.select(_document_key(docs).alias("doc"), struct("*").alias("row"))
    deduplicated = selective_join(keyed_rows, duplicate_keys, "doc").dropDuplicates(
        ["doc"]
    )
    return unaffected.union(deduplicated.select("row.*"))


def _doc_id(docs: DataFrame) -> Column:
    return docs["doc_id"].cast("long").alias("doc_id")


def _text(docs: DataFrame) -> Column:
    return coalesce(docs["text"].cast("string"), lit(""))


def _document_key(docs: DataFrame) -> Column:
    return struct(_doc_id(docs), xxhash64(_text(docs)).alias("text_hash"))
