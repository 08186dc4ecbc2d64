"""Named queries for the corpus operators, each taking a SparkSession and an input directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality) and
``benchmark`` (item_id, text). Every query scans its tables in full. When an operator's output is as
large as the corpus, the query returns checksums instead, which can be compared across runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, lower, lpad

from cartwake.llm import (
    cross_entropy,
    decontamination,
    exact_dedup,
    language_id,
    licenses,
    packing,
    quality,
    repeated_spans,
    simhash,
    token_files,
)
from cartwake.llm.documents import flag_by_ids
from cartwake.session import new_scratch_path
from cartwake.sources.tables import table_path

# Reference implementation of ``exact_duplicates`` in DuckDB SQL.
EXACT_DUPLICATES_SQL = r"""
    WITH normalized AS (
        SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
        FROM documents
    )
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
    FROM normalized
    WINDOW copies AS (PARTITION BY text)
"""


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each one's location and checksum."""
    tokenizer_path = _tokenizer(tokenizer_dir, "word_bpe_49k.json")
    docs = _read_table(spark, data_dir, "documents")
    dataset = token_files.write_token_files(
        docs, new_scratch_path(spark), tokenizer_path, end_id=2
    )
    return dataset.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    components = simhash.find_near_duplicates(_read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is retained."""
    return exact_dedup.find_exact_duplicates(_read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    is_held_out = _assign_fold(3) == 1
    train_labels = _read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = quality.score_quality(
        _read_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def packed_segments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each segment's location."""
    return pack_and_list_segments(
        _read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def pack_and_list_segments(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run the ``packed_segments`` query on any DataFrame of documents."""
    tokenizer_path = _tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    sequences = packing.pack_sequences(docs, tokenizer_path, length=1024, end_id=0)
    checksum = crc32("ids").alias("ids_crc32")
    return packing.explode_segments(sequences).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled good, relative to the whole corpus."""
    positive_labels = _read_table(spark, data_dir, "labels").filter("quality = 1")
    docs = flag_by_ids(
        _read_table(spark, data_dir, "documents"), positive_labels, "is_good"
    )
    return cross_entropy.score_cross_entropy(docs, col("is_good"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    is_held_out = _assign_fold(5) == 0
    docs = _read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        docs, language_id.fit_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses that each document names or quotes."""
    labelled = licenses.scan_licenses(_read_table(spark, data_dir, "documents"))
    return labelled.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated substrings of at least 400 bytes.

    ``n_repeated_words`` counts the words in repeated passages of 50 words or more, removed or not.
    """
    docs = _read_table(spark, data_dir, "documents")
    deduplicated = repeated_spans.remove_repeated_spans(docs, passage_words=50)
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (total, run) -> total + run.stop - run.start) AS n_repeated_words",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with its closest match."""
    docs = _read_table(spark, data_dir, "documents")
    benchmark = _read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(docs, benchmark)


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _assign_fold(n_folds: int) -> Column:
    """Assign each ``doc_id`` a deterministic fold. A null id is hashed as the empty string."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % n_folds


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)
