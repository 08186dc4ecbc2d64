"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. The four filters preserve the input schema; see their
operators' docstrings for edge cases. Each result is materialized to shared storage before the next
stage reads it, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from cartwake.llm import decontamination, exact_dedup, language_id, queries, simhash
from cartwake.plans.lineage import materialize_to_parquet
from cartwake.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``."""
    profiles = language_id.fit_profiles(docs)
    min_scores = language_id.fit_min_scores(docs, profiles)
    return language_id.drop_unknown_languages(docs, profiles, min_scores)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace, keeping the lowest ID."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the lowest ID in each connected component."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each segment."""
    return queries.pack_and_list_segments(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
