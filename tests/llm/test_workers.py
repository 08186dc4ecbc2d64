"""Test that Python workers receive complete texts in size-limited Arrow batches."""

import pyarrow as pa

from cartwake.llm.workers import map_batches, split_batches_by_size, use_small_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_rows_per_batch(spark):
    """Return the row count of each worker batch for one partition of 30 texts of 300,000 bytes."""

    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    texts_df = spark.range(30, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 300000) AS text"
    )
    with use_small_batches(spark):
        return [
            row.rows for row in map_batches(texts_df, count_rows, "rows long").collect()
        ]


def test_large_partition_is_split_into_small_batches(spark):
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY, None)
    row_counts = get_rows_per_batch(spark)
    assert sum(row_counts) == 30 and max(row_counts) <= 8
    assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == original_limit


def test_explicit_session_batch_size_is_respected(spark, configure):
    configure({MAX_BATCH_BYTES_KEY: str(2**26)})
    assert get_rows_per_batch(spark) == [30]


def test_split_batches_preserves_rows_and_isolates_oversized_text():
    batch = pa.record_batch({"text": ["ab", "", "cd", "too long", "e", "éé"]})
    chunks = split_batches_by_size([batch, batch.slice(0, 0)], max_bytes=4)
    assert [chunk["text"].to_pylist() for chunk in chunks] == [
        ["ab", "", "cd"],
        ["too long"],
        ["e"],
        ["éé"],
    ]
