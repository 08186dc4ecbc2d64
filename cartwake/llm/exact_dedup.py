"""Exact deduplication using an extendible hash index on shared storage.

Based on Fagin et al., "Extendible Hashing" (1979). The leading bits of a text's hash key select a
directory slot, which points to a bucket covering a range of keys. While any bucket overflows, the
directory doubles and that bucket splits. Buckets are then range-partitioned across tasks, and hash
collisions are resolved by chaining. Duplicates are always confirmed by a byte comparison, and only
texts that share a key are compared.

The index consists of two Parquet tables: ``directory`` (slot, depth, bucket) and ``buckets``
(bucket, key, chain). A bucket is identified by the lowest key in its range.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    conv,
    count,
    explode,
    expr,
    regexp_replace,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from cartwake.llm.documents import (
    first_document,
    select_keyed_texts,
    select_retained_documents,
)
from cartwake.plans.lineage import (
    broadcast_if_small,
    materialize,
    materialize_to_parquet,
)
from cartwake.plans.sieve import selective_join
from cartwake.session import new_scratch_path

# Hash keys are derived from the first 15 hex digits of the digest.
_KEY_BITS = 60
# Matches runs of ASCII whitespace, skipping single spaces because they are already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_keys: int = 4096,
    key_bits: int = _KEY_BITS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Full texts are compared after collapsing runs of ASCII whitespace, and null text is treated as
    empty. Each duplicate group retains its smallest ID, with null IDs ordered last. Repeated rows
    all count toward ``group_size`` and get the same result. Empty input returns no rows.

    The index is written to ``index_dir``, which defaults to a new shared scratch directory. Bucket
    capacity (``bucket_keys``) and key width (``key_bits``) do not affect the result.
    """
    return _find_duplicate_groups(docs, index_dir, bucket_keys, key_bits).selectExpr(
        "doc.doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "doc = keeper AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, bucket_keys: int = 4096) -> DataFrame:
    """Return one unmodified copy of each row that ``find_exact_duplicates`` marks as kept."""
    return select_retained_documents(
        docs,
        _find_duplicate_groups(docs, None, bucket_keys, _KEY_BITS).filter(
            "group_size > 1"
        ),
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


class _HashDirectory(NamedTuple):
    slots: DataFrame
    unused_bits: int

    def place(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's ``key`` in the directory."""
        with_slot = df.withColumn("slot", shiftright("key", self.unused_bits))
        return with_slot.join(self.slots, "slot").drop("slot")


def _find_duplicate_groups(
    docs: DataFrame, index_dir: str | None, bucket_keys: int, key_bits: int
) -> DataFrame:
    """Return each row's ``doc``, ``text_sha256``, and its group's ``keeper`` and ``group_size``."""
    if bucket_keys < 1 or not 1 <= key_bits <= _KEY_BITS:
        raise ValueError(f"A bucket holds at least one key, of 1 to {_KEY_BITS} bits")
    index_dir = index_dir or new_scratch_path(docs.sparkSession)
    texts = select_keyed_texts(docs)
    entries = materialize_to_parquet(_entries(texts, key_bits))
    key_groups = materialize_to_parquet(
        entries.groupBy("key").agg(*_group_aggregates())
    )
    directory = _grow_directory(
        key_groups, bucket_keys, key_bits, f"{index_dir}/directory"
    )
    chains = _build_hash_chains(
        directory.place(_build_chain_entries(texts, entries, key_groups))
    )
    buckets = _stored(chains, f"{index_dir}/buckets")

    matches = directory.place(entries).join(buckets, ["bucket", "key"])
    has_collision = size("chain") > 1
    groups = matches.filter(~has_collision).select(
        "doc", "text_sha256", col("chain")[0].alias("link")
    )
    if not buckets.filter(has_collision).isEmpty():
        collisions = selective_join(
            texts, matches.filter(has_collision).dropDuplicates(["doc"]), "doc"
        )
        collisions = collisions.withColumn("text", normalize_whitespace("text"))
        resolved = collisions.withColumn("link", explode("chain")).filter(
            "link.text = text"
        )
        groups = groups.union(resolved.select(groups.columns))
    return groups.select("doc", "text_sha256", "link.keeper", "link.group_size")


def _entries(texts: DataFrame, key_bits: int) -> DataFrame:
    digests = texts.select(
        "doc", sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    )
    hash_prefix = conv(substring("text_sha256", 1, _KEY_BITS // 4), 16, 10).cast("long")
    return digests.withColumn("key", shiftright(hash_prefix, _KEY_BITS - key_bits))


def _group_aggregates() -> list[Column]:
    return [first_document().alias("keeper"), count("*").alias("group_size")]


def _grow_directory(
    key_groups: DataFrame, bucket_keys: int, key_bits: int, path: str
) -> _HashDirectory:
    """Double the directory until no bucket has more than ``bucket_keys`` distinct keys.

    The initial size is a lower bound: any smaller and the average bucket would overflow. A bucket
    that does not split keeps its local depth, and twice as many slots point to it.
    """
    global_depth = max((key_groups.count() // bucket_keys).bit_length() - 1, 0)
    slots = key_groups.sparkSession.range(2**global_depth).selectExpr(
        "id AS slot", f"{global_depth} AS depth"
    )
    while True:
        slot_counts = key_groups.groupBy(
            shiftright("key", key_bits - global_depth).alias("slot")
        ).count()
        overflowing_slots = materialize(slot_counts.filter(col("count") > bucket_keys))
        if overflowing_slots.isEmpty():
            break
        doubled_slots = slots.join(overflowing_slots, "slot", "left").selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "depth + int(count IS NOT NULL) AS depth",
        )
        slots = materialize(doubled_slots)
        global_depth = global_depth + 1
    min_key = expr(
        f"shiftleft(shiftright(slot, {global_depth} - depth), {key_bits} - depth)"
    )
    persisted_slots = _stored(slots.withColumn("bucket", min_key), path)
    return _HashDirectory(
        broadcast_if_small(persisted_slots.select("slot", "bucket")),
        key_bits - global_depth,
    )


def _build_chain_entries(
    texts: DataFrame, entries: DataFrame, key_groups: DataFrame
) -> DataFrame:
    """Return one row per distinct text, populating ``text`` only if several rows share its key.

    Grouping by text combines duplicates map-side before the shuffle, so a large duplicate group
    does not cause skew.
    """
    candidates = entries.join(
        broadcast_if_small(key_groups.filter("group_size > 1").select("key")),
        "key",
        "left_semi",
    )
    candidate_texts = selective_join(
        texts, candidates.select("doc", "key").distinct(), "doc"
    )
    text_groups = candidate_texts.groupBy(
        "key", normalize_whitespace("text").alias("text")
    ).agg(*_group_aggregates())
    return text_groups.unionByName(
        key_groups.filter("group_size = 1"), allowMissingColumns=True
    )


def _build_hash_chains(chain_entries: DataFrame) -> DataFrame:
    """Build each key's chain, range-partitioned by bucket. Text is retained only for collisions."""
    grouped = chain_entries.repartitionByRange("bucket").groupBy("bucket", "key")
    chains = grouped.agg(
        collect_list(struct("text", "keeper", "group_size")).alias("chain")
    )
    has_collision = size("chain") > 1
    pruned_chain = transform(
        sort_array("chain"),
        lambda entry: entry.withField("text", when(has_collision, entry["text"])),
    )
    return chains.withColumn("chain", pruned_chain).sortWithinPartitions("key")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
