"""Detect benchmark contamination: items that appear in documents verbatim or lightly edited.

A window is a run of consecutive words as long as an item. Windows and items get 64-bit SimHash
fingerprints of their shingles, split into blocks. If two fingerprints differ in at most ``radius``
bits, some block differs in at most ``radius // blocks``, so an index of each item block's Hamming
ball finds every such pair. Candidates are verified by weighted Jaccard similarity, with each
shingle weighted by its frequency.

Fingerprinting every position at every item length would cost hundreds of times more than the scan,
so windows are prefiltered. A window that shares too few shingles with the items of its length
cannot pass verification, so pruning it does not affect results. Everything runs as built-in Spark
expressions.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_position,
    arrays_zip,
    bit_count,
    ceil,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    from_json,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartwake.llm.documents import select_keyed_texts, without
from cartwake.llm.hamming import FINGERPRINT_BITS, hamming_ball_masks
from cartwake.plans.lineage import broadcast_if_small, materialize_to_parquet
from cartwake.plans.sieve import selective_join

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching windows to benchmark items. Case and punctuation are always ignored.

    A verbatim passage has Hamming distance 0 and is always found. At a similarity of exactly 0.8,
    10 bits differ on average, and the default radius gives about 99% recall.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity lies above 0 and up to 1"
            )
        if self.radius < 0 or not 2 <= self.blocks <= FINGERPRINT_BITS:
            raise ValueError(
                f"The radius cannot be negative, and blocks number 2 to {FINGERPRINT_BITS}"
            )

    @property
    def block_bits(self) -> list[tuple[int, int]]:
        """The bit offset and width of each fingerprint block."""
        bounds = [FINGERPRINT_BITS * i // self.blocks for i in range(self.blocks + 1)]
        return [(low, high - low) for low, high in pairwise(bounds)]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the best window for each matching document-item pair.

    ``benchmark`` has ``item_id`` and ``text`` columns. The window is described by ``similarity``,
    ``first_word`` and ``n_words``, and ties go to the earliest window. A document shorter than an
    item is a single window, and an item shorter than a shingle is a single shingle. Texts are never
    truncated. Null texts and texts without words never match. Duplicate rows in either input yield
    one result, null ids are kept, and empty input returns no rows.
    """
    return (
        _find_best_overlaps(docs, benchmark, config)
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and a ``find_overlaps`` summary.

    ``n_items`` is the number of matching items. ``item_id`` and ``similarity`` describe the best
    match, with ties broken by smallest id, and are null for clean rows.
    """
    best_item_id = min_by("item_id", struct(-col("similarity"), "item_id"))
    overlaps = _find_best_overlaps(docs, benchmark, config).groupBy("doc")
    overlaps = overlaps.agg(
        count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("similarity").alias("similarity"),
    )
    flagged = (
        select_keyed_texts(docs)
        .select("doc")
        .join(broadcast_if_small(overlaps), "doc", "left")
    )
    return flagged.selectExpr(
        "doc.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "zeroifnull(n_items) AS n_items",
        "item_id",
        "similarity",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which ``find_overlaps`` finds an item, and return the rest unchanged."""
    return without(docs, _find_best_overlaps(docs, benchmark, config))


def _find_best_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    items = benchmark.select(
        "item_id", _words(col("text").cast("string")).alias("words")
    )
    items = items.filter("size(words) > 0").distinct()
    items = materialize_to_parquet(
        items.select(
            "*",
            monotonically_increasing_id().alias("item"),
            size("words").alias("item_words"),
            least(size("words"), lit(config.shingle_words)).alias("width"),
        )
    )
    widths = [row.width for row in items.select("width").distinct().collect()]
    matches = [
        _find_verified_matches(
            select_keyed_texts(docs), items.filter(col("width") == width), width, config
        )
        for width in widths or [config.shingle_words]
    ]
    window = struct("similarity", "first_word", "n_words")
    best_window = min_by(window, struct(-col("similarity"), "first_word", "n_words"))
    overlaps = (
        reduce(DataFrame.union, matches)
        .groupBy("doc", "item_id")
        .agg(best_window.alias("best"))
    )
    return overlaps.select("doc", "item_id", "best.*")


def _find_verified_matches(
    texts: DataFrame, items: DataFrame, width: int, config: MatchConfig
) -> DataFrame:
    """Return all Jaccard-verified window matches for items with ``width``-word shingles."""
    windows = _add_fingerprints(
        _find_candidate_windows(texts, items, width, config), width
    )
    items = _add_fingerprints(items, width)
    item_bags = items.select("item", "item_id", col("bag").alias("item_bag"))
    n_shared = col("shared")
    return (
        _join_within_radius(windows, items, config)
        .join(broadcast_if_small(item_bags), "item")
        .withColumn("shared", size(array_intersect("bag", "item_bag")))
        .withColumn(
            "similarity", n_shared / (size("bag") + size("item_bag") - n_shared)
        )
        .filter(col("similarity") >= config.min_similarity)
        .select("doc", "item_id", "similarity", "first_word", "n_words")
    )


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, width: int, config: MatchConfig
) -> DataFrame:
    """Return the ``words`` of each window that shares enough shingles with items of its length."""
    shingles = _shingles(col("words"), width)
    shingle_hash = xxhash64("shingle").alias("hash")
    item_shingles = items.select("item_words", explode(shingles).alias("shingle"))
    item_shingles = item_shingles.select(
        (col("item_words") - width + 1).alias("span"), shingle_hash
    ).distinct()
    doc_shingles = texts.select("doc", _words(col("text")).alias("words")).select(
        "doc",
        (size("words") - width + 1).alias("total"),
        posexplode(shingles).alias("place", "shingle"),
    )
    hits = selective_join(
        doc_shingles.select("doc", "total", "place", shingle_hash),
        item_shingles,
        "hash",
    )

    # A window that starts in one bucket of ``span`` positions ends before the next bucket does.
    buckets = (
        hits.selectExpr(
            "*", "explode(array(place DIV span, place DIV span - 1)) AS stretch"
        )
        .groupBy("doc", "total", "span", "stretch")
        .agg(sort_array(collect_set("place")).alias("hits"))
    )
    starts = buckets.select(
        "doc",
        (col("span") + width - 1).alias("item_words"),
        explode(_candidate_window_starts(config.min_similarity)).alias("first_word"),
    )
    windows_by_doc = starts.groupBy("doc").agg(
        collect_list(struct("item_words", "first_word")).alias("windows")
    )
    candidates = selective_join(texts, windows_by_doc, "doc").withColumn(
        "words", _words(col("text"))
    )
    window_words = F.slice("words", col("first_word") + 1, col("item_words"))
    windows = candidates.select("doc", "words", inline("windows")).withColumn(
        "words", window_words
    )
    # distinct() deduplicates rows, and its shuffle spreads a long document's windows across tasks.
    return windows.distinct().withColumn("n_words", size("words"))


def _candidate_window_starts(min_similarity: float) -> Column:
    """Return a bucket's candidate window starts, each emitted once for the window's first hit."""
    overlap_ratio = min_similarity / (1 + min_similarity)
    hits = col("hits")
    span = col("span")
    bucket = col("stretch").cast("int")
    length = least(span, col("total"))
    # shared / (span + length - shared) must reach the threshold. Round so that no match is pruned.
    min_hits = greatest(
        ceil((span + length) * overlap_ratio - 1e-6).cast("int"), lit(1)
    )

    def get_starts_for_hit(hit: Column, index: Column) -> Column:
        last_required_hit = get(hits, index + min_hits - 1)
        after_previous_hit = get(hits, index - 1) + 1
        low = greatest(
            lit(0), bucket * span, after_previous_hit, last_required_hit - length + 1
        )
        high = least(hit, (bucket + 1) * span - 1, col("total") - length)
        is_valid_range = last_required_hit.isNotNull() & (low <= high)
        return when(is_valid_range, sequence(low, high)).otherwise(array())

    return flatten(transform(hits, get_starts_for_hit))


def _add_fingerprints(df: DataFrame, width: int) -> DataFrame:
    """Replace ``words`` with a SimHash ``fingerprint`` and a ``bag`` of shingles.

    Duplicate shingles in the bag get an occurrence number as a suffix, which reduces weighted
    Jaccard similarity to plain set similarity.
    """
    shingles = col("shingles")
    hashes = col("hashes")

    def shingle_to_text(shingle: Column) -> Column:
        return concat_ws(" ", *(shingle[str(i)] for i in range(width)))

    def add_occurrence_suffix(shingle: Column, index: Column) -> Column:
        suffixed = concat_ws("#", shingle, index - array_position(shingles, shingle))
        return when(get(shingles, index - 1) == shingle, suffixed).otherwise(shingle)

    def append_majority_bit(acc: Column, bit: Column) -> Column:
        votes = size(F.filter(hashes, lambda value: getbit(value, bit) == 1))
        return shiftleft(acc, 1).bitwiseOR((2 * votes > size(hashes)).cast("long"))

    sorted_shingles = sort_array(
        transform(_shingles(col("words"), width), shingle_to_text)
    )
    bits = sequence(lit(FINGERPRINT_BITS - 1), lit(0))
    return materialize_to_parquet(
        df.withColumn("shingles", sorted_shingles)
        .withColumn("hashes", transform(shingles, lambda shingle: xxhash64(shingle)))
        .withColumn(
            "fingerprint", aggregate(bits, lit(0).cast("long"), append_majority_bit)
        )
        .withColumn("bag", transform(shingles, add_occurrence_suffix))
        .drop("words", "shingles", "hashes")
    )


def _join_within_radius(
    windows: DataFrame, items: DataFrame, config: MatchConfig
) -> DataFrame:
    """Join each window to every ``item`` of its length within the Hamming radius, once per pair."""
    block_radius = config.radius // config.blocks

    def split_blocks(fingerprint: Column) -> list[Column]:
        return [
            shiftrightunsigned(fingerprint, offset).bitwiseAND((1 << width) - 1)
            for offset, width in config.block_bits
        ]

    masks_json = str(
        [hamming_ball_masks(width, block_radius) for _, width in config.block_bits]
    )
    flip_masks = from_json(lit(masks_json), "array<array<long>>")[col("block")]
    exploded_blocks = posexplode(array(split_blocks(col("fingerprint")))).alias(
        "block", "value"
    )
    index = items.select("item", "item_words", "fingerprint", exploded_blocks)
    index = index.withColumn("flip", explode(flip_masks)).selectExpr(
        "item_words",
        "block",
        "value ^ flip AS value",
        "item",
        "fingerprint AS item_fingerprint",
    )
    pairs = windows.select("*", exploded_blocks).join(
        broadcast_if_small(index), ["item_words", "block", "value"]
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    block_matches = array(
        [bit_count(block) <= block_radius for block in split_blocks(diff_bits)]
    )
    first_match = array_position(block_matches, True) - 1
    return pairs.filter(
        (bit_count(diff_bits) <= config.radius) & (col("block") == first_match)
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _shingles(words: Column, width: int) -> Column:
    """Return all ``width``-word shingles as structs with fields numbered from 0."""
    n_shingles = greatest(size(words) - width + 1, lit(0))
    return arrays_zip(
        *(F.slice(words, offset + 1, n_shingles) for offset in range(width))
    )
