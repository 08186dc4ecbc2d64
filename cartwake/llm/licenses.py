"""License detection by exact phrase matching and an exact set-similarity join against notices.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Tokens are word bigrams, which avoids false matches on a notice's common words, and are sorted by
ascending corpus frequency. A text block can reach the required overlap with a template only if it
has enough tokens (length filter), their prefixes intersect (prefix filter), and enough tokens
remain after the last prefix match (positional filter).

Texts are read once and never shuffled. Everything runs as built-in Spark expressions.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from cartwake.llm.documents import select_keyed_texts
from cartwake.llm.license_notices import PHRASES, TEMPLATES
from cartwake.plans.lineage import (
    literal_dataframe,
    broadcast_if_small,
    materialize_to_parquet,
)

# Digits, lowercase ASCII letters and all non-ASCII. A negated class is much slower in Java.
_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"


class _Template(NamedTuple):
    label: str
    tokens: list[str]
    needed: int


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the licenses detected in its full text.

    ``n_base`` is the number of phrase matches, ``first_word`` and ``last_word`` are the word
    offsets of the first and last match, and ``base_labels`` holds their sorted labels. ``labels``
    also includes templates with at least ``min_containment`` of their tokens in a single block.
    Blocks are twice as long as the longest template and overlap by half, so every notice fits in
    one. ``score`` is the highest containment found: 1 for a phrase match and 0 for no match.

    Only ASCII letters are lowercased. Null or empty text has no words, no labels and null offsets.
    Duplicate rows and null IDs are processed normally. Empty input returns no rows.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1")
    notices = [
        _build_template(label, text, min_containment) for label, text in templates
    ]
    if not (
        notices
        and all(notice.tokens for notice in notices)
        and all(map(_tokenize, phrases))
    ):
        raise ValueError(
            "Give at least one template. Each needs two words, and each phrase one"
        )
    scanned_docs = materialize_to_parquet(_scan_documents(docs, phrases, notices))
    blocks = scanned_docs.select("doc", explode("blocks").alias("tokens"))
    template_matches = _find_matching_blocks(blocks, notices).groupBy("doc")
    template_matches = template_matches.agg(
        collect_set("label").alias("quoted"), F.max("containment").alias("best")
    )
    phrase_labels = sort_array(array_distinct("places.label"))
    return scanned_docs.join(
        broadcast_if_small(template_matches), "doc", "left"
    ).select(
        "doc.doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        phrase_labels.alias("base_labels"),
        sort_array(array_union(phrase_labels, coalesce("quoted", array()))).alias(
            "labels"
        ),
        when(size("places") > 0, 1.0).otherwise(zeroifnull("best")).alias("score"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _build_template(label: str, text: str, min_containment: float) -> _Template:
    tokens = [" ".join(bigram) for bigram in pairwise(_tokenize(text))]
    return _Template(
        label, tokens, math.ceil(Fraction(str(min_containment)) * len(set(tokens)))
    )


def _build_vocabulary(notices: list[_Template]) -> list[str]:
    return sorted({token for notice in notices for token in notice.tokens})


def _scan_documents(
    docs: DataFrame, phrases: Mapping[str, str], notices: list[_Template]
) -> DataFrame:
    """Extract each row's phrase matches and distinct ``blocks`` of template-vocabulary tokens."""
    vocabulary = _build_vocabulary(notices)
    stride = max(len(notice.tokens) for notice in notices)
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    extracted_words = regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0)
    words, tokens = col("words"), col("tokens")

    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    phrase_matches = [
        _places(words, _tokenize(phrase), label) for phrase, label in phrases.items()
    ]
    empty_matches = array().cast("array<struct<start: long, label: string>>")
    tokenized_docs = select_keyed_texts(docs).select(
        "doc", extracted_words.alias("words")
    )
    tokenized_docs = tokenized_docs.select(
        "doc",
        size(words).cast("long").alias("n_words"),
        concat(empty_matches, *phrase_matches).alias("places"),
        transform(bigrams, lambda bigram: when(bigram.isin(vocabulary), bigram)).alias(
            "tokens"
        ),
    )
    blocks = transform(
        sequence(lit(1), greatest(size(tokens), lit(1)), lit(stride)),
        lambda start: array_compact(array_distinct(F.slice(tokens, start, 2 * stride))),
    )
    nonempty_blocks = array_distinct(F.filter(blocks, lambda block: size(block) > 0))
    return tokenized_docs.select(
        "doc", "n_words", "places", nonempty_blocks.alias("blocks")
    )


def _places(words: Column, phrase: list[str], label: str) -> Column:
    """Return a (``start``, ``label``) struct for each occurrence of ``phrase`` in ``words``."""

    def matches_at(start: Column) -> Column:
        return reduce(
            and_, (get(words, start + i) == word for i, word in enumerate(phrase))
        )

    has_all_words = reduce(
        and_, (array_contains(words, word) for word in reversed(phrase))
    )
    starts = when(has_all_words, sequence(lit(0), size(words))).otherwise(array())
    return transform(
        F.filter(starts, matches_at),
        lambda start: struct(
            start.cast("long").alias("start"), lit(label).alias("label")
        ),
    )


def _sort_tokens_by_frequency(blocks: DataFrame, notices: list[_Template]) -> list[str]:
    """Sort template tokens by ascending block frequency. Only template tokens are counted."""
    counts_df = blocks.select(explode("tokens").alias("token")).groupBy("token").count()
    counts = dict(counts_df.collect())
    return sorted(_build_vocabulary(notices), key=lambda token: counts.get(token, 0))


def _find_matching_blocks(blocks: DataFrame, notices: list[_Template]) -> DataFrame:
    """Return ``doc``, ``label`` and ``containment`` per block-template pair with enough overlap."""
    token_order = _sort_tokens_by_frequency(blocks, notices)
    ranks = {token: rank for rank, token in enumerate(token_order)}
    rows = [
        (template_id, label, sorted(set(tokens), key=ranks.get), required_overlap)
        for template_id, (label, tokens, required_overlap) in enumerate(notices)
    ]
    schema = "template int, label string, wanted array<string>, needed int"
    templates = literal_dataframe(blocks.sparkSession, rows, schema)
    prefixes = templates.selectExpr(
        "template",
        "needed",
        "size(wanted) AS template_size",
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (template_place, token)",
    )

    min_overlap = min(notice.needed for notice in notices)
    sorted_tokens = array_intersect(split(lit("\n".join(token_order)), "\n"), "tokens")
    longest_prefix = F.slice("tokens", 1, size("tokens") - min_overlap + 1)
    probes = blocks.filter(size("tokens") >= min_overlap).withColumn(
        "tokens", sorted_tokens
    )
    probes = probes.select("*", posexplode(longest_prefix).alias("place", "token"))
    # This predicate applies both the length filter and the block's prefix limit for each template.
    prefix_matches = probes.join(broadcast(prefixes), "token").filter(
        "size(tokens) - place >= needed"
    )
    max_suffix_overlap = expr(
        "least(size(tokens) - place, template_size - template_place) - 1"
    )
    candidates = (
        prefix_matches.groupBy("doc", "tokens", "template", "needed")
        .agg((count("*") + F.min(max_suffix_overlap)).alias("reachable"))
        .filter("reachable >= needed")
    )
    return (
        candidates.join(broadcast(templates.drop("needed")), "template")
        .withColumn("shared", size(array_intersect("tokens", "wanted")))
        .filter("shared >= needed")
        .selectExpr("doc", "label", "shared / size(wanted) AS containment")
    )
