"""Synthetic test documents and helpers for reading the sample tables as tuples."""

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.builders import make_dataframe

SYLLABLES = ("ka", "lo", "mi", "ren", "tus", "é", "wa", "ñor", "pe", "shi", "da", "vo")

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "doc key bucket chain keeper count rows row fingerprint words tokens score guess source data "
    "copies spans start ids label quality item_id in_target statistics word bits"
).split()


def generate_text(
    seed: object, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passage."""
    rng, parts = Random(str(seed)), []
    for _ in range(n_words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = word.capitalize() if not parts or "." in parts[-1] else word
        parts.append(word + rng.choice([" "] * 14 + [", ", ". ", ".\n"]))
    return "".join(parts).strip(" .,\n") + "."


# Unicode spaces and control characters interleaved with letters.
INVISIBLE_CHARS_TEXT = "\u00a0 \u2003 x\x00y\x1f z\u0085"

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "One"),
    (5, "two  Words"),
    (6, "two\nWords"),
    (7, "1234 -- 56.78 !!!"),
    (
        8,
        f"ÉCOLE İstanbul ΟΔΟΣ e\u0301 日本語の文 \U0001f600{INVISIBLE_CHARS_TEXT} <|endoftext|>",
    ),
    (9, "a" * 3000),
    (10, "again and " * 400),
    (11, generate_text("very long", 30_000)),
    (12, generate_text("repeated row", 120)),
    (12, generate_text("repeated row", 120)),
    (13, generate_text("one id", 90)),
    (13, generate_text("two texts", 90)),
    (None, generate_text("no id", 100)),
    (None, generate_text("no id either", 100)),
    (None, generate_text("shared with no id", 100)),
    (14, generate_text("shared with no id", 100)),
    (-(2**63), generate_text("smallest id", 20)),
    (2**63 - 1, generate_text("largest id", 20)),
]


def documents(
    rows: Iterable[Sequence], schema: str = "doc_id LONG, text STRING"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return make_dataframe(schema, rows).repartition(3).withColumns(extra_columns)


def read_sample_rows(data_dir: str | Path, table: str, *columns: str) -> list[tuple]:
    values = pyarrow.parquet.read_table(Path(data_dir, f"{table}.parquet")).to_pydict()
    return list(zip(*(values[name] for name in columns)))


def smallest(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def reference_token_ids(
    path: Path, texts: Iterable[str | None], end_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``end_id``."""
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def token_ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
