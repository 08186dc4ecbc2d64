"""Tests that each pipeline stage filters out exactly the expected rows."""

from base64 import b64encode
from random import Random
from string import ascii_lowercase

import pyarrow.parquet
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import corpus_pipeline
from cartwake.llm import cli
from cartwake.llm.token_files import TokenFiles
from cartwake.plans.lineage import materialize_to_parquet
from tests.builders import arrow_table
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    read_sample_rows,
)

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING"
# A synthetic benchmark item.
BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_ROWS = [
    *((doc_id, generate_text(doc_id, 900), "aa") for doc_id in range(6)),
    (6, generate_text("very long", 20_000), None),
    (None, generate_text("no id", 50), "aa"),
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [
        (10, None, "aa"),
        (11, "", None),
        (12, "12 34", "aa"),
        (13, "日本語", None),
    ],
    "exact_dedup": [(20, CLEAN_ROWS[0][1].replace(" ", "\t "), "aa"), CLEAN_ROWS[1]],
    "simhash_near_dedup": [
        (30, f"{CLEAN_ROWS[2][1]} More.", "aa"),
        (31, CLEAN_ROWS[6][1][9:], "aa"),
    ],
    "decontamination": [(40, f"{generate_text('leak', 200)}\n{BENCHMARK_ITEM}", "aa")],
}
ROWS = [*CLEAN_ROWS, *(row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows)]


def write_input_dir(path, rows):
    pyarrow.parquet.write_table(
        arrow_table(DOCUMENT_SCHEMA, rows), path / "documents.parquet"
    )
    benchmark_table = arrow_table("item_id LONG, text STRING", [(1, BENCHMARK_ITEM)])
    pyarrow.parquet.write_table(benchmark_table, path / "benchmark.parquet")
    return str(path)


@pytest.mark.parametrize("plans", ["spark", "as_if_large"], ids=["small", "large"])
def test_each_filter_drops_expected_rows_and_preserves_schema(
    spark, tmp_path, request, plans
):
    request.getfixturevalue(plans)
    data_dir = write_input_dir(tmp_path, ROWS)
    remaining_rows = list(ROWS)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = docs_df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )
    expected_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir))
        for row in DROPPED_ROWS_BY_STAGE[name]:
            remaining_rows.remove(row)
        assert docs_df.dtypes == expected_dtypes
        assert_rows_equal(docs_df.select("doc_id", "text", "lang"), remaining_rows)


@pytest.mark.parametrize(
    ("rows", "kept"), [(ROWS, CLEAN_ROWS), ([], [])], ids=["odd", "empty"]
)
def test_pipeline_packs_exactly_the_clean_documents(spark, tmp_path, rows, kept):
    segments_df = corpus_pipeline.run(spark, write_input_dir(tmp_path, rows))
    completeness_df = segments_df.groupBy("doc_id").agg(
        F.sum("length") == F.max("doc_tokens")
    )
    assert_rows_equal(completeness_df, [(doc_id, True) for doc_id, *_ in kept])


def test_drops_unseen_languages_in_known_script_and_keeps_short_clean_texts(
    spark, sample_dir
):
    clean_rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "lang")
    text_by_lang = {lang: text for _, text, lang in clean_rows}
    short_rows = [
        (-1, " ".join(text.split()[:n]), None)
        for text in text_by_lang.values()
        for n in (2, 5)
    ]
    # Synthetic test data: Finnish, Turkish and Polish sentences, and three kinds of noise.
    unknown_lang_texts = [
        "Tänään on kaunis päivä ja aurinko paistaa järven yllä. Lapset leikkivät pihalla.",
        "Bugün hava çok güzel, çocuklar bahçede oynuyor ve büyükler gölgede çay içiyor.",
        "Wczoraj wieczorem poszliśmy nad rzekę, żeby zobaczyć zachód słońca i odpocząć.",
        "".join(Random(0).choices(ascii_lowercase + "    ", k=600)),
        b64encode(Random(0).randbytes(600)).decode(),
        Random(0).randbytes(300).hex(" "),
    ]
    unknown_lang_rows = [
        (-2, text, lang) for text in unknown_lang_texts for lang in (None, "en")
    ]
    docs_df = documents([*clean_rows, *short_rows, *unknown_lang_rows], DOCUMENT_SCHEMA)
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs_df, sample_dir)
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "lang"), [*clean_rows, *short_rows]
    )


def test_cli_commands_can_be_chained(spark, tmp_path, tokenizer_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    input_path = f"{write_input_dir(tmp_path, CLEAN_ROWS[:2] * 2)}/documents.parquet"
    deduplicated_path = str(tmp_path / "distinct")
    tokens_path = str(tmp_path / "tokens")
    cli.main(["drop-copies", input_path, deduplicated_path])
    tokenizer_path = str(tokenizer_dir / "byte_bpe_50k.json")
    cli.main(
        [
            "tokenize",
            deduplicated_path,
            tokens_path,
            "--tokenizer",
            tokenizer_path,
            "--end-id",
            "50256",
        ]
    )
    assert_rows_equal(
        TokenFiles(spark, tokens_path).documents().select("doc_id"), [(0,), (1,)]
    )


@pytest.mark.parametrize(
    "words",
    [
        "keep-languages",
        "drop-near-copies",
        "decontaminate --benchmark {folder}/benchmark.parquet",
        "cut-repeats",
        "scan-licenses",
        "score-quality --labels {samples}/labels.parquet",
        "score-likeness --target doc_id=0",
        "pack --tokenizer {tokenizers}/byte_bpe_50k.json --end-id 50256",
    ],
    ids=lambda command_line: command_line.split()[0],
)
def test_cli_command_writes_output(
    spark, tmp_path, sample_dir, tokenizer_dir, monkeypatch, words
):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    data_dir = write_input_dir(tmp_path, CLEAN_ROWS[:2])
    paths = {"folder": data_dir, "samples": sample_dir, "tokenizers": tokenizer_dir}
    command, *options = (arg.format(**paths) for arg in words.split())
    cli.main([command, f"{data_dir}/documents.parquet", f"{data_dir}/output", *options])
    assert spark.read.parquet(f"{data_dir}/output").count() >= 2
