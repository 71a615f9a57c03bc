"""Test the corpus pipeline on a synthetic corpus that exercises every stage."""

import random

import pytest

from corpus_pipeline import STAGES, run
from larder.sources.literals import create_literal_df
from larder.sources.scratch import stage
from tests.llm.support import (
    assert_extra_columns_preserved,
    replace_words,
    add_conflicting_columns,
    random_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN_DOC_IDS = set(range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: "\n".join(" ".join(random_words(rng, 25)) for _ in range(4))
        for doc_id in CLEAN_DOC_IDS
    }
    single_line_words = random_words(rng, 200)
    benchmark_text = " ".join(random_words(rng, 20))
    texts |= {
        59: " ".join(single_line_words),
        58: " ".join(random_words(rng, 30_000)),
        100: None,
        101: "",
        102: "совсем другой язык, которого никто здесь не знает " * 5,
        200: texts[0],
        201: texts[1] + "\nmade line",
        300: " ".join(replace_words(single_line_words, 50, by="abc")),
        400: " ".join(random_words(rng, 50)) + " " + benchmark_text,
        None: " ".join(random_words(rng, 30)),
    }
    rows = [
        (
            doc_id,
            text,
            None if doc_id in (5, 102) else "xx",
            None,
            text and len(text) or 0,
        )
        for doc_id, text in texts.items()
    ]
    docs = add_conflicting_columns(
        create_literal_df(spark, [*rows, rows[2]], SCHEMA),
        "original",
        "rejected",
        "score",
    )
    docs.write.parquet(f"{path}/documents.parquet")
    create_literal_df(
        spark, [(1, benchmark_text)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs = source_df = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, step), expected_dropped_ids in zip(
        STAGES, [{100, 101, 102}, {200}, {300}, {400}]
    ):
        input_ids, docs = {row.doc_id for row in docs.collect()}, stage(
            step(spark, docs, folder), name
        )
        assert (
            input_ids - {row.doc_id for row in docs.collect()} == expected_dropped_ids
        )
        assert docs.dtypes == source_df.dtypes
    assert docs.count() == len(CLEAN_DOC_IDS) + 2
    assert [
        (row.doc_id, row.text, row.n_chars)
        for row in docs.subtract(source_df).collect()
    ] == [(201, "made line", 9)]
    assert_extra_columns_preserved(docs)


def test_full_pipeline_packs_remaining_documents(spark, folder, encode):
    segments = run(spark, folder).orderBy("start").collect()
    assert {segment.doc_id for segment in segments} == CLEAN_DOC_IDS | {201, None}
    assert [
        token for segment in segments if segment.doc_id == 201 for token in segment.ids
    ] == encode("made line") + [0]


@pytest.mark.parametrize("step", [step for _, step in STAGES])
def test_empty_input_produces_empty_output(spark, folder, step):
    assert step(spark, create_literal_df(spark, [], SCHEMA), folder).count() == 0
