"""Per-stage and end-to-end pipeline tests using injected cases and edge-case rows."""

import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from reviewflow.llm.corpus import SCHEMAS
from reviewflow.llm.queries import PACKING_TOKENIZER
from reviewflow.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    prose,
    make_noisy_documents,
    write_corpus,
)
from tests.support.tables import sorted_rows

ITEM, SHARED = prose(1001, 15), prose(1002, 60)
CLEAN_TEXTS = [
    *EDGE_CASE_TEXTS[:5],
    *EDGE_CASE_TEXTS[6:],
    prose(1003, 200),
    f"{prose(1004, 80)} {SHARED}",
]


def make_toxic_text(seed):
    # Made-up words stand in for toxic terms.
    return f"{prose(seed, 20)} grobnak {prose(seed + 5000, 10)} zwurg grobnak"


# For each stage, the texts it must change, mapped to their expected output (None if dropped).
PLANTED_CASES_BY_STAGE = {
    "toxicity": {make_toxic_text(1005): None},
    "near_duplicates": {CLEAN_TEXTS[-2]: None, CLEAN_TEXTS[-2] + " and more": None},
    "substring_dedup": {f"{SHARED} {prose(1006, 80)}": prose(1006, 80), SHARED: None},
    "decontamination": {f"{prose(1007, 30_000)} {ITEM}": None},
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Corpus with clean texts, injected cases and labelled examples for the toxicity model."""
    texts = dict(
        enumerate(
            [
                *CLEAN_TEXTS,
                *(text for cases in PLANTED_CASES_BY_STAGE.values() for text in cases),
            ]
        )
    )
    examples = {
        n: prose(n, 40) if n % 3 else make_toxic_text(n) for n in range(100, 190)
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=make_documents(spark, texts | examples),
        labels=make_df(
            spark, [(n, None, int(n % 3 == 0)) for n in examples], SCHEMAS["labels"]
        ),
        benchmark=make_df(spark, [(0, ITEM)], SCHEMAS["benchmark"]),
    )


@pytest.mark.parametrize("name", PLANTED_CASES_BY_STAGE)
def test_stage_changes_only_injected_cases(spark, corpus_dir, name):
    docs = make_noisy_documents(spark, [*CLEAN_TEXTS, *PLANTED_CASES_BY_STAGE[name]])
    expected = make_documents(
        spark, [*CLEAN_TEXTS, *filter(None, PLANTED_CASES_BY_STAGE[name].values())]
    )
    if name == "toxicity":
        expected = docs.where(~docs.text.eqNullSafe(make_toxic_text(1005))).select(
            expected.columns
        )
    actual = dict(STAGES)[name](spark, docs, corpus_dir)
    assert actual.dtypes == expected.dtypes
    assert sorted_rows(actual) == sorted_rows(expected)


def test_packing_includes_each_edge_case_document_once(spark, corpus_dir):
    segments = dict(STAGES)["packing"](
        spark, make_noisy_documents(spark, EDGE_CASE_TEXTS), corpus_dir
    )
    first_segments = segments.where("start = 0").select("doc_id")
    assert sorted_rows(first_segments) == [(n,) for n in range(len(EDGE_CASE_TEXTS))]


@pytest.mark.parametrize("name", dict(STAGES))
def test_empty_input_returns_no_rows(spark, corpus_dir, name):
    assert (
        dict(STAGES)[name](spark, make_documents(spark, []), corpus_dir).collect() == []
    )


def test_packed_sequences_match_retained_texts(spark, corpus_dir):
    retained_texts = [
        *CLEAN_TEXTS,
        prose(1006, 80),
        *(prose(n, 40) for n in range(100, 190) if n % 3),
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in retained_texts
    ]
    segments = run(spark, corpus_dir).orderBy("sequence_id", "offset").collect()
    assert [token for segment in segments for token in segment.ids] == sum(expected, [])
