"""Check fragment encoding against whole-text tokenization, and verify ORC output with PyArrow."""

import json
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from reviewflow.llm.queries import FILE_TOKENIZER, PACKING_TOKENIZER, orc_token_files
from reviewflow.llm.token_files import OrcLayout, read_token_files, write_token_files
from reviewflow.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_rows,
    make_noisy_documents,
    write_corpus,
)
from tests.support.tables import sorted_rows

TRICKY_PARTS = [
    *" \t\n\r\x0b\x1c\x00\x85\xa0\u1680\u2003\u2028\u202f\u3000\u180e\u200b\u0301.,!'aZ7éΣİ。😀",
    "'s",
    "  ",
    "the",
    *"ßς×\u0345",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[FILE_TOKENIZER, PACKING_TOKENIZER])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def tokenize_whole_texts(tokenizer, texts, eos_id=0):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_id]
        for text in texts
    ]


def tokenize_by_fragments(encoder, texts):
    return encoder.encode(pa.array(texts), 0).ids.to_arrow().to_pylist()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TRICKY_PARTS), max_size=30).map("".join), min_size=1
    )
)
def test_fragment_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.cuts_texts
    assert tokenize_by_fragments(encoder, texts) == tokenize_whole_texts(
        tokenizer, texts
    )


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr("reviewflow.llm.tokenizing.MEMORY_BYTES", 20_000)
    for seed in range(6):
        texts = [prose(seed, 400)]
        assert tokenize_by_fragments(encoders[0], texts) == tokenize_whole_texts(
            encoders[1], texts
        )


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(
        Path(resolve_tokenizer_path(FILE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = TextEncoder(json.dumps(config))
    texts = EDGE_CASE_TEXTS[1:]
    assert not encoder.cuts_texts
    expected = tokenize_whole_texts(Tokenizer.from_str(json.dumps(config)), texts)
    assert tokenize_by_fragments(encoder, texts) == expected


@pytest.fixture(scope="module")
def even_id_files(spark, tmp_path_factory):
    """Write two ORC files with many small stripes and only even document IDs."""
    path = tmp_path_factory.mktemp("orc") / "tokens"
    texts = {2 * n: prose(n, 10) for n in range(40_000)}
    layout = OrcLayout(stripe_bytes=2**18, bloom_false_positives=1e-4)
    tokenizer_path = resolve_tokenizer_path(FILE_TOKENIZER)
    write_token_files(
        make_documents(spark, texts),
        str(path),
        tokenizer_path,
        7,
        files=2,
        layout=layout,
    )
    return path, texts


def test_pyarrow_reads_sorted_striped_and_indexed_files(even_id_files):
    path, texts = even_id_files
    files = [orc.ORCFile(file_path) for file_path in sorted(path.glob("*.orc"))]
    assert len(files) == 2
    assert all(file.nstripes > 1 and file.row_index_stride == 1000 for file in files)
    assert all(file.file_version == "0.12" for file in files)
    columns = pa.concat_tables(file.read() for file in files).to_pydict()
    assert columns["doc_id"] == sorted(texts)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(FILE_TOKENIZER))
    assert columns["ids"] == tokenize_whole_texts(tokenizer, texts.values(), 7)


@pytest.mark.parametrize(
    ("doc_id", "found", "scanned"), [(1250, 1, 1000), (1251, 0, 0)]
)
def test_lookup_scans_one_row_group_on_hit_and_none_on_miss(
    spark, even_id_files, doc_id, found, scanned
):
    lookup_df = read_token_files(spark, str(even_id_files[0]), [doc_id])
    assert len(lookup_df.collect()) == found
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == scanned


def expected_index_rows(texts):
    token_ids = tokenize_whole_texts(
        Tokenizer.from_file(resolve_tokenizer_path(FILE_TOKENIZER)), texts.values()
    )
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (
            doc_id,
            offset,
            len(tokens),
            zlib.crc32(struct.pack(f"<{len(tokens)}I", *tokens)),
        )
        for doc_id, offset, tokens in zip(texts, offsets, token_ids)
    ]


def test_sample_index_rows_match_reference(spark, sample_dir):
    texts = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_dir, "documents")
    )
    assert sorted_rows(orc_token_files(spark, sample_dir)) == expected_index_rows(
        dict(texts)
    )


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, prose(0, 500_000)], []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, texts):
    data_dir = write_corpus(tmp_path, documents=make_noisy_documents(spark, texts))
    expected = expected_index_rows(dict(enumerate(texts)))
    assert sorted_rows(orc_token_files(spark, data_dir)) == expected
