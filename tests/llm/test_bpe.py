"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import bpe
from reelrank.llm.batches import expand_lists, to_lists
from reelrank.llm.bpe_model import BpeModel
from reelrank.llm.transducer import Transducer, compile_transducer
from tests.llm.support import make_documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'S",
    "'ll",
    "aaaa",
    " ",
    "́",
    "Σ",
    "ß",
    "½",
    "!!",
]


def lookup_token_ids(entries, words):
    known_mask, matches = Transducer(compile_transducer(entries)).look_up(
        pa.array(words, pa.string())
    )
    ids = iter(to_lists(*matches).to_pylist())
    return [next(ids) if is_known else None for is_known in known_mask]


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 3), max_size=4)
    ),
    st.lists(st.text("abé", max_size=5)),
)
def test_transducer_lookup_matches_source_entries(entries, extra_words):
    words = [*entries, *extra_words]
    encoded = {word.encode(): ids for word, ids in entries.items()}
    assert lookup_token_ids(encoded, words) == [entries.get(word) for word in words]


def test_transducer_shares_suffix_states():
    stems = [b"walk", b"jump", b"sing"]
    suffixes = [b"ing", b"er"]
    entries = {
        stem + suffix: [stem_index, 10 + suffix_index]
        for stem_index, stem in enumerate(stems)
        for suffix_index, suffix in enumerate(suffixes)
    }
    assert (
        Transducer(compile_transducer(entries)).n_arcs
        == len(b"".join(stems + suffixes)) + 1
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.text(max_size=9) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_split_and_merge_match_reference_tokenizer(model, tokenizer, texts):
    words, words_by_text = model.split(pa.array(texts))
    ids = to_lists(*expand_lists(words_by_text, model.merge(words))).to_pylist()
    assert ids == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("max_words", [None, 40])
def test_round_trip_with_and_without_lexicon(spark, model, tokenizer, max_words):
    rows = [
        (1, generate_text(1, 100_000)),
        *[(2, "It's 12.5<|startoftext|>, isn't IT?")] * 2,
        (None, " ".join(f"a{chr(code)}B {chr(code)}" for code in range(0x300))),
        *make_edge_case_rows(10),
    ]
    documents = make_documents(spark, rows)
    lexicon = max_words and bpe.compile_lexicon(documents, model, max_words=max_words)
    encoded = bpe.encode(documents, model, lexicon)

    def reference_round_trip(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return len(ids), np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, False)

    expected = [(doc_id, *reference_round_trip(text)) for doc_id, text in rows]
    assert_rows_equal(bpe.decode(encoded, model), expected)
    assert_rows_equal(bpe.round_trip(documents, model, lexicon), expected)


def test_lexicon_contains_most_frequent_words(spark, model, tmp_path):
    documents = make_documents(spark, [(1, "Cat dog, cat"), (2, "bird DOG cat")])
    lexicon = bpe.compile_lexicon(
        documents, model, str(tmp_path / "words.fst"), max_words=2
    )
    known_mask, _ = bpe.open_lexicon(lexicon).look_up(
        pa.array(["cat", "dog", "bird", ",", "ca"])
    )
    assert known_mask.tolist() == [True, True, False, False, False]


def test_empty_input(spark, model):
    documents = make_documents(spark, [])
    assert (
        bpe.encode(documents, model, bpe.compile_lexicon(documents, model)).count() == 0
    )


def test_rejects_vocabulary_without_end_of_word_suffix():
    with pytest.raises(ValueError, match="word ends"):
        BpeModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
