"""Token ids against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from draftline.llm import byte_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = [
    None, "", " ", "a", "They're here,  aren't they?\r\n\t Yes!", "é è 漢字漢字 ١٢٣ ½", "x<|endoftext|> y<|endoftext|><|endo", "\x00\x1c\x85\xa0  b",
    "\U00011de0\U000323b5 new letters", "ab" * 40_000, " " * 30_000 + "end", "same text", "same text", "🙂" * 900,
]


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    library = Tokenizer.from_file(FILE)
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    encoded = byte_tokens.encoded_documents(table).cache()
    ids = {r.doc_id: list(r.ids) for r in encoded.collect()}
    got = {r.doc_id: (ids[r.doc_id], r.text) for r in byte_tokens.decoded_documents(encoded).collect()}
    want = {i: library.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(TEXTS)}
    assert got == {i: (ids, library.decode(ids, skip_special_tokens=False)) for i, ids in want.items()}
    assert byte_tokens.encoded_documents(table.where(F.lit(False))).count() == 0


@pytest.fixture(scope="module")
def loaded():
    vocabulary = byte_tokens.load_vocabulary(FILE)
    return vocabulary, byte_tokens.Words(vocabulary.special), Tokenizer.from_file(FILE)


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("aehinrst' .1é漢\n"), max_size=60))
def test_short_texts_merge_like_the_library(loaded, text):
    vocabulary, words, library = loaded
    assert [i for word in words.of(text) for i in byte_tokens.word_ids(word, vocabulary)] == library.encode(text, add_special_tokens=False).ids


def test_long_words_merge_like_the_library(loaded):
    vocabulary, _, library = loaded
    rng = random.Random(5)
    for _ in range(20):
        word = "".join(rng.choices("etaoinshrdlu", k=3000))
        assert byte_tokens.word_ids(word, vocabulary) == library.encode(word, add_special_tokens=False).ids
