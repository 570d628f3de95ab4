"""Encode texts into the token ids of a byte-level byte-pair vocabulary, and decode ids back into texts.

A text is split into words with the spaces before them, and each different word is merged once in a task. The ranks of
a word's neighbouring pairs are the leaves of a segment tree whose nodes hold the smallest leaf below them, so its root
is the leftmost of the best merges. A merge changes at most three leaves, each in logarithmic time, which keeps words of
millions of characters (a long run of signs, or a text without spaces) affordable. Texts never leave the task that
reads them.

The ids equal those of the ``tokenizers`` library, where a special token that is written out in a text counts as that
token.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain
from typing import Any

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from draftline.llm.labelled import read_table
from draftline.llm.words import Memo

#: The words of byte-level vocabularies.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Children of a node of the segment tree.
SPAN = 16
#: Words whose ids a task remembers.
KNOWN_WORDS = 600_000


@dataclass
class Vocabulary:
    """A vocabulary file: what each token writes, the tokens of single bytes, and the merges by rank."""

    written: list[bytes]
    bytes: list[int]
    ranks: dict[int, int]
    merged: list[int]
    special: dict[str, int]

    @property
    def size(self) -> int:
        return len(self.written)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte: the visible ones for themselves, the others from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``tokenizers`` file; by default byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = json.load(file)
    model, split, added = content["model"], content["pre_tokenizer"] or {}, content["added_tokens"]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    if not plain or content["normalizer"] or model["type"] != "BPE" or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError("the file is no plain byte-level byte-pair vocabulary")
    numbers, byte_of = model["vocab"], byte_characters()
    special = {token["content"]: token["id"] for token in added}
    written = [b""] * (1 + max(*numbers.values(), *special.values()))
    for token, number in numbers.items():
        written[number] = bytes(map(byte_of.__getitem__, token))
    for token, number in special.items():
        written[number] = token.encode()
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
    ranks = {numbers[a] * len(written) + numbers[b]: rank for rank, (a, b) in enumerate(pairs)}
    singles = [numbers[character] for character, _ in sorted(byte_of.items(), key=lambda item: item[1])]
    return Vocabulary(written, singles, ranks, [numbers[a + b] for a, b in pairs], special)


def word_ids(word: str, vocabulary: Vocabulary) -> list[int]:
    """Tokens of one word: its bytes, after merging the leftmost pair of the lowest rank for as long as there is one."""
    ids = [vocabulary.bytes[b] for b in word.encode("utf-8", "replace")]
    n, size, never = len(ids), vocabulary.size, len(vocabulary.merged)
    if n < 2:
        return ids
    rank_of, merged, end = vocabulary.ranks.get, vocabulary.merged, never * n
    # Leaf i stands for the pair that starts at i, as rank * n + i. Those without a merge are at least ``end``.
    leaves = [rank_of(a * size + b, never) * n + i for i, (a, b) in enumerate(zip(ids, ids[1:], strict=False))]
    above = [smallest_below(leaves)]
    while len(above[-1]) > 1:
        above.append(smallest_below(above[-1]))
    root, after, before = above[-1], list(range(1, n + 1)), list(range(-1, n - 1))
    while root[0] < end:
        rank, i = divmod(root[0], n)
        gone = after[i]
        left, right = before[i], after[gone]
        token = ids[i] = merged[rank]
        ids[gone], after[i], leaves[i] = -1, right, end
        if right < n:
            before[right], leaves[gone] = i, end
            leaves[i] = rank_of(token * size + ids[right], never) * n + i
        if left >= 0:
            leaves[left] = rank_of(ids[left] * size + token, never) * n + left
        if above[0] is root:
            root[0] = min(leaves)
        else:
            update(leaves, above, {i, gone, max(left, 0)})
    return [token for token in ids if token >= 0]


def update(nodes: list[int], above: list[list[int]], changed: set[int]) -> None:
    """Carry changed nodes up to the root."""
    for parents in above:
        changed = {at // SPAN for at in changed if at < len(nodes)}
        for at in changed:
            parents[at] = min(nodes[SPAN * at : SPAN * (at + 1)])
        nodes = parents


def smallest_below(nodes: list[int]) -> list[int]:
    return [min(nodes[at : at + SPAN]) for at in range(0, len(nodes), SPAN)]


class Words:
    """Splits a text into its words and special tokens."""

    def __init__(self, special: dict[str, int]):
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.split = regex.compile(WORD).findall
        every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
        # Letters and digits that one Unicode version knows and another doesn't: texts with them are left to the library.
        self.recent = {c for c in regex.findall(r"[\p{L}\p{N}]", every) if unicodedata.category(c) == "Cn"}
        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False)

    def plain(self, text: str) -> list[str]:
        if text.isascii() or self.recent.isdisjoint(text):
            return self.split(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]

    def of(self, text: str | None) -> list[str]:
        if not text:
            return []
        words, at = [], 0
        for found in self.special.finditer(text):
            words += [*self.plain(text[at : found.start()]), found.group()]
            at = found.end()
        return words + self.plain(text[at:] if at else text)


class Codec:
    """Encodes and decodes the texts of one task."""

    def __init__(self, vocabulary: Vocabulary):
        self.written, special = vocabulary.written, vocabulary.special
        self.numerals = list(map(str, range(vocabulary.size)))
        self.words = Words(special)
        # Every place with a special token is split off, so no other word looks like one.
        self.ids = Memo(lambda word: (special[word],) if word in special else tuple(word_ids(word, vocabulary)), KNOWN_WORDS)

    def encode(self, text: str | None) -> list[int]:
        """Token ids; a null or empty text has none."""
        return list(chain.from_iterable(map(self.ids.__getitem__, self.words.of(text))))

    def decode(self, ids: Iterable[int] | None) -> str:
        """The text that ids write; null or no ids give an empty text."""
        return b"".join(map(self.written.__getitem__, () if ids is None else ids)).decode("utf-8", "replace")


def text_function(spark: SparkSession, vocabulary: Vocabulary, returns: str, apply: Callable[[Codec, Any], Any]):
    """``apply`` as a column function, with one codec for all texts of a task."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.pandas_udf(returns)
    def applied(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(shared.value)
        for column in columns:
            yield pd.Series([apply(codec, value) for value in column], dtype=object)

    return applied


def encoded_documents(documents: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """doc_id and token ids of every row of ``documents``; rows that repeat an id stay apart."""
    encode = text_function(documents.sparkSession, vocabulary or load_vocabulary(), "array<int>", lambda codec, text: np.array(codec.encode(text), np.int32))
    return documents.select("doc_id", encode("text").alias("ids"))


def decoded_documents(encoded: DataFrame, vocabulary: Vocabulary | None = None) -> DataFrame:
    """doc_id and text of every row of ids."""
    decode = text_function(encoded.sparkSession, vocabulary or load_vocabulary(), "string", Codec.decode)
    return encoded.select("doc_id", decode("ids").alias("text"))


def round_trip(codec: Codec, text: str | None) -> str:
    """Number of tokens, digest of the ids joined by commas, and digest of the text that they decode to."""
    ids = codec.encode(text)
    listed, decoded = ",".join(map(codec.numerals.__getitem__, ids)), codec.decode(ids)
    return f"{len(ids)} {sha256(listed.encode()).hexdigest()} {sha256(decoded.encode()).hexdigest()}"


def document_tokens(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text that they decode to."""
    check = text_function(spark, load_vocabulary(path), "string", round_trip)
    found = F.split("found", " ")
    return read_table(spark, root, "documents").select("doc_id", check("text").alias("found")).select(
        "doc_id",
        found[0].cast("long").alias("n_tokens"),
        found[1].alias("ids_sha256"),
        found[2].alias("decoded_sha256"),
    )
