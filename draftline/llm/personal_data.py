"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Patterns find the plain forms. A skip-chain conditional random field then labels every token that holds a digit or
an ``@``: neighbouring tokens share potentials, and so do distant tokens of the same document whose digits or local
parts agree, also when a number is spread over several tokens. Loopy message passing makes their labels consistent, so
a second mention that lost its plus sign, its spaces or its domain is found through the first. Spans of the patterns
always stay; the field only adds spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftline.llm.labelled import read_table
from draftline.llm.words import in_chunks

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:long,end:long,base:boolean>>"

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried at its first digit only: later ones would fail alike.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"\S+")
EVIDENCE = re.compile(r"[0-9@]")
#: Digits at the end of a number that tell it from others, and those of the longest one.
LAST_DIGITS = 7
LONGEST_NUMBER = 19
LOCAL_CHARACTERS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses. Every ``@`` is tried once with the run of local-part characters before it."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARACTERS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = max(done, at)
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every plain form in code points, ordered by start and then kind."""
    spans = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    if EVIDENCE.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
                spans.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text) if "+" in text else ():
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


# Made-up lines that teach the field what tokens of each kind look like and what surrounds them. The first character
# of a marked token names its kind (e-mail, IP, card, phone); unmarked tokens are none.
TRAINING_LINES = (
    "write to «eanna.lind@post.example.org or call «p+1 «p(212) «p555-0101 before 10 am",
    "mail «ebob@site.example.com bob2 sold 12 units for 300 in 2019",
    "host «i10.0.0.1 answered 200 after 35 ms, version 2.14.1 build 7781",
    "server «i192.168.4.20 and «i172.16.0.9 at 14:30 on 2021-03-04",
    "card «c4111111111111111 expires 04/27 order 99120034",
    "paid with «c5500 «c0000 «c0000 «c0004 total 18.50 ref 20394857",
    "phone «p+44 «p20 «p7946 «p0018 room 12 floor 3",
    "ring «p+49301234567 or write «einfo@firm.example.net for page 45",
    "order 4000123412341234 holds 16 items, article 7100234916554344 none",
    "in 1998 there were 1,204 people, 3.5 percent of 34000 and 17 of 21",
    "user@home likes @handle and 50@60 at 7pm on 12.03.2004",
    "token 0c497b5014f705c0be648d68b816f88c209136eb or sha 9f14a7029c8514df",
    "isbn 978-3-16-148410-0 page 210 chapter 4 section 4.2.1",
    "the score was 3-2 in 1974 and 555 seats were sold, 0102 left",
    "«p+1 «p(312) «p555-0147 is new, the old «p555-0147 still rings and so does «p3125550147",
    "«p+44 «p20 «p7946 «p0021 or from inside «p79460021 , also «p02079460021",
    "«p+12125550163 is home, write «p2125550163 or «p5550163 at home",
    "Call «p+1 «p(415) «p555-0126 today. Then ring «p555-0126 again, or «p555-0126 later",
    "reach us on «p+1 «p(646) «p555-0188 or just «p555-0188 from town",
    "dial «p+1 «p(503) «p555-0174 first and «p555-0174 after six",
    "parts 555-0199 and 555-0142 and 5550181 fit 3125550111 and 2079460055",
    "lots 3015550191 and 79460099 and 555-0155 were sold",
    "«eann.li@post.example.org is «eann.li@post inside and «eann.li@example too",
    "teams red@home and blue@away and green@park played",
    "card «c4012888888881881 again «c4012888888881881 and no 4012888888881880",
)


def traits(tokens: list[str]) -> np.ndarray:
    """What the field sees of each token by itself."""
    rows = []
    for token in tokens:
        digits = "".join(c for c in token if "0" <= c <= "9")
        bare = token.strip(".,;:!?\"'")
        rows.append(
            (
                1.0,
                "@" in token,
                "@" in token and "." in bare.rpartition("@")[2],
                bare.count(".") == 3 and bare.replace(".", "").isdigit(),
                token.startswith("+"),
                12 <= len(digits) <= 19 and passes_luhn(digits),
                len(digits) <= 2,
                len(digits) in (3, 4),
                5 <= len(digits) <= 8,
                9 <= len(digits) <= 11,
                len(digits) > 11,
                any(c.isalpha() for c in bare),
                token.startswith("("),
            )
        )
    return np.array(rows, float).reshape(len(rows), -1)


def digits_of(token: str) -> str:
    return "".join(c for c in token if "0" <= c <= "9")


def number_runs(tokens: list[str], places: list[int]) -> list[list[int]]:
    """Neighbouring tokens that may write one number together.

    A run ends before a plus sign, and after punctuation, a word or a token that is long enough to be a number itself.
    """
    runs: list[list[int]] = []
    open_until = -1
    for i, token in enumerate(tokens):
        worded = "@" in token or any(c.isalpha() for c in token)
        if runs and places[i] == open_until and not worded and token[0] != "+":
            runs[-1].append(i)
        else:
            runs.append([i])
        ends = worded or token[-1] in ".,;:!?" or len(digits_of(token)) >= LAST_DIGITS
        open_until = -1 if ends else places[i] + 1
    return runs


def mention_keys(tokens: list[str], runs: list[list[int]]) -> list[str]:
    """What a token shares with other mentions of the same data, or an empty text.

    For addresses it is the local part. For numbers it is the last seven digits of the run and the number of digits
    after the token, so "+44 20 7946 0018" and "020 7946 0018" agree token by token.
    """
    keys = [token.partition("@")[0].lower() if "@" in token else "" for token in tokens]
    for run in runs:
        last = "".join(digits_of(tokens[i]) for i in run[-LAST_DIGITS:])[-LAST_DIGITS:]
        after = 0
        for i in reversed(run if len(last) == LAST_DIGITS and not keys[run[0]] else []):
            if after > LONGEST_NUMBER:
                break
            keys[i] = f"{last}:{after}"
            after += len(digits_of(tokens[i]))
    return keys


def links(tokens: list[str], places: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring tokens, and pairs of distant ones that mention the same.

    Each mention is paired with the next one only, so the number of pairs grows with the tokens, however often one
    repeats.
    """
    near = [(i, i + 1) for i in range(len(places) - 1) if places[i + 1] == places[i] + 1]
    last: dict[str, int] = {}
    far = []
    for i, key in enumerate(mention_keys(tokens, number_runs(tokens, places))):
        if key:
            if key in last:
                far.append((last[key], i))
            last[key] = i
    return np.array(near, int).reshape(-1, 2), np.array(far, int).reshape(-1, 2)


def through_hubs(far: np.ndarray, n_tokens: int) -> tuple[np.ndarray, int]:
    """Pairs of a hub and a token in place of chains of more than two mentions, and the number of hubs.

    Each mention is then two steps from any other, however many there are. Hubs are numbered after the tokens.
    """
    heads: dict[int, int] = {}
    chains: dict[int, list[int]] = {}
    for a, b in far.tolist():
        heads[b] = heads.get(a, a)
        chains.setdefault(heads[b], [heads[b]]).append(b)
    pairs, hubs = [], 0
    for chain in chains.values():
        if len(chain) == 2:
            pairs.append((chain[0], chain[1]))
        else:
            pairs += [(n_tokens + hubs, i) for i in chain]
            hubs += 1
    return np.array(pairs, int).reshape(-1, 2), hubs


@dataclass
class SkipChainField:
    """``unary``: traits by label; ``near`` and ``far``: label by label potentials of the two kinds of pairs."""

    unary: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def beliefs(self, seen: np.ndarray, near: np.ndarray, far: np.ndarray, known: np.ndarray, rounds: int = 8) -> np.ndarray:
        """Label probabilities of every token after loopy sum-product message passing with damping.

        ``known`` holds a label for tokens that a pattern has settled and -1 for the others.
        """
        far, hubs = through_hubs(far, len(seen))
        own = np.concatenate([seen @ self.unary, np.zeros((hubs, self.unary.shape[1]))])
        known = np.concatenate([known, np.full(hubs, -1)])
        # A hub takes the label that a pattern has settled at one of its mentions.
        at_hub = far[far[:, 0] >= len(seen)]
        np.maximum.at(known, at_hub[:, 0], known[at_hub[:, 1]])
        own[known >= 0] = -np.inf
        own[known >= 0, known[known >= 0]] = 0.0
        ends = np.concatenate([near, near[:, ::-1], far, far[:, ::-1]])
        half = len(near), len(far)
        back = np.concatenate([np.arange(half[0]) + half[0], np.arange(half[0]), np.arange(half[1]) + 2 * half[0] + half[1], np.arange(half[1]) + 2 * half[0]])
        tables = np.concatenate([np.repeat(t[None], n, 0) for t, n in ((self.near, half[0]), (self.near.T, half[0]), (self.far, half[1]), (self.far.T, half[1]))])
        messages = np.zeros((len(ends), own.shape[1]))
        total = own
        for _ in range(rounds if len(ends) else 0):
            out = (total[ends[:, 0]] - messages[back])[:, :, None] + tables
            new = np.logaddexp.reduce(out, axis=1)
            messages = 0.5 * messages + 0.5 * (new - new.max(1)[:, None])
            total = own + np.stack([np.bincount(ends[:, 1], m, len(own)) for m in messages.T], 1)
        p = np.exp(total - total.max(1)[:, None])[: len(seen)]
        return p / p.sum(1)[:, None]


def train_field(lines: tuple[str, ...] = TRAINING_LINES, steps: int = 1500, rate: float = 0.5) -> SkipChainField:
    """Pseudo-likelihood training: each token's label given its traits and the labels of the tokens it is paired with.

    Every line counts twice over, as a document that repeats it, so that the potentials of distant pairs are learnt.
    """
    seen, near, far, truth = [], [], [], []
    for line in lines:
        words = (line + " / " + line).split()
        at = [i for i, w in enumerate(words) if EVIDENCE.search(w)]
        tokens = [words[i][2:] if words[i][0] == "«" else words[i] for i in at]
        pairs = links(tokens, at)
        offset = len(truth)
        near.append(pairs[0] + offset)
        far.append(pairs[1] + offset)
        seen.append(traits(tokens))
        truth += ["eicp".index(words[i][1]) + 1 if words[i][0] == "«" else 0 for i in at]
    x, near, far, y = np.concatenate(seen), np.concatenate(near), np.concatenate(far), np.eye(5)[truth]
    field = SkipChainField(np.zeros((x.shape[1], 5)), np.zeros((5, 5)), np.zeros((5, 5)))
    for _ in range(steps):
        score = x @ field.unary
        for pairs, table in ((near, field.near), (far, field.far)):
            np.add.at(score, pairs[:, 1], y[pairs[:, 0]] @ table)
            np.add.at(score, pairs[:, 0], y[pairs[:, 1]] @ table.T)
        p = np.exp(score - score.max(1)[:, None])
        error = y - p / p.sum(1)[:, None]
        field.unary += rate * (x.T @ error / len(x) - 1e-3 * field.unary)
        for pairs, table in ((near, field.near), (far, field.far)):
            both = y[pairs[:, 0]].T @ error[pairs[:, 1]] + error[pairs[:, 0]].T @ y[pairs[:, 1]]
            table += rate * (both / len(x) - 1e-3 * table)
    return field


def added_spans(text: str, base: list[tuple[int, int, int]], field: SkipChainField, surely: float = 0.9) -> list[tuple[int, int, int]]:
    """Spans of tokens outside the patterns' that the field labels with at least ``surely``."""
    tokens, places, where = [], [], []
    for place, m in enumerate(TOKEN.finditer(text)):
        if EVIDENCE.search(m[0]):
            tokens.append(m[0])
            places.append(place)
            where.append((m.start(), m.end()))
    if len(tokens) < 2:
        return []
    near, far = links(tokens, places)
    if not len(far):
        return []
    starts, ends = np.array(where).T
    known = np.full(len(tokens), -1)
    for start, kind, end in base:
        known[np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)] = kind + 1
    belief = field.beliefs(traits(tokens), near, far, known)
    paired = np.isin(np.arange(len(tokens)), far) & (known < 0) & (belief[:, 1:].max(1) >= surely)
    labels, spans = belief[:, 1:].argmax(1), []
    for run in number_runs(tokens, places):
        for label, same in groupby(run, lambda i: int(labels[i]) if paired[i] else -1):
            mention = list(same)
            if label >= 0:
                start, end = trimmed(text, where[mention[0]][0], where[mention[-1]][1])
                spans.append((start, label, end))
    return spans


def trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """Leave out the signs around a mention, but not a bracket whose other half is in it."""
    while end > start and (text[end - 1] in ".,;:!?\"'[]<>" or (text[end - 1] == ")" and "(" not in text[start:end])):
        end -= 1
    while start < end and (text[start] in ".,;:!?\"'[]<>" or (text[start] == "(" and ")" not in text[start:end])):
        start += 1
    return start, end


def all_spans(text: str | None, field: SkipChainField) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, base) of the patterns' spans and the added ones; none for a null or empty text."""
    if not text or not EVIDENCE.search(text):
        return []
    base = base_spans(text)
    more = added_spans(text, base, field)
    return sorted([(*span, True) for span in base] + [(*span, False) for span in more])


def personal_data(text: Column, field: SkipChainField) -> Column:
    """Spans (kind, start, end, base) of a text in code points, the end exclusive, ordered by start and then kind."""

    @F.pandas_udf(SPAN_TYPE)
    def find(column: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"kind": KINDS[k], "start": s, "end": e, "base": b} for s, k, e, b in all_spans(t, field)] for t in column], dtype=object
        )

    return find(text)


def redacted(text: Column, field: SkipChainField) -> Column:
    """The text with every span replaced by its kind in brackets; texts without personal data stay as they are."""

    @F.pandas_udf("string")
    def replace(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in in_chunks(columns):
            yield pd.Series([redact(t, all_spans(t, field)) for t in column], dtype=object)

    return replace(text)


def redact(text: str | None, spans: list[tuple[int, int, int, bool]]) -> str | None:
    if not spans:
        return text
    parts, done = [], 0
    for start, kind, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a hash of the patterns' spans, and all spans as text."""
    found = read_table(spark, root, "documents").select("doc_id", personal_data(F.col("text"), train_field()).alias("found"))
    base = F.filter("found", lambda s: s["base"])
    counts = [(F.size(base) - F.size(F.array_remove(F.transform(base, lambda s: s["kind"]), kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
