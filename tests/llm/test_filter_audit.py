"""The filter audit against a plain count of every order, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from draftline.llm import filter_audit

DOCUMENTS = "doc_id long, text string, lang string, part string, rows long"
LABELS = "doc_id long, quality int, toxic int"


def _made_up_documents():
    rng = random.Random(11)
    wide = " ".join(f"word{i}" for i in range(210))
    texts = [None, "", "few words", wide, wide, wide.upper(), wide + " #", "same " * 300, "SAME " * 300 + "|", "A b\x0bc\x85d " * 90, "long " * 40_000]
    return [(i, rng.choice(texts), rng.choice([None, "", "en", "de"]), "x", 1) for i in range(400)]


def _expected(rows, labels):
    first = {}
    for doc_id, text, *_ in rows:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    counts = Counter()
    shapley = Counter()
    for doc_id, text, lang, *_ in rows:
        text, part = text or "", lang or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        quality, toxic = labels.get(doc_id, (None, None))
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                at = (part, "".join(order), step)
                removed = fails[letter] and not gone
                counts[at, "redundant"] += fails[letter] and gone
                gone = gone or fails[letter]
                counts[at, "kept"] += not gone
                counts[at, "removed"] += removed
                counts[at, "unique_fails"] += fails[letter] and sum(fails.values()) == 1
                counts[at, "good_lost"] += removed and quality == 1
                counts[at, "toxic_lost"] += removed and toxic == 1
                shapley[part, letter] += removed
    parts = {lang or "" for _, _, lang, *_ in rows}
    return {
        (part, "".join(order), step): (*[counts[(part, "".join(order), step), name] for name in filter_audit.COUNTS], shapley[part, order[step - 1]])
        for part in parts
        for order in permutations("ABCDE")
        for step in range(1, 6)
    }


def test_audit_equals_a_plain_count(spark):
    rows = _made_up_documents()
    labels = {i: (random.Random(i).choice([0, 1, None]), i % 3 == 0) for i in range(0, 400, 2)}
    table = spark.createDataFrame(rows, DOCUMENTS).repartition(3)
    known = spark.createDataFrame([(i, q, int(t)) for i, (q, t) in labels.items()], LABELS)
    got = filter_audit.filter_interactions(table, known).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == _expected(rows, labels)
    assert len(got) == 3 * 600
    assert filter_audit.filter_interactions(table.where("false"), known).count() == 0
    unlabelled = filter_audit.filter_interactions(table, known.where("false")).where("good_lost + toxic_lost > 0")
    assert unlabelled.count() == 0


def test_fields_of_large_counts_do_not_overflow():
    most = (1 << 62) - 1
    total = most * filter_audit.packed(1, True, False) + most * filter_audit.packed(0, False, True)
    first = filter_audit.unpacked(total)[0][0]
    assert dict(zip(filter_audit.COUNTS, first.tolist(), strict=True)) == {
        "kept": most, "removed": most, "redundant": 0, "unique_fails": most, "good_lost": most, "toxic_lost": 0,
    }
