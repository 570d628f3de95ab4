"""Training-data operators against brute force, round trips and held-out texts, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from draftline.llm import (
    components,
    embedding_dedup,
    html_text,
    jaccard_join,
    license_scan,
    personal_data,
    quality,
    source_mixing,
    subword_encoding,
    topk_search,
    toxicity,
)

# Made-up texts: nulls, empty and blank ones, copies, near copies, and a long one.
BASE = " ".join(f"word{i % 83} tail{i}" for i in range(60))
TEXTS = [None, "", " \n ", "one", "one two", "One  TWO", BASE, BASE, BASE + " end", "start " + BASE, BASE.replace("tail7 ", "x "), "long " * 30_000, "漢字 é x_.y\t²"]
SCHEMA = "doc_id long, text string, source string, score double, component_id int"


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, [None, "b", "a"][i % 3], 0.5, 1) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _components(ids, linked):
    groups = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    groups[a] = groups[b] = min(groups[a], groups[b])
    return groups


def _shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_jaccard_groups_equal_brute_force(documents, size, percent):
    sets = {i: _shingles(t, size) for i, t in enumerate(TEXTS)}
    want = _components(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0)
    got = jaccard_join.jaccard_groups(documents.withColumnRenamed("doc_id", "id"), size, percent).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert jaccard_join.jaccard_groups(documents.withColumnRenamed("doc_id", "id").where("false")).count() == 0


def test_small_sets_of_frequent_shingles_share_a_key():
    sets = [np.arange(1, n + 1, dtype=np.uint64) << np.uint64(44) for n in (1, 2, 3, 4, 5, 6)]
    classes = np.zeros(1 << jaccard_join.CLASS_BITS, np.int64)
    classes[1:7] = 1000
    for percent in (30, 50, 67, 80):
        keys = [set(jaccard_join.index_keys(s, classes, 0.01, percent).tolist()) for s in sets]
        for a, small in enumerate(sets):
            for b in range(a, len(sets)):
                assert 100 * len(small) < percent * len(sets[b]) or keys[a] & keys[b]


def test_embedding_groups_equal_brute_force_in_many_pieces(spark, monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.14).tolist() for i in range(120)] + [[0.0] * 16, [math.nan] * 16, None, []]
    vectors += [vectors[0], vectors[0], [3 * x for x in vectors[1]]]
    units = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors) if v and np.isfinite(v).all() and any(v)}
    close = {(a, b) for a in units for b in units if a != b and units[a] @ units[b] >= 0.9}
    want = _components(list(range(len(vectors))), lambda a, b: (a, b) in close)
    monkeypatch.setattr(embedding_dedup, "PIECE_ROWS", 10)
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = embedding_dedup.cosine_groups(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (sum(a == i for a, _ in close), want[i]) for i in want}


def test_top_products_equal_brute_force_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "VECTOR_BLOCK", 40)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (150, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = topk_search.top_products(table.where("vec_id % 20 = 0"), table, 5).collect()
    want = set()
    for q in range(0, 150, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        want |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want
    assert topk_search.top_products(table.where("false"), table, 5).count() == 0


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(["a", "b", "c", None])) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mixing.plan_mix(table, shards=4)
    sizes = {i: len(t.split()) for i, t, _ in rows}
    taken = dict.fromkeys("abc", 0) | {None: 0}
    mixed = source_mixing.mix(table, shards=4).collect()
    for row in mixed:
        taken[row.source] += sizes[row.doc_id]
    # The share of one weight at which the capped targets add up to 150 % of all words, found by halving.
    totals = {source: sum(sizes[i] for i, _, s in rows if s == source) for source in taken}
    weights, low, high = {"a": 3, "b": 1, "c": 2, None: 3}, 0.0, 1e6
    for _ in range(100):
        middle = (low + high) / 2
        targets = {source: min(2 * totals[source], weights[source] * middle) for source in totals}
        low, high = (middle, high) if sum(targets.values()) < 1.5 * sum(totals.values()) else (low, middle)
    for row in plan.sources.collect():
        assert row.target == pytest.approx(targets[row.source]) and row.source_size == totals[row.source]
        assert abs(taken[row.source] - row.target) <= 40
    assert sorted(map(str, mixed)) == sorted(map(str, source_mixing.mix(table.repartition(7), shards=4).collect()))
    assert source_mixing.mix(table.where("false")).count() == 0


def test_no_document_is_mixed_in_more_than_twice(spark):
    rows = [(i, " " if i % 2 else "two words", "small" if i < 8 else "large", 5) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    for weights in ((1.0, 1000.0), (1000.0, 1.0)):
        times = source_mixing.mix(table, weights=weights, shards=3).groupBy("doc_id").count()
        assert times.agg(F.max("count")).first()[0] == 2


def test_pieces_equal_the_models_own_and_decode(documents):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in subword_encoding.encoded_documents(documents).collect():
        assert row.ids == model.encode(TEXTS[row.doc_id] or "")
        assert row.restored


def test_personal_data_stays_consistent_in_a_document():
    # The contacts are made up for the test.
    text = "Call +1 (788) 555-0037 or bob@site.example.com, card 4111 1111 1111 1111. Again 7885550037; order 4890111122223333."
    field = personal_data.train_field()
    found = [(personal_data.KINDS[k], text[s:e], base) for s, k, e, base in personal_data.all_spans(text, field)]
    assert found == [
        ("phone", "+1 (788) 555-0037", True),
        ("email", "bob@site.example.com", True),
        ("card", "4111 1111 1111 1111", True),
        ("phone", "7885550037", False),
    ]
    assert personal_data.all_spans(None, field) == personal_data.all_spans("1" * 200_000, field) == []


def test_every_later_mention_of_a_number_is_found():
    # The numbers are made up for the test.
    field = personal_data.train_field()
    for times in (1, 2, 3, 20, 300):
        text = "Call +1 (743) 555-3824 today." + " Then ring 555-3824 again." * times
        assert [text[s:e] for s, _, e, base in personal_data.all_spans(text, field) if not base] == ["555-3824"] * times
    text = "Call +1 (743) 555-3824 today." + " Then order 4890111122223333 again." * 20
    assert len(personal_data.all_spans(text, field)) == 1


def test_contacts_give_way_to_their_kind_in_tables_of_many_rows(spark):
    # The address is made up for the test.
    texts = [None, "", "plain", "write to bob@site.example.com now"] * 400
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.text for r in corpus_pipeline.redact_personal_data(spark, docs, "").collect()}
    assert got == {i: t and t.replace("bob@site.example.com", "[email]") for i, t in enumerate(texts)}


def test_main_text_leaves_out_what_surrounds_the_article():
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=x>Home</a></nav><div class=ad>Buy it now</div>"
        "<article><h1>A  title</h1><p>First &amp; best<br>part of it.<p>Short.</article><div id=comments><p>I liked this article very much</p></div>"
        "<footer>&copy; us</footer>"
    )
    tree = html_text.train_tree()
    assert html_text.extract(page, tree) == "A title First & best part of it. Short."
    assert html_text.extract(None, tree) == html_text.extract("", tree) == ""


@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_keeps_linked_paragraphs_and_short_headings(element):
    def words(name, plain, linked):
        return " ".join([f"{name}{i}" for i in range(plain)] + [f"<a href=x>{name}link{i}</a>" for i in range(linked)])

    parts = ["Ada Lovelace", words("a", 40, 12), "Early life", words("b", 20, 20), "Works", "Notes", words("c", 9, 21), "References", words("d", 4, 8), words("e", 3, 7)]
    body = "".join(f"<h2>{part}</h2>" if part.count(" ") < 2 else f"<p>{part}</p>" for part in parts)
    page = f"<body><ul><li><a href=x>Home</a><li><a href=x>All news</a></ul><{element}>{body}</{element}><p><a href=x>Terms</a></p></body>"
    want = " ".join(re.sub("<[^>]*>", "", part) for part in parts)
    assert html_text.extract(page, html_text.train_tree()) == want


def test_main_text_goes_on_after_many_elements_without_end_tags():
    tree = html_text.train_tree()
    article = "<p>The text goes on after the list<p>and has a second part"
    countries = "<option>Country" * 1000
    assert html_text.extract(f"<select>{countries}</select>{article}", tree) == "The text goes on after the list and has a second part"
    menu = "<li><a href=x>Entry</a>" * 1000
    assert html_text.extract(f"<nav><ul>{menu}</ul></nav>{article}", tree) == "The text goes on after the list and has a second part"
    assert html_text.extract(f"<p class=share>Share this page{article}", tree) == "The text goes on after the list and has a second part"
    table = "<table><tr><td class=ad>Buy this<td>The first cell<tr><td>The second <table><tr><td>inner</table> cell</table>"
    assert html_text.extract(table, tree) == "The first cell The second inner cell"
    deep = html_text.Blocks()
    deep.feed("<div>" * 100_000 + "text" + "</b></div>" * 100_000)
    assert not deep.open


def test_main_text_of_articles_in_named_wrappers():
    tree = html_text.train_tree()
    text = "The text of the page stands here"
    around = "<div class=sidebar>Buy this now</div><div id=comments><article class=comment-body>I liked it</article></div>"
    for wrapper in ("<div class='content has-sidebar'>", "<form>", "<div id=widget><div class=share>"):
        for element in ("<article>", "<main>", "<article class='post ads'>", "<main><div class=nav-wrap><article>"):
            assert html_text.extract(f"{wrapper}<h1>Title</h1>{element}<p>{text}</p></article></div></main>{around}", tree) == f"Title {text}"
    assert html_text.extract(f"<article><p>{text}</p><section class=comments><article>I liked it</article></section></article>", tree) == text
    assert html_text.extract(f"<article><p>{text}</p></article><aside><article>Read this too</article></aside>", tree) == text


# The plain forms, each found leftmost and without overlaps; a match that fails its check is dropped. Numbers are made up.
PLAIN_FORMS = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[ -]", "", m)) <= 19 and personal_data.passes_luhn(re.sub("[ -]", "", m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["4111111111111111", "10.0.0.255", "1.2.3.4.5", "+44 20 7946 0018", "a.b@c-d.ef", "@", "..", ".", "-", " ", "+", "(7", ")", "é", "0", "256", "99", "x"]), max_size=9))
def test_plain_forms_are_found_as_their_patterns_say(parts):
    text = "".join(parts)
    want = [(m.start(), kind, m.end()) for kind, (pattern, passes) in enumerate(PLAIN_FORMS) for m in re.finditer(pattern, text) if passes(m[0])]
    assert personal_data.base_spans(text) == sorted(want)


def test_later_mentions_of_a_number_are_found_whole():
    field = personal_data.train_field()
    for text, found in {
        "Call +44 20 7946 0018 now. Then again 020 7946 0018 or 02079460018, maybe.": ["020 7946 0018", "02079460018"],
        "Dial +1 (743) 555-3824 first, then (743) 555-3824 or 555-3824.": ["(743) 555-3824", "555-3824"],
        "Write (743) 555-3824 or 743 555 3820": [],
    }.items():
        assert [text[s:e] for s, _, e, base in personal_data.all_spans(text, field) if not base] == found


def test_main_text_keeps_named_sections_and_linked_parts_of_an_article():
    tree = html_text.train_tree()
    for start in ("<section id=related-work>", "<section class=social-history>", "<div class='banner-image'>", "<h2><a href=x>", "<ul><li><a href=x>One more part</a><li><a href=x>"):
        page = f"<nav><a href=x>Home</a></nav><article><h1><a href=x>Title</a></h1><p>The first part</p>{start}A part of the text</article><footer>us</footer>"
        middle = "One more part " if "<li>" in start else ""
        assert html_text.extract(page, tree) == f"Title The first part {middle}A part of the text"
    for name in ("related-posts", "newsletter", "share-buttons", "ad-slot-top", "comment-list", "sidebar left", "cookie-notice"):
        assert html_text.extract(f"<article><p>The text of it</p><div class='{name}'><p>Not of the text at all</p></div></article>", tree) == "The text of it"


def test_licenses(spark):
    notices = [None, "", "Some code. Released under the MIT License. More.", "this work is licensed under the gnu general public license version 3", "licensed drivers only"]
    table = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in license_scan.license_notices(table).collect()} == {(2, "MIT"), (3, "GPL-3.0")}


def test_short_and_common_license_notices(spark):
    notices = {
        "All rights reserved.": "All rights reserved",
        "Free text. SPDX-License-Identifier: ISC": "ISC",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published": "LGPL",
        "It is available under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Published under the Eclipse Public License 2.0": "EPL-2.0",
        "Dedicated to all under CC0": "CC0-1.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    table = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.license_notices(table).collect()}
    assert found == set(enumerate(notices.values()))


def test_each_place_has_its_own_best_license(spark):
    exact = "This work is licensed under the GNU General Public License, version 2."
    near = "The work is licensed under the GNU General Public License, version 3."
    texts = [f"{exact} Some words stand between. {near}", f"{near} {exact}", exact]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.license_notices(table).collect()}
    assert found == {(0, "GPL-2.0"), (0, "GPL-3.0"), (1, "GPL-2.0"), (1, "GPL-3.0"), (2, "GPL-2.0")}


def test_classifiers_on_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    for job, label, least in ((toxicity.document_toxicity, "toxic", 0.95), (quality.document_quality, "quality", 0.95)):
        scored = job(spark, f"{data_dir}/sf0.1").where("held_out").join(labels, "doc_id")
        assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
        hits = scored.where(F.col(label) == 1).agg(F.avg("predicted")).first()[0]
        right = scored.where("predicted = 1").agg(F.avg(label)).first()[0]
        assert hits >= 0.8 and right >= 0.9


def test_one_document_of_each_near_copy_group_stays(spark, documents):
    groups = jaccard_join.jaccard_groups(documents.withColumnRenamed("doc_id", "id")).collect()
    docs = documents.withColumn("slot", F.lit(1)).union(spark.createDataFrame([(None, BASE, "a", 0.5, 1, 1)], f"{SCHEMA}, slot int"))
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.id for r in groups if r.id == r.component_id} | {None}
    assert corpus_pipeline.drop_near_copies(spark, docs.where("false"), "").count() == 0


def test_sketches_never_rule_out_similar_sets(spark):
    rng = np.random.default_rng(4)
    rows = []
    for n in (1, 5, 40, 900):
        left = rng.integers(0, 1 << 63, n).astype(np.uint64)
        right = np.concatenate([left[: n - n // 20], rng.integers(0, 1 << 63, n // 25).astype(np.uint64)])
        common = len(np.intersect1d(left, right))
        assert common >= 0.9 * len(np.union1d(left, right))
        rows.append((n, jaccard_join.parity_sketch(left).tolist(), len(right), jaccard_join.parity_sketch(right).tolist()))
    table = spark.createDataFrame(rows, "n long, s array<long>, m long, t array<long>")
    assert table.where(jaccard_join.may_link(*map(F.col, ("n", "s", "m", "t")), 90)).count() == len(rows)


def test_wide_sketches_rule_out_different_long_texts_only(spark):
    rng = np.random.default_rng(5)
    rows = []
    for n in (513, 1020, 5000, 40_000):
        left = rng.integers(0, 1 << 63, n).astype(np.uint64)
        near = np.concatenate([left[: n - n // 25], rng.integers(0, 1 << 63, n // 20).astype(np.uint64)])
        other = rng.integers(0, 1 << 63, n).astype(np.uint64)
        assert len(np.intersect1d(left, near)) >= 0.9 * len(np.union1d(left, near))
        for right, same in ((near, True), (other, False), (left[:100], True)):
            wide = [None if w is None else w.tolist() for w in map(jaccard_join.wide_sketch, (left, right))]
            rows.append((n, wide[0], len(right), wide[1], same))
    table = spark.createDataFrame(rows, "n long, s array<long>, m long, t array<long>, same boolean")
    assert table.where(jaccard_join.may_link_wide(*map(F.col, ("n", "s", "m", "t")), 90) != F.col("same")).count() == 0


def test_components_equal_brute_force_with_hot_and_rare_nodes(spark, monkeypatch):
    rng = random.Random(6)
    links = [(900, i) for i in range(300)] + [(rng.randint(1000, 1400), rng.randint(1000, 1400)) for _ in range(260)]
    links += [(i, i + 1) for i in range(2000, 2060)] + [(5000, 5000), (299, 300)]
    want = {}
    for a, b in links:
        if a != b:
            joined = want.get(a, {a}) | want.get(b, {b})
            want.update(dict.fromkeys(joined, joined))
    monkeypatch.setattr(components, "HOT_PARTS", 20)
    got = components.component_ids(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component_id for r in got} == {i: min(group) for i, group in want.items()}
    assert len(got) == len(want)
