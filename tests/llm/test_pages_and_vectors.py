"""Archives, addresses, toxicity and vectors, on small rows built here.

All pages, addresses and insults are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartshare.llm.edit_distance import within_edits
from chartshare.llm.toxicity import judge_words, lexicon_automaton, plain_text, term_counts, toxicity
from chartshare.llm.url_filter import Rule, judge_urls, split_name
from chartshare.llm.vector_links import linked_vectors
from chartshare.llm.web_archive import read_records, write_archive
from chartshare.session import run_dir
from tests.llm.test_text_operators import edits_between


@pytest.mark.parametrize("limit", [0, 1, 2, 5])
def test_edit_distance_matches_the_full_programme(limit):
    rng = random.Random(limit)
    pairs = []
    for _ in range(600):
        a = "".join(rng.choices("abc", k=rng.randint(0, 14)))
        b = list(a)
        for _ in range(rng.randint(0, limit + 2)):
            at = rng.randint(0, len(b))
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        pairs.append((a.encode(), "".join(b).encode()))
    joined = [a for a, _ in pairs] + [b for _, b in pairs]
    length = np.array([len(x) for x in joined])
    start, n = np.cumsum(length) - length, len(pairs)
    got = within_edits(np.frombuffer(b"".join(joined), np.uint8), start[:n], length[:n], start[n:], length[n:], limit)
    assert got.tolist() == [edits_between(a, b) <= limit for a, b in pairs]


def test_archives_give_back_every_payload(spark):
    version = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n"
    pages = [
        (1, "http://a/", version * 9), (2, None, None), (3, "a\r\nb", "é" * 40_000), (9, "", "same" * 50),
        (4, "", "same" * 50), (-6, "u", "same" * 50), (7, "u", "short"), (8, "u", "short"), (10, "u", "W"), (11, "u", "\r\n"),
    ]
    path = run_dir(spark, "test-archive")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    got = {r.page_id: r for r in read_records(spark, path).collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.intact
        assert (row.record_type, row.refers_to) == (("revisit", -6) if page_id in (4, 9) else ("response", None))


def test_rules_win_by_length_and_names_are_split(spark):
    rules = [Rule("com", "/", "allow"), Rule("bad.com", "/x/", "block")]
    urls = {
        1: "http://Sub.BAD.com/x/1?q", 2: "http://bad.com/y", 3: "https://notbad.com", 4: "no address", 5: None,
        6: "http://other.org/x/3#top", 7: "a://b.com/?http://bad.com/x/",
    }
    pages = [(i, url, "<p>sun flower sun flower</p>") for i, url in urls.items()]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("sub.bad.com", "/x/1", "bad.com/x/", "block")
    assert (got[2].rule, got[2].verdict) == ("com/", "allow")
    assert (got[3].host, got[3].path, got[3].rule) == ("notbad.com", "", None)
    assert [(got[i].host, got[i].path) for i in (4, 5)] == [("", "")] * 2
    assert (got[6].path, got[6].rule) == ("/x/3", None)
    assert got[7].host == "b.com"
    assert all(r.verdict in ("allow", "block") for r in got.values())
    assert split_name("sunflowerzz", {"sun": -2.0, "flower": -2.0}) == ["sun", "flower", "zz"]


def test_automaton_accepts_terms_stems_and_one_edit():
    automaton = lexicon_automaton(["grum"], ["dolt", "nitwit"])
    rng = random.Random(2)
    tried = ["dolt", "dol", "nitwit", "nitwt", "nitwwit", "nutwit", "nitwits", "nwtiit", "grumble", "gru", "grum", ""]
    tried += ["".join(rng.choices("nitw", k=rng.randint(4, 7))) for _ in range(500)]
    raw = [x.encode() for x in tried]
    length = np.array([len(x) for x in raw])
    got = judge_words(automaton, np.frombuffer(b"".join(raw), np.uint8), np.cumsum(length) - length, length)
    want = [
        2 if x in (b"dolt", b"nitwit") or x.startswith(b"grum") else int(edits_between(x, b"nitwit") <= 1) for x in raw
    ]
    assert got.tolist() == want


def test_terms_beside_any_punctuation_and_in_quotations(spark):
    """The sentences are made up for the test."""
    expected = {
        "“nitwit”": (0, 0, 1), "nitwit…": (1, 0, 0), "you—nitwit—": (1, 0, 0), "the nitwit’s hat": (1, 0, 0),
        "a nitvit": (0, 1, 0), 'he said "hello" you nitwit "bye"': (1, 0, 0), 'he said "you nitwit" and left': (0, 0, 1),
        'an open " mark\nnitwit "': (1, 0, 0), "„Du nitwit“, «nitwit»": (0, 0, 2), '"' + "x" * 80 + ' nitwit"': (1, 0, 0),
        'nitwit "': (1, 0, 0), "": (0, 0, 0),
    }
    rows = spark.createDataFrame([(text,) for text in expected], "text string").coalesce(1)
    texts = rows.select("text", plain_text(F.col("text")).alias("plain")).toArrow().combine_chunks()
    counts = term_counts(lexicon_automaton([], ["nitwit"]), texts["plain"].chunk(0))
    assert dict(zip(texts["text"].to_pylist(), map(tuple, counts.tolist()))) == expected


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(600):
        its = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnr')}{rng.choice('aeiou')}" for _ in range(30)]
        toxic = i % 4 == 0
        for _ in range(3 if toxic else 0):
            its[rng.randrange(30)] = rng.choice(["dimwit", "blockhead"])
        rows.append((i, " ".join(its)))
        labels.append((i, int(toxic)))
    rows += [(900, None), (901, ""), (902, "you dimwot, you blokhead")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity(docs, known.where("doc_id % 3 <> 1")).collect()}
    assert all(got[i].predicted == toxic for i, toxic in labels if i % 3 == 1)
    assert got[900].predicted == got[901].predicted == 0
    # The first one still begins with the learned stem, the second is one edit from its word.
    assert (got[902].terms, got[902].misspelled) == (1, 1)
    assert {r.score for r in toxicity(docs, known.limit(0)).collect()} == {0.0}
    assert toxicity(docs.limit(0), known).isEmpty()


def test_misspelled_stems_with_many_endings_are_found(spark):
    endings = ["", "s", "ly", "ish", "ness"]
    rows = [(i, "grumbolt" + endings[i // 2 % 5] if i % 2 else "a fine day") for i in range(400)]
    rows += [(900, "grmbolt"), (901, "gumboltish")]
    known = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    got = {r.doc_id: r.misspelled for r in toxicity(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert (got[900], got[901]) == (1, 1)


def test_every_telling_term_is_learned(spark):
    terms = ["".join(x) + "olt" for x in itertools.product("bcdfghkl", "aeiou", "mnprstvz", "ae")]
    rows = [(i, " ".join(terms if i % 2 else ["w" + term for term in terms])) for i in range(100)]
    rows += [(1000 + i, term) for i, term in enumerate(terms)]
    known = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, toxic int")
    got = toxicity(spark.createDataFrame(rows, "doc_id long, text string"), known).where("doc_id >= 1000").collect()
    assert len(terms) == 640 and {r.terms for r in got} == {1}


@pytest.mark.parametrize("block", [8192, 40])
def test_vector_links_match_all_pairs(spark, block):
    rng = np.random.default_rng(9)
    rows = []
    for _ in range(40):
        base = rng.normal(size=8)
        for _ in range(rng.integers(1, 7)):
            rows.append((base + rng.normal(size=8) * rng.choice([0, 0.1, 0.3])).tolist())
    good = len(rows)
    rows += [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [], [1.0, 2.0]]
    ids = rng.permutation(len(rows)).tolist()
    units = np.array(rows[:good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    component = list(ids)
    for _ in range(good):
        for i in range(good):
            component[i] = min(component[j] for j in np.flatnonzero(near[i]))
    vectors = spark.createDataFrame(list(zip(ids, rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in linked_vectors(vectors, block=block).collect()}
    for i, vec_id in enumerate(ids):
        links = int(near[i].sum()) - 1 if i < good else 0
        assert (got[vec_id].n_links, got[vec_id].component_id) == (links, component[i])
    assert linked_vectors(vectors.limit(0)).isEmpty()
