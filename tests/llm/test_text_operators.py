"""Text operators against plain versions of the same rules, on small rows built here.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from chartshare.llm import near_duplicates as near_duplicates_module
from chartshare.llm.contamination import contaminated
from chartshare.llm.languages import identify_languages
from chartshare.llm.line_dedup import deduplicate_lines
from chartshare.llm.near_duplicates import near_duplicates
from chartshare.llm.passages import remove_repeated_passages
from chartshare.llm.piece_encoding import decoded, encoded

SCHEMA = "doc_id long, text string"


def edits_between(a: str, b: str) -> int:
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def words(rng: random.Random, n: int, kinds: int = 2000) -> list[str]:
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, one very long and some repeated texts, and a column with a clashing name."""
    rng = random.Random(7)
    long = " ".join(words(rng, 60_000))
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (6, long), (7, long), (8, "a\n\nb"), (8, "a\n\nb")]
    clashing = {name: F.lit(0) for name in ("id", "_row", "_gone", "_read", "_spaced", "_ids", "key", "doc", "lines", "gone", "hash")}
    return spark.createDataFrame(rows, SCHEMA).withColumn("score", F.lit("kept")).withColumns(clashing)


def test_lines_go_when_an_earlier_one_is_within_two_edits(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(18, 40))) for _ in range(20)]
    rows = []
    for doc_id in range(40):
        lines = []
        for _ in range(rng.randint(0, 4)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = rng.choice(["", "z", "é"])
            lines.append("".join(line))
        rows.append((doc_id, "\n".join(lines)))
    got = {r.doc_id: r for r in deduplicate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    seen: list[tuple[int, str]] = []
    for doc_id, text in rows:
        kept, origins = [], set()
        for line in text.split("\n"):
            same = [
                d for d, s in seen
                if line.strip() and (s == line or (min(len(s.encode()), len(line.encode())) >= 24 and edits_between(s, line) <= 2))
            ]
            if line.strip():
                seen.append((doc_id, line))
            if same:
                origins.add(same[0])
            else:
                kept.append(line)
        assert got[doc_id].text == "\n".join(kept)
        assert set(got[doc_id].seen_in) == origins


def test_the_earliest_of_many_similar_lines_is_found(spark):
    """Lines around one base differ in up to four characters, so that not all of them are alike in pairs."""
    rng = random.Random(23)
    base = "the quick brown fox jumps over it"
    lines = []
    for _ in range(300):
        line = list(base)
        for at in rng.sample(range(len(line)), 2):
            line[at] = rng.choice("0123456789")
        lines.append("".join(line))
    got = {r.doc_id: r for r in deduplicate_lines(spark.createDataFrame(list(enumerate(lines)), SCHEMA)).collect()}
    for i, line in enumerate(lines):
        earlier = [j for j in range(i) if edits_between(lines[j], line) <= 2][:1]
        assert got[i].seen_in == earlier and got[i].n_removed == len(earlier)


def test_edits_are_counted_in_characters(spark):
    pairs = [
        ("Les élèves préfèrent la forêt", "Les eleves préfèrent la forêt"),
        ("今天的天气非常好我们去公园散步", "今天的天气真非常好我们去公园里散步"),
        ("Send the 😀 letter to them today", "Send the 😎 letter to them today"),
    ]
    rows = [(i, line) for i, line in enumerate(line for pair in pairs for line in pair)]
    got = {r.doc_id: r.n_removed for r in deduplicate_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[i] for i in range(6)] == [0, 1] * 3


def test_passages_go_when_a_smaller_id_has_their_windows(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("abc") if rng.random() < 0.2 else "x" for _ in range(rng.randint(0, 60)))) for i in range(150)]
    rows[5], rows[6] = (5, None), (6, "  lead\v" + rows[9][1] + " \n")
    first, found = {}, {}
    for doc_id, text in rows:
        found[doc_id] = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for i in range(len(found[doc_id]) - 12):
            first.setdefault(tuple(found[doc_id][i : i + 13]), doc_id)
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    for doc_id, its in found.items():
        gone = {
            j for i in range(len(its) - 12) if first[tuple(its[i : i + 13])] < doc_id for j in range(i, i + 13)
        }
        kept = " ".join(w for i, w in enumerate(its) if i not in gone).encode()
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(its), len(gone))
        assert got[doc_id].kept_sha256 == hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("block", [2048, 7])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", block)
    rng = random.Random(11)
    rows, sets = [], []
    for group in range(12):
        base = words(rng, 120)
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 4, 30])):
                copy[rng.randrange(len(copy))] = "new"
            rows.append((len(rows) * 3, " ".join(copy)))
            sets.append({tuple(copy[i : i + 5]) for i in range(len(copy) - 4)})
    # A family around a text that is missing: some of its members are similar to each other, others not.
    base = words(rng, 120)
    for _ in range(40):
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(1, 3)):
            copy[at] = f"new{rng.random()}"
        rows.append((len(rows) * 3, " ".join(copy)))
        sets.append({tuple(copy[i : i + 5]) for i in range(len(copy) - 4)})
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if len(a & b) >= 0.8 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [got[d].class_id for d, _ in rows] == [3 * x for x in label]
    assert all(r.kept == (r.doc_id == r.class_id) for r in got.values())


def test_benchmark_items_are_found_in_long_documents(spark):
    rng = random.Random(13)
    items = [(i, " ".join(words(rng, n))) for i, n in enumerate([3, 6, 8, 12, 25, 60, 200])]
    rows = []
    for doc_id in range(40):
        its = words(rng, 1500)
        if doc_id % 2:
            item = items[doc_id % 7][1].split()
            if doc_id % 3 == 0:
                item[len(item) // 2] = "changed"
            its[700:700] = [w.upper() + "," for w in item]
        rows.append((doc_id, " ".join(its)))

    def pieces(text):
        its = re.findall(r"\w+", text.lower())
        return {tuple(its[i : i + 5]) for i in range(len(its) - 4)}

    def holds(text, item):
        if pieces(item):
            return len(pieces(item) & pieces(text)) >= 0.8 * len(pieces(item))
        spelled = [" ".join(["", *re.findall(r"\w+", x.lower()), ""]) for x in (item, text)]
        return bool(spelled[0].strip()) and spelled[0] in spelled[1]

    want = {(d, i) for d, text in rows for i, item in items if holds(text, item)}
    benchmark = spark.createDataFrame(items, "item_id long, text string").select(F.lit("first").alias("task"), "*")
    tables = spark.createDataFrame(rows, SCHEMA), benchmark
    assert len(want) > 10
    for size in (50_000, 2):
        found = {(r.doc_id, r.item_id) for r in contaminated(*tables, items_per_pass=size).collect()}
        assert found <= want and len(want - found) <= 1


def test_short_benchmark_items_are_found_by_their_words(spark):
    items = [(1, "Blue moon rises"), (2, "rises blue"), (3, "東京都"), (4, "..."), (5, "a b c d e")]
    rows = [(1, "the blue, moon: RISES"), (2, "blue moon; it rises"), (3, "東京都 a b c d"), (4, None), (5, "blue"), (6, "moon")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(1, 1, 1.0), (3, 3, 1.0)]


def test_pieces_spell_every_text_again(spark):
    texts = ["Hello  world", "", " leading", "tab\tand\r\nline", "▁ naïve 日本語 \U0001f600́", "x" * 5000, None]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("piece_ids", F.lit("old"))
    got = {r.doc_id: r for r in decoded(encoded(rows)).collect()}
    assert [got[i].decoded for i in range(len(texts))] == texts
    assert got[6].piece_ids is None


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(17)
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["eau", "oi", "que"]}
    rows = []
    for i in range(240):
        lang = sorted(sounds)[i % 3]
        rows.append((i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(12)), lang))
    rows += [(900, None, "aa"), (901, "12 ... 34", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows, SCHEMA + ", lang string")
    got = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 120")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[120:240])
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values())


def test_odd_and_empty_tables(spark, odd_docs):
    """Every operator returns its defined result for odd rows, and nothing for no rows."""
    benchmark = spark.createDataFrame([(1, None), (2, ""), (3, "one two")], "item_id long, text string")
    none = odd_docs.limit(0)
    assert deduplicate_lines(odd_docs).where("doc_id = 7").first().text == ""
    assert deduplicate_lines(odd_docs).where("doc_id = 8").count() == 2
    assert deduplicate_lines(odd_docs).where("_row = 0 and gone = 0 and score = 'kept'").count() == 9
    assert deduplicate_lines(odd_docs).where("doc_id = 3").first().text == " \n\t "
    classes = {r.doc_id: r.class_id for r in near_duplicates(odd_docs).collect()}
    assert classes == {1: 1, 2: 2, 3: 3, 4: 4, 5: 4, 6: 6, 7: 6, 8: 8}
    removed = {r.doc_id: r.n_removed for r in remove_repeated_passages(odd_docs).collect()}
    assert removed[7] == 60_000 and not removed[6] and not removed[1]
    assert contaminated(odd_docs, benchmark).isEmpty()
    assert decoded(encoded(odd_docs)).where("score = 'kept' and _ids = 0").count() == 9
    found = identify_languages(odd_docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in found.collect()} == {"und"}
    for result in (
        deduplicate_lines(none), near_duplicates(none), remove_repeated_passages(none),
        contaminated(none, benchmark), decoded(encoded(none)), identify_languages(none.withColumn("lang", F.lit("x"))),
    ):
        assert result.isEmpty()
