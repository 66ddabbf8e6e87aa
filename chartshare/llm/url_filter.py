"""Judge page addresses by rules, and by a naive Bayes model where no rule applies.

Host names run words together.  A unigram model of the pages' own words splits them (Viterbi:
the most probable sequence of words), and a multinomial naive Bayes model scores the words of
host and path.  The model learns from the addresses that rules decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartshare.llm.staging import staged

MAX_WORD = 20
# An unknown word of n letters counts as one of probability 1e-9 / 10**n.
_UNKNOWN = math.log(1e-9)


class Rule(NamedTuple):
    """Allow or block a host, with its subdomains, below a path."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matching_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        inside = (F.col("host") == rule.host) | F.endswith(F.col("host"), F.lit("." + rule.host))
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        out = F.when(inside & F.startswith(F.col("path"), F.lit(rule.path)), named).otherwise(out)
    return out


def split_name(name: str, log_probability: dict[str, float]) -> list[str]:
    """The most probable sequence of words that spells ``name``."""
    best, back = [0.0] + [-math.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - MAX_WORD), end):
            score = log_probability.get(name[start:end], _UNKNOWN - (end - start) * math.log(10))
            if best[start] + score > best[end]:
                best[end], back[end] = best[start] + score, start
    words, end = [], len(name)
    while end:
        words.append(name[back[end] : end])
        end = back[end]
    return words[::-1]


def _split_names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [split_name(name, {w["word"]: w["p"] for w in known}) for name, known in zip(batch["name"], batch["known"])]
        yield pd.DataFrame({"name": batch["name"], "words": words})


def split_names(names: DataFrame, pages: DataFrame) -> DataFrame:
    """Split every distinct ``name`` with the word frequencies of the pages' text: (name, words).

    Only words that occur inside a name travel to it, so no dictionary is held whole anywhere.
    """
    # Text outside tags, without the host names that pages mention.
    visible = F.lower(F.regexp_replace("html", r"<[^>]*>|&\w+;|[\w-]+(\.[\w-]+)+", " "))
    words = (
        pages.select(F.explode(F.split(visible, r"[^\p{L}]+")).alias("word"))
        .groupBy("word").agg(F.count("*").alias("n"))
        .where(F.length("word").between(2, MAX_WORD))
    )
    words = staged(words, "page-words")
    total = words.agg(F.sum("n")).first()[0] or 1
    starts = F.sequence(F.lit(1), F.length("name"))
    inside = names.select("name", F.explode(starts).alias("at")).select(
        "name", F.explode(F.transform(F.sequence(F.lit(2), F.lit(MAX_WORD)), lambda n: F.substring("name", F.col("at"), n))).alias("word")
    ).distinct()
    known = inside.join(words, "word").groupBy("name").agg(
        F.collect_list(F.struct("word", F.log(F.col("n") / total).alias("p"))).alias("known")
    )
    none = F.array().cast("array<struct<word:string,p:double>>")
    asked = names.join(known, "name", "left").select("name", F.coalesce("known", none).alias("known"))
    return asked.mapInPandas(_split_names, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every page's address and verdict: (page_id, host, path, rule, verdict, score).

    ``rule`` names the longest rule that fits and is null where the model decides; ``score`` is the
    model's log odds that the address is to be allowed.  An address that is null or has no ``://`` has an
    empty host and path, and the classes' frequencies decide.  Every row returns a row.
    """
    url = F.col("url")
    parsed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    found = parsed.withColumn("hit", _matching_rule(rules))
    # Addresses that differ in numbers only are one case, however many pages have it.
    shape = F.regexp_replace(F.lower("path"), r"\d+", "0")
    found = staged(found.withColumn("shape", shape), "addresses")
    cases = found.groupBy("host", "shape").agg(
        F.count_if(F.col("hit.verdict") == "allow").alias("allowed"), F.count_if(F.col("hit.verdict") == "block").alias("blocked")
    )
    labels = cases.select("host", F.explode(F.split("host", r"[^\p{L}]+")).alias("name")).where("name <> ''").distinct()
    split = split_names(labels.select("name").distinct().where(F.length("name") <= 63), pages)
    hosts = labels.join(split, "name", "left").groupBy("host").agg(
        F.flatten(F.collect_list(F.coalesce("words", F.array("name")))).alias("words")
    )
    in_host = F.transform(F.coalesce("words", F.array().cast("array<string>")), lambda w: F.concat(F.lit("host "), w))
    in_path = F.transform(F.filter(F.split("shape", r"[^\p{L}0]+"), lambda w: w != ""), lambda w: F.concat(F.lit("path "), w))
    cases = staged(cases.join(hosts, "host", "left").withColumn("tokens", F.concat(in_host, in_path)).drop("words"), "cases")

    tokens = cases.select("host", "shape", "allowed", "blocked", F.explode("tokens").alias("token"))
    uses = staged(tokens.groupBy("token").agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b")), "token-uses")
    a, b, kinds = uses.agg(F.coalesce(F.sum("a"), F.lit(0)), F.coalesce(F.sum("b"), F.lit(0)), F.count("*")).first()
    odds = uses.select("token", (F.log((F.col("a") + 1) / (a + kinds)) - F.log((F.col("b") + 1) / (b + kinds))).alias("odds"))
    n_allowed, n_blocked = cases.agg(F.coalesce(F.sum("allowed"), F.lit(0)), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    prior = math.log((n_allowed + 1) / (n_blocked + 1))
    scores = tokens.join(odds, "token").groupBy("host", "shape").agg((F.sum("odds") + prior).alias("score"))
    judged = found.join(scores, ["host", "shape"], "left").withColumn("score", F.coalesce("score", F.lit(prior)))
    by_model = F.when(F.col("score") >= 0, "allow").otherwise("block")
    return judged.select(
        "page_id", "host", "path", "hit.rule", F.coalesce("hit.verdict", by_model).alias("verdict"), "score"
    )
