"""Exact copies, phrases and ranked search against brute-force versions on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import phrases, ranking
from starloom.llm.copies import Copies
from starloom.llm.ranking import Index
from starloom.llm.words import hash_memo, word_hashes

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
# columns named like those that the operators add
SCHEMA = "doc_id bigint, text string, lang string, n bigint, rank string, score string, key string, digest string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, other white space, null and empty texts, a long text, null languages, a repeated row."""
    draw = random.Random(11)
    words = ["the", "of", "The", "Énd", "it's", "x9", "ſ", "—", "a\x1fb", "no.", "well,", "red", "stone"] + [f"w{i}" for i in range(12)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(60)]
    texts += [texts[0]] * 9 + [texts[1].replace(" ", "\n\t"), "", None, " \t\n\x0b", "", "one", " ".join(["tail end"] * 4000)]
    found = [(i, t, [None, "en", "fr"][i % 3], 7, "a", "b", "c", "d") for i, t in enumerate(texts)]
    return [*found, found[3], found[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("frequent", [4096, 2])
def test_copies_keep_the_smallest_id_of_equal_texts(spark, docs, rows, frequent):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(key)
    copies = Copies(docs, frequent=frequent)
    found = copies.groups().collect()
    assert Counter((r.doc_id, r.text_sha256) for r in found) == Counter((k, d) for d, keys in groups.items() for k in keys)
    assert all((r.keep_id, r.group_size) == (min(groups[r.text_sha256]), len(groups[r.text_sha256])) for r in found)
    assert sorted(r.doc_id for r in found if r.kept) == sorted(map(min, groups.values()))
    kept = copies.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(map(min, groups.values()))


def test_copies_of_an_empty_table_and_without_ids(spark, docs):
    assert Copies(docs.limit(0)).groups().count() == 0
    some = spark.createDataFrame([(None, "a b"), (4, "a  b"), (None, "c"), (None, "c")], "doc_id int, text string")
    found = sorted((r.text_sha256, r.keep_id, r.doc_id, r.kept) for r in Copies(some).groups().where("keep_id = 4 AND doc_id = 4").collect())
    assert [r[1:] for r in found] == [(4, 4, True)]
    assert Copies(some).groups().where("kept").count() == Copies(some).keep_one(some).count() == 2


def expected_phrases(rows, least, most):
    counts, totals, out = defaultdict(Counter), Counter(), set()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, often in counts.items():
        triples = [(p, a) for p, a in often.items() if len(p) == 3 and a >= least]
        within = {part for p, a in triples for part in (p[:2], p[1:]) if 100 * a >= 50 * often[part]}
        ranked = []
        for p, a in often.items():
            if len(p) > 1 and a >= least and p not in within:
                score, k = min((10**6 * a * a // (often[p[:k]] * often[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), often[p[:k]], often[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


@pytest.mark.parametrize("budget", [phrases.BUDGET, 300])
def test_phrases_equal_exact_counts(docs, rows, budget):
    """With the small budget frequent words' suffixes are spread over many groups, and the long text is cut."""
    expected = expected_phrases(rows, 4, 25)
    assert {row[2].count(" ") for row in expected} == {1, 2}
    assert {tuple(r) for r in phrases.collocations(docs, 4, 25, budget=budget).collect()} == expected


def test_phrases_of_an_empty_table_and_of_counts_beyond_64_bits(spark, docs):
    assert phrases.collocations(docs.limit(0)).count() == 0
    n, left, right = 3 * 10**12 + 7, 4 * 10**12 + 1, 5 * 10**12 + 3
    row = spark.createDataFrame([(n, left, right)], "n bigint, one_n bigint, two_n bigint")
    assert row.select(phrases._cuts(("one_n", "two_n"))).first().cut.score == 10**6 * n * n // (left * right)


def expected_ranking(rows, items, most):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(key, Counter(term.findall((text or "").translate(LOWER)))) for key, text, *_ in rows]
    held = [(key, found) for key, found in held if found]
    docs, words = len(held), sum(found.total() for _, found in held)
    holding = Counter(t for _, found in held for t in found)
    out = []
    for item, text in items:
        scores = []
        for key, found in held:
            norm = 50 + 50 * found.total() * docs // words
            asked = set(term.findall((text or "").translate(LOWER))) & set(found)
            score = sum(
                math.floor(1000 * math.log((2 * docs + 2) / (2 * holding[t] + 1))) * (10**9 * found[t] // (1000 * found[t] + 20 * norm))
                for t in asked
            )
            scores += [(-score, key)] if score else []
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


def test_ranking_equals_scores_of_all_documents(spark, docs, rows, monkeypatch):
    items = [(1, "The red STONE of Énd"), (2, "w1 w2 w3 w3, one"), (3, "unknown"), (4, ""), (5, None), (6, rows[5][1]), (7, "tail")]
    asked = spark.createDataFrame(items, "item_id int, text string")
    index = Index(docs)
    assert sorted(map(tuple, index.search(asked, 7).collect())) == expected_ranking(rows, items, 7)
    monkeypatch.setattr(ranking, "HELD_WEIGHTS", 40)
    assert sorted(map(tuple, index.search(asked, 7).collect())) == expected_ranking(rows, items, 7)
    assert index.search(asked.limit(0)).count() == Index(docs.limit(0)).search(asked).count() == 0


def test_visiting_strata_in_blocks_of_documents_changes_nothing(spark, rows, monkeypatch):
    """Text keys, scored three documents at a time."""
    monkeypatch.setattr(ranking, "HELD_SCORES", 9)
    named = [(f"d{key:03}", text) for key, text, *_ in rows]
    index = Index(spark.createDataFrame(named, "doc_id string, text string").coalesce(1))
    asked = np.unique(word_hashes(hash_memo(), ranking.terms(b"the red stone")))
    weights = np.array([ranking.weight(n, index.docs) for n in index._holding(asked).tolist()])
    query = ranking.Asked(pa.array([1]), asked, np.zeros(3, int), np.arange(3), weights)
    best = ranking._visit(index.strata.toArrow().to_batches(), query, 5)
    found = sorted(zip((-best.score).astype(int).tolist(), best.key))
    assert [(1, i, key, -score) for i, (score, key) in enumerate(found, 1)] == expected_ranking(named, [(1, "the red stone")], 5)
