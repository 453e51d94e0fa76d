"""Text operators against brute-force versions on small made-up rows, odd ones included."""

import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import contamination, html, packing, quality, rules, shards, tokens, toxicity
from starloom.llm.lines import CuckooFilter, LineStore
from starloom.llm.similar import Similar
from starloom.llm.weights import Weights

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, n_words string, label string, shard string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: near and exact copies, shared lines, odd signs, empty, null and long texts, a repeated row."""
    draw = random.Random(5)
    words = ["the", "of", "Énd", "it's", "river", "stone", "x9", "<|endoftext|>", "naïve", "wind", "ſ", "Áb", "no.", "—"]
    words += [f"w{i}" for i in range(60)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(40)]
    long = " ".join(f"tail{i}" for i in range(9000))
    texts += [texts[3], texts[3] + " added", "new " + texts[7], "", None, " \t\n\x0b", "one", "one two three four", long, long + " end"]
    texts += [f"{texts[i]}\n  Shared LINE \n{i}" for i in range(12)]
    found = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", None if t is None else len(t), "a", "b", "c") for i, t in enumerate(texts)]
    return [*found, found[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_equal_the_library(docs, none, rows):
    library = Tokenizer.from_file(TOKENIZER)
    expected = Counter((r[0], len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    found = tokens.count_tokens(docs, TOKENIZER, 50)
    assert Counter((r.doc_id, r.n_tokens) for r in found.collect()) == expected
    assert all(r.over_limit == (r.n_tokens > 50) for r in found.collect())
    assert tokens.count_tokens(none, TOKENIZER).count() == 0


def test_page_text(spark):
    pages = [
        ("<body><nav><a href=x>menu</a></nav><article><h1>T &amp; x</h1><p>One<br>two.<p>Three <b>four</b></article><footer>f", "T & x\n\nOne two.\n\nThree four"),
        ('<div class="content"><h2>Head</h2><div><p>Long enough text here.</p><p>And more of it.</p></div></div><div id="comments"><p>me too', "Head\n\nLong enough text here.\n\nAnd more of it."),
        ("<script>var a='<p>no</p>'</script><main><ul><li>a<li>b</ul></main>", "a\n\nb"),
        ("plain &lt; text", "plain < text"),
        ("", ""),
        (None, ""),
        ("<<<a'\"" * 50, None),
    ]
    df = spark.createDataFrame([(i, p, "old") for i, (p, _) in enumerate(pages)], "page_id int, html string, text string")
    for row in html.extract_text(df).collect():
        assert row.n_chars == len(row.text)
        assert pages[row.page_id][1] in (None, row.text)


def test_page_text_keeps_spaces_headings_and_what_follows_an_empty_drawing():
    """A made-up page."""
    body = "A long enough sentence about rivers and stones, so that it counts as text. " * 3
    page = (
        '<body><div class="header">Site</div><article><div class="post-header"><h1>Title</h1></div>'
        f'<p><b>one</b> <i>two</i></p><svg class="x"/><p>{body}</p><h2 id="social-history">Social history</h2>'
        f'<section id="related-work"><p>{body}</p></section><div class="share">Share this</div></article></body>'
    )
    assert html.main_text(page).split("\n\n") == ["Title", "one two", body.strip(), "Social history", body.strip()]


def test_page_text_survives_misleading_names():
    """Made-up pages whose class names sound like menus or notices, around the text and inside an article."""
    body = "A long enough sentence about rivers and stones, so that it counts as text. " * 3
    two = f"{body.strip()}\n\n{body.strip()}"
    for frame in ('div class="page header-fixed"', 'div class="social-science"', 'form id="main-form"', 'div class="menu-left"'):
        page = f'<body><{frame}><nav>Menu</nav><p>{body}</p><p>{body}</p><div class="ad">Buy</div></{frame.split()[0]}></body>'
        assert html.main_text(page) == two
    inner = f'<p class="share-price">{body}</p><div class="related-work-section"><p>{body}</p></div>'
    listed = '<ul class="menu-items-of-restaurant"><li>soup</ul><div class="share-buttons">Share</div><p class="ad">Buy</p>'
    assert html.main_text(f"<body><article>{inner}{listed}</article></body>") == f"{two}\n\nsoup"
    comments = f'<div class="comments"><p>{body * 20}</p></div>'
    assert html.main_text(f"<body><article><p>{body}</p></article>{comments}</body>") == body.strip()


@pytest.mark.parametrize("part", ["<b>", "<a ", "<p><b>", "<!--", "</b", "<a '", "<div class=ad>", "<li><i>"])
def test_a_broken_page_takes_time_in_proportion_to_its_length(part):
    begin = time.process_time()
    html.main_text("<p>text</p>" + part * (1_000_000 // len(part)))
    assert time.process_time() - begin < 20


def test_shards_are_even_gapless_and_keep_copies_together(docs, none, rows):
    found = shards.assign_shards(docs, 4).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert all(r.size == len(texts[r.doc_id]) + 1 and r.text_crc32 == zlib.crc32(texts[r.doc_id]) for r in found)
    assert {r.shard for r in found if r.doc_id == 3} == {r.shard for r in found if r.doc_id == 40}
    assert shards.assign_shards(none).count() == 0


def test_rules_measure_words_lines_and_repeats(docs, none, rows):
    ratios = rules.fit_likeness(docs, docs.limit(10))
    found = {r.doc_id: r for r in rules.apply_rules(docs, ratios).collect()}
    for key, text, *_ in rows:
        words = (text or "").encode().split()
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        twice = {j for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (found[key].n_words, found[key].n_repeat_words) == (len(words), len(twice))
        assert not (found[key].kept and found[key].base_failed)
    assert rules.repeated_words(np.array([1, 2, 3, 4, 5, 1, 2, 3, 4, 5, 9], np.uint64)) == 10
    assert rules.apply_rules(none, rules.fit_likeness(none, none)).count() == 0


def test_likeness_equals_exact_counts_of_all_word_pairs(docs, rows):
    def grams(text):
        words = (text or "").encode().split()
        return [*words, *zip(words, words[1:])]

    corpus = Counter(g for _, text, *_ in rows for g in grams(text))
    target = Counter(g for key, text, *_ in rows if key < 20 for g in grams(text))
    share = target.total() / corpus.total()
    ratios = rules.fit_likeness(docs, docs.where("doc_id < 20"))
    for ratios in (ratios, Weights(ratios.table, ratios.names, 50)):
        found = rules.apply_rules(docs, ratios).collect()
        assert len(found) == len(rows)
        for row in found:
            logs = [np.log((target[g] + 1) / (corpus[g] * share + 1)) for g in grams(row.text)]
            assert np.isclose(row.likeness, np.mean(logs) if logs else 0)


def test_contamination_finds_whole_passages_only(spark, none):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    docs = [(1, f"so {item.upper()}! and on"), (2, item.replace("zeta", "z")), (3, None), (4, "short one here"), (5, ""), (6, f"{item}. {item}")]
    df = spark.createDataFrame([*docs, docs[0]], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, "Short one"), (9, None), (10, item)], "item_id int, text string")
    found = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in contamination.find_contamination(df, items).collect())
    both = ["10", "7"]
    assert found == [(1, 15, 12, both), (1, 15, 12, both), (2, 12, 0, []), (3, 0, 0, []), (4, 3, 2, ["8"]), (5, 0, 0, []), (6, 24, 24, both)]
    assert sorted(r.doc_id for r in contamination.drop_contaminated(df, items).collect()) == [2, 3, 5]
    assert contamination.find_contamination(none, items).count() == 0
    assert contamination.find_contamination(df, items.limit(0)).where("contaminated").count() == 0


def test_search_plan_is_written_by_many_tasks(spark, scratch_dir):
    items = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(30))) for i in range(40)], "item_id int, text string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        passages = contamination.Passages(items, f"{scratch_dir}/passages")
        docs = items.withColumnRenamed("item_id", "doc_id")
        postings = contamination.build_index(docs, passages.terms, f"{scratch_dir}/postings")
        assert contamination.search(postings, passages, scratch_dir).count() == 40 * 21
    finally:
        spark.conf.set(setting, "true")
    assert len(passages.terms.inputFiles()) > 1
    assert len(spark.read.parquet(f"{scratch_dir}/plan").inputFiles()) > 1


def test_proximity_search(spark, scratch_dir):
    df = spark.createDataFrame([(1, "red very big house"), (2, "red one two three four house")], "doc_id bigint, text string")
    passages = contamination.Passages(spark.createDataFrame([(1, "red big house")], "item_id int, text string"), f"{scratch_dir}/p")
    postings = contamination.build_index(df, passages.terms, f"{scratch_dir}/i")
    assert contamination.search(postings, passages, f"{scratch_dir}/exact").count() == 0
    assert contamination.search(postings, passages, f"{scratch_dir}/near", slop=1).select("row").distinct().count() == 1


def test_near_duplicates_equal_all_pairs(docs, none, rows):
    sets = {}
    for key, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {key: key for key in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = Similar(docs).groups().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {k: (len(s), group[k]) for k, s in sets.items()}
    assert len(found) == len(rows)
    kept = Similar(docs).keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group[k] if s else k for k, s in sets.items()})
    assert Similar(none).groups().count() == 0


def test_packing_round_trip(docs, none, rows):
    library = Tokenizer.from_file(TOKENIZER)
    ids = {r[0]: np.array(library.encode(r[1] or "", add_special_tokens=False).ids + [1], "<u4") for r in rows}
    for shares in (None, {"s0": 5}):
        found = sorted(packing.pack(docs, TOKENIZER, 64, shares=shares).collect(), key=lambda r: (r.sequence_id, r.offset))
        place = 0
        for r in found:
            assert r.sequence_id * 64 + r.offset == place
            assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
            place += r.length
        assert place == sum(len(ids[r[0]]) for r in rows)
    assert packing.pack(none, TOKENIZER).count() == 0


def test_packing_keeps_the_shares_of_named_sources(spark):
    """A hundred sources of equal size; the two that are named sort last and still have their parts of every sequence."""
    docs = spark.createDataFrame([(i, "stone " * 2000, f"s{i % 100:02}") for i in range(2000)], "doc_id bigint, text string, source string")
    found = packing.pack(docs, TOKENIZER, 2048, shares={"s98": 40, "s99": 20}).collect()
    assert sum(r.length for r in found) == sum({r.doc_id: r.doc_tokens for r in found}.values())
    one, two = (sum(r.length for r in found if r.sequence_id < 30 and r.doc_id % 100 == name) for name in (98, 99))
    assert one > 30 * 2048 / 4 and 1.8 < one / two < 2.2
    with pytest.raises(ValueError):
        packing.pack(docs, TOKENIZER, 2048, shares={"s98": 0})


def test_line_store_is_reversible(docs, none, rows, spark):
    once = docs.dropDuplicates(["doc_id"])
    store = LineStore(spark, min_docs=10).insert(once)
    before = {r.doc_id: (r.text, r.n_dropped) for r in store.clean(docs).collect()}
    assert all(before[i] == (before[i][0], 1) and "Shared" not in before[i][0] for i in range(50, 62))
    assert (before[43], before[44]) == (("", 0), ("", 0))
    counts = {bytes(r.key): r.n for r in store.counts.collect()}
    store.insert(docs.where("doc_id >= 50")).delete(docs.where("doc_id >= 50"))
    assert {bytes(r.key): r.n for r in store.counts.collect()} == counts
    store.delete(docs.where("doc_id >= 55 and doc_id < 62"))
    assert all(r.n_dropped == 0 for r in store.clean(docs.where("doc_id >= 50")).collect())
    assert store.clean(none).count() == 0


def test_repeated_lines_leave_every_document_with_other_lines(spark):
    """Made-up texts: a long shared passage above a short line of their own, and copies without one."""
    passage = "a passage that many share\nand that goes on for a while"
    texts = [f"{passage}\nown {i}" for i in range(12)] + [passage, f"{passage}\n \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    cleaned = LineStore(spark, min_docs=10).insert(docs).clean(docs, spare_emptied=True)
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert found == {i: f"own {i}" if i < 12 else text for i, text in enumerate(texts)}


def test_cuckoo_filter_inserts_and_deletes():
    keys = [random.Random(i).randbytes(16) for i in range(3000)]
    held = CuckooFilter.sized(2000)
    for key in keys[:2000]:
        held.insert(key)
    assert not held.full and all(key in held for key in keys[:2000])
    assert sum(key in held for key in keys[2000:]) < 20
    for key in keys[:2000]:
        held.delete(key)
    assert not held.slots.any()


@pytest.mark.parametrize("together", [toxicity.PART_PAIRS, 300])
def test_word_contexts_are_counted_exactly(spark, monkeypatch, together):
    """Made-up texts: one word after 2,000 different ones, each pair twice; one word isn't asked for."""
    monkeypatch.setattr(toxicity, "PART_PAIRS", together)
    texts = [f"left{i} after left{i} after" for i in range(2000)]
    keys = {word: int(np.uint64(toxicity._plain_hash(word.encode())).view(np.int64)) for word in [*(f"left{i}" for i in range(1999)), "after"]}
    wanted = spark.createDataFrame([(key,) for key in keys.values()], "key bigint")
    found = toxicity.count_contexts(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3), wanted)
    assert {r.key: r.contexts for r in found.collect()} == {key: 2000 if word == "after" else 1 for word, key in keys.items()}


def test_toxicity_is_the_same_with_any_number_of_broadcast_words(docs, rows):
    docs = docs.selectExpr("doc_id", "concat(text, if(doc_id % 2 = 1, ' nitwit oaf', ' friend')) as text")
    sample = docs.selectExpr("*", "cast(doc_id % 2 as int) as label")
    model = toxicity.fit(docs, sample)
    whole = sorted((r.doc_id, r.difference) for r in toxicity.score(docs, model).collect())
    assert len(whole) == len(rows) and any(value for _, value in whole)
    words = model.weights.table
    for most in (0, 2):
        model.weights = Weights(words, ["difference"], most)
        parts = sorted((r.doc_id, r.difference) for r in toxicity.score(docs, model).collect())
        assert np.allclose(parts, whole)


def test_classifiers_learn_held_out_rows(spark):
    """Made-up texts: an insult word marks the toxic ones, signs after words the poor ones."""
    draw = random.Random(3)
    words, made = [f"word{i}" for i in range(300)], []
    for i in range(600):
        text, mark = draw.choices(words, k=60), i % 3 == 0
        made.append((i, " ".join([*text, "nitwit", "nitwit"] if mark else text), " ".join(w + "&&&" if mark else w for w in text), int(mark)))
    df = spark.createDataFrame([*made, (600, None, None, 0), (601, "", "", 0)], "doc_id int, rude string, poor string, label int")
    rude = df.selectExpr("doc_id", "rude as text", "label", "cast(null as bigint) as n_chars")
    model = toxicity.fit(rude, rude.where("doc_id < 400"))
    scored = toxicity.score(rude.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.label for r in scored]) > 0.95
    poor = df.selectExpr("doc_id", "poor as text", "1 - label as label", "cast(null as bigint) as n_chars")
    scored = quality.score(poor.where("doc_id >= 400 and doc_id < 600"), quality.fit(poor.where("doc_id < 400"), steps=60)).collect()
    assert np.mean([(r.score >= 0.7) == r.label for r in scored]) > 0.95
    empty = rude.limit(0)
    assert {r.score for r in toxicity.score(rude, toxicity.fit(empty, empty)).collect()} == {0.5}
    assert quality.score(empty, quality.fit(empty)).count() == 0
