"""The whole corpus pipeline on small made-up tables."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, n_lines string, n_dropped int"


def _tables(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(2).write.parquet(f"{folder}/documents.parquet")
    labels = [(row[0], int(row[0] % 5 > 0), 0) for row in rows]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("b1", "one two three four five six seven eight nine ten eleven"), (None, None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_keep_good_documents_once_and_their_own_columns(spark, scratch_dir):
    """Poor texts, copies, a shared line, a benchmark passage, null and empty texts, and columns named like those of the stages."""
    draw = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=80)) if i % 5 else "### $$$ buy now " * 20 for i in range(200)]
    texts[1:13] = [f"{text}\nThe same line in all of these" for text in texts[1:13]]
    texts[21] = texts[22] = texts[23]
    texts[31] += " one two three four five six seven eight nine ten"
    texts[41], texts[42] = None, ""
    rows = [(i, text, "en", f"s{i % 3}", None if text is None else len(text), "own", None, i) for i, text in enumerate(texts)]
    _tables(spark, scratch_dir, [*rows, rows[51]])
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, scratch_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        assert docs.where("score != 'own' OR n_lines IS NOT NULL OR n_dropped != doc_id").isEmpty()
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert not any(key % 5 == 0 for key in kept) and 31 not in kept and len({21, 22, 23} & set(kept)) == 1
    assert {key for key in range(60, 200) if key % 5} <= set(kept)
    assert not any("same line" in (text or "") for text in kept.values())
    pieces = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(kept)


def test_empty_tables_go_through(spark, scratch_dir):
    _tables(spark, scratch_dir, [(1, "a", "en", "s", 1, "", "", 1)])
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{scratch_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{scratch_dir}/none").count() == 0
