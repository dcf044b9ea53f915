"""The corpus preparation pipeline on a small folder of tables built here."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = "river stone cloud garden winter letter window market bridge candle forest harbour island kettle".split()
ITEM = "which colour does the old lighthouse keeper paint the northern door before the first winter storm arrives"


def folder_of(spark, path, documents, labels):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_what_it_is_for(spark, tmp_path):
    rnd = random.Random(12)
    good = [" ".join(rnd.choice(WORDS) for _ in range(60)) for _ in range(120)]
    bad = ["!! ".join(word.upper() for word in text.split()) for text in good[:80]]
    texts = [*good, *bad, good[0], f"{good[1]} {ITEM} {good[2]}", None, "", good[3] + " kettle"]
    rows = [(i, text, "en", "x", len(text or "")) for i, text in enumerate(texts)]
    labels = [(i, int(i < 120), 0) for i in range(200)]
    folder = folder_of(spark, tmp_path / "some", [*rows, rows[5]], labels)
    found = corpus_pipeline.run(spark, folder).collect()
    kept = {row.doc_id for row in found}
    assert set(range(1, 120)) <= kept and 0 in kept
    assert not kept & set(range(120, 200)) and not kept & {200, 201, 204}
    assert all(row.decodes_to_text for row in found)
    # Nothing is known against texts without words, but nothing breaks on them either.
    assert kept - set(range(120)) <= {202, 203}


def test_an_empty_table_stays_empty(spark, tmp_path):
    folder = folder_of(spark, tmp_path / "none", [], [])
    result = corpus_pipeline.run(spark, folder)
    assert result.count() == 0 and "token_ids" in result.columns


def test_rows_count_by_themselves_where_ids_repeat_or_lack(spark, tmp_path):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choice(WORDS) for _ in range(60)) for _ in range(4)]
    leak = f"{texts[2]} {ITEM} {texts[3]}"
    rows = [(5, texts[0]), (5, texts[0]), (5, texts[1]), (None, texts[1]), (None, texts[2]), (None, texts[2]),
            (7, leak), (7, texts[3]), (None, leak[::-1]), (None, leak + " ")]
    folder = folder_of(spark, tmp_path / "ids", [(one, text, "en", "x", len(text)) for one, text in rows], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    expected = [(5, texts[0]), (5, texts[1]), (None, texts[2]), (7, leak), (7, texts[3]), (None, leak[::-1])]
    key = lambda row: (row[0] or 0, row[1])
    assert sorted(((row.doc_id, row.text) for row in single.collect()), key=key) == sorted(expected, key=key)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, single, folder)
    expected.remove((7, leak))
    assert sorted(((row.doc_id, row.text) for row in clean.collect()), key=key) == sorted(expected, key=key)
