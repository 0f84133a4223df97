"""Stages of the corpus pipeline on odd rows.  Insults and addresses are made up for the test."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_take_effect_and_keep_clean_documents(spark, prose, tmp_path):
    rows = [(i, prose(80, i) + (" you grumblik" if i % 5 == 0 else ""), f"s{i % 3}") for i in range(400)]
    rows += [(1000 + i, prose(80, 1), "s0") for i in range(50)] + [(2000, "mail me@host.org " + prose(60, 9000), None)]
    rows += [(3000, None, "s1"), (3001, "", "s1"), (3002, " ", None), (None, prose(50, 77), "s1"), (7, prose(80, 7), "s1")]
    rows += [(7, prose(70, 7000), "s2"), (None, prose(50, 77), "s2"), (None, prose(50, 78), "s2"), (1001, prose(60, 7001), "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n_chars", F.length("text"))
    for name in ("score", "fp", "base", "spans", "row", "doc", "copy_no", "steps", "place", "key"):  # names used inside
        docs = docs.withColumn(name, F.lit(name))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i % 5 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    columns, seen = docs.schema.simpleString(), {}
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name.replace(" ", "-"))
        stage(spark, docs, str(tmp_path)).write.parquet(path)
        docs = spark.read.parquet(path)
        seen[name] = docs.collect()
        assert name == "piece ids" or docs.schema.simpleString() == columns

    ids = {name: [r.doc_id for r in got] for name, got in seen.items()}
    clean = {i for i, t, _ in rows if not (t or "").endswith("grumblik")}
    assert len(clean ^ set(ids["toxicity"])) <= 4
    # One row of each text stays, whether or not its id is its own.
    texts = [(r.text or "").strip() for r in seen["near copies"]]
    assert len(texts) == len(set(texts)) and set(texts) == {(r.text or "").strip() for r in seen["toxicity"]}
    assert {i for i in ids["near copies"] if i and i >= 1000} == {1001, 2000, 3000}
    assert ids["near copies"].count(7) == ids["near copies"].count(None) == 2
    masked = {r.doc_id: r for r in seen["personal data"]}
    assert masked[2000].text.startswith("mail [EMAIL] ") and masked[2000].n_chars == len(masked[2000].text)
    assert masked[1].text == rows[1][1] and masked[3000].text is None
    assert set(ids["mixing"]) <= set(ids["personal data"])
    assert sorted(ids["piece ids"], key=str) == sorted(ids["mixing"], key=str)


def test_the_same_rows_stay_whatever_their_order(spark, prose):
    rows = [(5, prose(60, 1), "a"), (5, prose(60, 1), "b"), (5, prose(60, 2), "a"), (None, prose(60, 2), "c"), (None, prose(60, 3), "d"), (None, prose(60, 3), "e")]
    kept = []
    for order in (rows, rows[::-1]):
        docs = spark.createDataFrame(order, "doc_id long, text string, source string").repartition(3)
        kept.append(sorted(map(tuple, corpus_pipeline.drop_near_copies(spark, docs, "").collect()), key=str))
    assert kept[0] == kept[1]
    assert sorted(r[1] for r in kept[0]) == sorted(prose(60, i) for i in (1, 2, 3))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
