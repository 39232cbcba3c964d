"""The whole pipeline over a small made-up corpus with one case for every stage."""

import random

import corpus_pipeline


def text(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    clean = [text(rng, 120) for _ in range(30)]
    passage, item = text(rng, 60), text(rng, 40)
    rows = list(enumerate(clean))
    rows += [(100, "too short"), (101, clean[3]), (102, clean[4] + " end"), (103, f"{text(rng, 90)} {item} {text(rng, 5)}"),
             (104, f"{text(rng, 80)} {passage}"), (105, f"{passage} {text(rng, 80)}"), (106, None)]
    docs = [(i, t, "en", "s", t and len(t)) for i, t in rows]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    table, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, table, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        table = spark.read.parquet(f"{tmp_path}/{name}")
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r for r in table.collect()}
    base = set(range(30))
    assert set(left["quality rules"]) == base | {101, 102, 103, 104, 105}
    assert set(left["near duplicates"]) == base | {103, 104, 105}
    cut = left["repeated passages"][105]
    assert passage not in cut.text and cut.n_chars == len(cut.text) and passage in left["repeated passages"][104].text
    assert set(left["benchmark decontamination"]) == base | {104, 105}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == base | {104, 105}


def test_rows_that_share_a_doc_id_or_have_none(spark, tmp_path):
    rng = random.Random(13)
    item, first, clean = text(rng, 40), text(rng, 120), text(rng, 120)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, first), (1, first), (2, text(rng, 120)), (None, clean), (None, f"{text(rng, 90)} {item}")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(r.text for r in single.collect()) == sorted({t for _, t in rows})
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in left) == sorted(t for _, t in rows[:4])
