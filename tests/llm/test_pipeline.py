"""All texts, insults and keys here are made up for the test."""

import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path, odd_texts):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("aeiounrstl") for _ in range(rng.randint(3, 8)))
    text = lambda *extra: " ".join([*(word() for _ in range(60)), *extra, *(word() for _ in range(20))])
    clean = [text() for _ in range(60)]
    toxic = [text("zorkwit", "zorkwit") for _ in range(30)]
    copies = [clean[0], clean[0] + " tail", clean[1]]
    secret = [text("token = '" + "0a1b2c3d" * 5 + "'")]
    texts = clean + toxic + copies + secret + odd_texts
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[2], (None, "no id", "en", "s1", 5)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(60 <= i < 90)) for i in range(0, 90)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = docs.collect()
    ids = {name: sorted((r.doc_id for r in found if r.doc_id is not None)) for name, found in kept.items()}
    assert not set(ids["toxicity"]) & set(range(60, 90)) and set(range(60)) <= set(ids["toxicity"])
    assert set(range(60)) <= set(ids["near_duplicates"]) and not {90, 91, 92} & set(ids["near_duplicates"])
    assert len(ids["near_duplicates"]) == len(set(ids["near_duplicates"]))
    assert all(r.n_chars == len(r.text) and "0a1b2c3d" not in r.text for r in kept["secrets"] if r.text is not None)
    words = lambda found: sum(len((r.text or "").split()) for r in found)
    assert abs(words(kept["mixing"]) - 1.5 * words(kept["secrets"])) < 0.05 * words(kept["secrets"])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.where("piece = 0").count() == len(kept["mixing"])


def test_different_texts_under_one_id_are_all_kept(spark):
    rng = random.Random(9)
    a, b, c, d = (" ".join("".join(rng.choice("aeiounrstl") for _ in range(6)) for _ in range(80)) for _ in range(4))
    rows = [(1, a), (1, b), (1, b), (2, a + " tail"), (3, b + " tail"), (5, c), (4, c + " tail"), (6, d), (6, d + " tail"),
            (7, None), (7, ""), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert {(1, a), (1, b), (4, c + " tail"), (None, a)} <= set(kept)
    assert sorted(i or 0 for i, _ in kept) == [0, 1, 1, 4, 6, 7]
