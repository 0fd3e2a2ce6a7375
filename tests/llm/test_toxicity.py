import random

from wearwatch.llm.toxicity import ToxicityModel, score_toxicity


def corpus(n, seed):
    """Made-up texts of random words; every fourth holds one invented insult."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rng.choice("aeioustr") for _ in range(4)) for _ in range(rng.randint(20, 60))]
        if toxic := i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["Zorkwit", "zorkwitted,", "BLIMPHEAD"]))
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_held_out_accuracy_and_repeatable_scores(spark, docs, odd_texts):
    texts, labels = corpus(400, 1)
    train = spark.createDataFrame(list(enumerate(labels)) + [(10**6, None), (None, 1)], "doc_id long, toxic int")
    model = ToxicityModel.fit(docs(texts), train)
    assert len(model.slots) < 2_000
    fresh, truth = corpus(200, 2)
    got = score_toxicity(docs(fresh + odd_texts, score=fresh + odd_texts), model).orderBy("doc_id").collect()
    right = sum(r.predicted == y for r, y in zip(got, truth))
    assert right >= 190
    rest = got[len(fresh):]
    assert len(rest) == len(odd_texts) and all(0 <= r.score <= 1 and r.predicted == 0 for r in rest)
    assert rest[0].score == rest[1].score == rest[2].score
    again = score_toxicity(docs(fresh), ToxicityModel.fit(docs(texts), train)).orderBy("doc_id").collect()
    assert [r.score for r in again] == [r.score for r in got[:len(fresh)]]


def test_without_labels_every_text_scores_half(spark, docs):
    model = ToxicityModel.fit(docs(["a b"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(docs(["a b", None]), model).collect()] == [0.5, 0.5]
