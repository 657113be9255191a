"""The toxicity classifier on held-out texts, with invented insults."""

from dialmart.llm.toxicity import fit, score_toxicity
from tests.llm.texts import frame, odd_texts, prose

#: Made up for the test: they stand for insults.
INSULTS = ("wuzgrob", "fleckjip", "quomvath")


def insulting(seed: int, insult: str) -> str:
    """Clean sentences with an insult in one of them."""
    return f"{prose(seed, 40)}. {prose(seed + 1, 5)} {insult} {prose(seed + 2, 4)}. {prose(seed + 3, 30)}"


def scores(spark, texts, labels):
    docs = frame(spark, texts).withColumnRenamed("lang", "score")
    return {r.doc_id: r.score for r in score_toxicity(docs, fit(docs, labels)).collect()}


def test_insults_are_known_again_in_other_guises(spark):
    clean = [prose(k, 80) for k in range(150)]
    toxic = [insulting(1000 + 9 * k, INSULTS[k % 3]) for k in range(60)]
    guises = ["wuzgrobs", "Fleckjip!", "quom-vath", "wu1zgrob", "f.l.e.c.k.j.i.p", "q u o m v a t h", "fleckzjip"]
    unseen = [*(prose(5000 + k, 120) for k in range(40)), *(insulting(8000 + 9 * k, x) for k, x in enumerate(guises))]
    labels = spark.createDataFrame([(i, int(i >= 150)) for i in range(210)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = scores(spark, [*clean, *toxic, *unseen, *odd_texts()], labels)
    assert [i for i in range(257) if (found[i] >= 0.5) != (150 <= i < 210 or i >= 250)] == []
    assert found[257] == found[258] < 0.5 and all(0 <= x <= 1 for x in found.values())


def test_one_label_alone_gives_no_model(spark):
    labels = spark.createDataFrame([(0, 0), (1, 0)], "doc_id long, toxic int")
    assert scores(spark, ["some text", "more text", None], labels) == {0: 0, 1: 0, 2: 0}


def test_an_empty_table_stays_empty(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(frame(spark, ["x"]).where("doc_id < 0"), fit(frame(spark, ["x"]), labels)).count() == 0
