"""Classifiers and document statistics, on small texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from cadence.llm import boosted_rules, graded_quality, learning, toxicity

GOOD = ("the river runs past the old mill and turns east before it meets the sea "
        "where boats wait for the tide").split()


def text_of(rng, junk):
    words = rng.choices(GOOD, k=rng.randint(25, 60))
    return " ".join(f"{word}###" if junk else word for word in words)


@pytest.fixture(scope="module")
def rated(spark):
    rng = random.Random(3)
    rows = [(i, text_of(rng, i % 4 == 0), int(i % 4 != 0), int(i % 5 == 0)) for i in range(400)]
    rows = [(i, f"{text} villain" if toxic else text, quality, toxic)
            for i, text, quality, toxic in rows]
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows],
                                   "doc_id long, quality int, toxic int")
    # Training sees the first half only.
    return docs, labels, labels.where("doc_id < 200")


def plain_repeats(words, width=8):
    windows = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)]
    times = Counter(windows)
    return len({i + k for i, window in enumerate(windows) if times[window] > 1
                for k in range(width)})


def test_repeated_windows_match_plain_search():
    rng = random.Random(0)
    for _ in range(500):
        words = rng.choices([b"a", b"b", b"c"][:rng.randint(1, 3)], k=rng.randint(0, 50))
        assert boosted_rules.repeated_window_words(words) == plain_repeats(words)


def test_statistics_by_hand():
    found = dict(zip(boosted_rules.COUNTS, boosted_rules.statistics("é b#\n \nx\nx\n\nx\u00a0y"),
                     strict=False))
    assert found == {"n_words": 5, "word_chars": 8, "n_symbols": 1, "n_dup_lines": 1,
                     "n_repeat_words": 0}
    assert boosted_rules.statistics(None)[:5] == (0, 0, 0, 0, 0)


def test_distinct_words_cover_the_whole_text():
    opening = [b"%d" % i for i in range(500)]
    assert boosted_rules.distinct_share(opening) == 1
    assert boosted_rules.distinct_share(opening + [b"a", b"b"] * 750) == pytest.approx((1 + 3 * 2 / 500) / 4)
    assert boosted_rules.distinct_share(opening + [b"a"]) == 1
    assert boosted_rules.distinct_share([]) == 0
    text = b" ".join(opening + [b"a", b"b"] * 750).decode()
    names = [*boosted_rules.COUNTS, *boosted_rules.FEATURES]
    assert boosted_rules.statistics(text)[names.index("distinct_words")] < 0.3


def test_trees_keep_the_order_of_constrained_features():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(600, 2))
    good = (rows[:, 0] + np.sin(3 * rows[:, 0]) + rng.normal(size=600) < 0).astype(float)
    trees = boosted_rules.fit_trees(rows, good, [-1, 0])
    line = np.linspace(-3, 3, 200)
    for other in (-1.0, 0.0, 1.0):
        chance = trees.probability(np.column_stack([line, np.full(200, other)]))
        assert (np.diff(chance) <= 1e-12).all()
    assert ((trees.probability(rows) > 0.5) == good).mean() > 0.75


def test_quality_rules_on_held_out_and_odd_rows(spark, rated):
    docs, labels, known = rated
    trees = boosted_rules.fit_rules(docs, known)
    judged = boosted_rules.judge_quality(docs.where("doc_id >= 200"), trees).join(labels, "doc_id")
    assert judged.where("kept != (quality = 1)").count() == 0
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "a " * 30), (2, "a " * 30)],
                                "doc_id long, text string")
    rows = boosted_rules.judge_quality(odd, trees).collect()
    assert len(rows) == 4 and all(row.base_failed and not row.kept for row in rows)


def test_without_labels_the_rules_have_no_split(rated):
    docs, labels, _ = rated
    trees = boosted_rules.fit_rules(docs, labels.limit(0))
    assert trees.probability(np.zeros((1, len(boosted_rules.FEATURES))))[0] == pytest.approx(0.5)


def test_grades_on_held_out_rows(spark, rated):
    docs, labels, known = rated
    model = graded_quality.fit_grades(docs, known)
    assert model.grades == (0, 1, 2) and np.all(np.diff(model.thresholds) > 0)
    graded = graded_quality.grade_documents(docs.where("doc_id >= 200"), model)
    assert graded.join(labels, "doc_id").where("accepted != (quality = 1)").count() == 0
    odd = spark.createDataFrame([(1, None, "x"), (1, " \n", "y")],
                                "doc_id long, text string, chance string")
    rows = graded_quality.grade_documents(odd, model).collect()
    assert [row.chance for row in rows] == [0.0, 0.0]
    assert graded_quality.drop_poor(docs.limit(0), model).count() == 0


def test_one_grade_accepts_every_text_with_words(rated):
    docs, labels, _ = rated
    model = graded_quality.fit_grades(docs, labels.where("quality = 1 and toxic = 0"))
    assert graded_quality.grade_documents(docs, model).where("not accepted").count() == 0


def test_toxicity_on_held_out_and_odd_rows(spark, rated):
    docs, labels, known = rated
    chain = toxicity.fit_toxicity(docs, known)
    judged = toxicity.judge_toxicity(docs.where("doc_id >= 200"), chain)
    truth = labels.withColumnRenamed("toxic", "truth")
    assert judged.join(truth, "doc_id").where("toxic != (truth = 1)").count() == 0
    odd = spark.createDataFrame([(1, None), (1, ""), (None, "VILLAIN!")], "doc_id long, text string")
    assert [row.toxic for row in toxicity.judge_toxicity(odd, chain).collect()] == [False, False, True]


def test_later_categories_use_earlier_ones():
    texts = ["aaaa", "bbbb", "aaaa bbbb", "cccc"] * 30
    first = np.array([1, 0, 1, 0] * 30)
    chain = toxicity.fit_chain(texts, {"first": first, "second": first})
    assert chain.earlier[1, 0] > 0
    assert toxicity.fit_chain([], {"only": np.empty(0)}).predict(np.zeros((1, 1)))[0, 0] < 0.5


def test_sample_takes_labels_that_have_a_document(spark):
    labels = spark.range(20000).selectExpr("id as doc_id", "id % 2 as quality")
    docs = spark.range(100).selectExpr("id * 200 as doc_id", "'text' as text")
    sample = learning.labelled_sample(docs, labels, {"good": labels["quality"]}, 60)
    assert sample.count() == 60
