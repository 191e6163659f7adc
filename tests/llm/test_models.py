"""Learned operators: accuracy on rows that were not learned from, and odd rows."""

import pickle
import random

import numpy as np

from claimsmith.llm import language_model, languages, quality, toxicity
from tests.llm.conftest import ODD, sentence

SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "ne"], "bb": ["sch", "ung", "ver", "ein", "cht"]}


def _speak(lang: str, seed: int, words: int = 40) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words))


def test_language_mixtures(spark, documents):
    known = spark.createDataFrame([(_speak(x, i), x) for x in SYLLABLES for i in range(30)] + [(None, "aa"), ("x", None)],
                                  "text string, lang string")
    profiles = languages.learn_profiles(known)
    mixed = _speak("aa", 99, 60) + " " + _speak("bb", 99, 30)
    rows = [*ODD, *((100 + i, _speak("aa", 500 + i)) for i in range(20)), *((200 + i, _speak("bb", 500 + i)) for i in range(20)),
            (300, mixed)]
    found = languages.detect_languages(documents(rows), profiles).collect()
    assert len(found) == len(rows)
    by = {r.doc_id: r for r in found}
    assert all(by[100 + i].language == "aa" and by[200 + i].language == "bb" for i in range(20))
    assert {x.language for x in by[300].languages} == {"aa", "bb"} and len(by[100].languages) == 1
    assert all(by[i].language == languages.UNKNOWN and by[i].language_score == 0 for i in (1, 2, 3))
    assert by[4].language in SYLLABLES  # a single letter is enough to guess
    assert all(0 <= r.language_score <= 1 for r in found)
    nothing = languages.learn_profiles(known.limit(0))
    assert {r.language for r in languages.detect_languages(documents(ODD), nothing).collect()} == {languages.UNKNOWN}


def test_pairs_of_terms_make_a_text_toxic(spark, documents):
    def text(i: int) -> tuple[str, int]:
        first, second = i % 2, i // 2 % 2  # harmless alone, toxic together
        return " ".join([sentence(i, 8), *["vermin"] * first, *["neighbours"] * second]), first & second

    rows = [(*text(i), i) for i in range(600)]
    model = toxicity.fit(spark.createDataFrame([r[:2] for r in rows[:400]] + [("x", None)], "text string, label int"))
    scored = toxicity.score_toxicity(documents([*ODD, *((1000 + i, t) for t, _, i in rows[400:])]), model).collect()
    label = {1000 + i: y for _, y, i in rows}
    right = [(r.toxicity >= 0.5) == bool(label[r.doc_id]) for r in scored if (r.doc_id or 0) >= 1000]
    assert len(right) == 200 and np.mean(right) > 0.95
    assert all(0 <= r.toxicity <= 1 for r in scored)
    untrained = toxicity.fit(spark.createDataFrame([], "text string, label int"))
    assert {r.toxicity for r in toxicity.score_toxicity(documents(ODD), untrained).collect()} == {0.5}


def test_terms_that_matter_only_in_pairs(spark, documents):
    def text(i: int) -> tuple[str, int]:
        first, second = i % 2, i // 2 % 2  # toxic with exactly one of them: neither tells anything alone
        return " ".join([sentence(i, 8), *["vermin"] * first, *["neighbours"] * second]), first ^ second

    rows = [text(i) for i in range(800)]
    model = toxicity.fit(spark.createDataFrame(rows[:600], "text string, label int"))
    scored = toxicity.score_toxicity(documents([(i, rows[i][0]) for i in range(600, 800)]), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(rows[r.doc_id][1]) for r in scored]) > 0.95


def test_language_model_prefers_texts_like_the_corpus(spark, documents):
    docs = documents([*ODD, *((100 + i, "the cat sat on the mat and the dog lay on the rug " * 5) for i in range(40))])
    vocabulary = language_model.learn_vocabulary(docs)
    network = language_model.train_network(docs, vocabulary)
    shuffled = "mat the the on rug cat lay and sat dog the on the " * 5
    by = {r.doc_id: r for r in language_model.score_documents(
        documents([*ODD, (100, "the cat sat on the mat and the dog lay on the rug " * 5), (101, shuffled)]), vocabulary, network).collect()}
    assert by[100].lm_mean > by[101].lm_mean
    assert by[1].lm_score == by[2].lm_score == 0 and by[1].lm_mean is None
    empty = language_model.learn_vocabulary(documents([]))
    assert language_model.score_documents(documents([]), empty, language_model.train_network(documents([]), empty)).count() == 0


def test_language_model_learns_from_every_position(spark, documents):
    texts = [None, "", "one two three", "four", sentence(3, 500)]
    vocabulary = language_model.learn_vocabulary(documents(list(enumerate(texts))))
    expected = [language_model.windows(vocabulary.read(t)[0], vocabulary.outside) for t in texts]
    found = [language_model.decode(p, vocabulary.outside) for p in language_model.encode(texts, vocabulary)]
    assert sorted(np.concatenate(found).tolist()) == sorted(np.concatenate(expected).tolist())


def test_reading_keeps_no_new_words(documents):
    vocabulary = language_model.learn_vocabulary(documents([(1, "the cat sat on the mat")]), frequent=2, hashed=3)
    odd = "The\u00a0CAT \ud800 typo"  # made-up text with half a surrogate pair
    classes, within = vocabulary.read(odd)
    size = len(pickle.dumps(vocabulary))
    for i in range(200):
        vocabulary.read(f"new{i} other{i}")
    assert len(pickle.dumps(vocabulary)) == size
    assert [x.tolist() for x in vocabulary.read(odd)] == [classes.tolist(), within.tolist()]
    assert [len(x) for text in (None, "", " \n") for x in vocabulary.read(text)] == [0] * 6


def test_chances_do_not_depend_on_other_rows():
    rows = np.random.default_rng(4).integers(0, 30, (500, 5)).astype(np.int32)
    network = language_model.WindowNetwork(30)
    network.train(rows)
    alone = np.concatenate([network.log_chances(rows[i:i + 1]) for i in range(len(rows))])
    assert np.allclose(network.log_chances(rows), alone, atol=1e-5)


def test_common_words_outside_the_predicted_ones_score_higher(spark, documents):
    rows = [(i, "the of the of the of usual") for i in range(50)] + [(50, "typo")]  # made-up texts
    vocabulary = language_model.learn_vocabulary(documents(rows), frequent=2, hashed=1)
    assert set(vocabulary.frequent) == {"the", "of"}
    assert np.allclose(np.exp(vocabulary.read("usual typo the")[1]), [50 / 51, 1 / 51, 1])
    many = documents([(1, " ".join(f"w{i}" for i in range(400)))])
    assert len(language_model.learn_vocabulary(many, frequent=2, hashed=1).frequent) == 20


def test_quality_rejects_each_kind_of_poor_text(spark, documents):
    good = [(100 + i, ". ".join(sentence(i * 10 + k, 12) for k in range(8))) for i in range(200)]
    poor = {400: "a### b$$$ c%%% d&&& " * 20, 401: "SHOUTING ALL DAY!! " * 30, 402: "the same line\n" * 40}
    by = {r.doc_id: r for r in quality.score_quality(documents([*ODD, *good, *poor.items()])).collect()}
    assert all(by[i].kept for i, _ in good) and not any(by[i].kept for i in poor)
    assert by[1].n_words == by[2].n_words == by[3].n_words == 0
    assert (by[402].n_dup_lines, by[402].n_repeat_words) == (39, 120)
    assert quality.score_quality(documents([])).count() == 0


def test_language_model_probabilities_add_up_and_learn_from_neighbours():
    random = np.random.default_rng(3)
    around = random.integers(0, 10, (20_000, 4))
    rows = np.column_stack([around[:, 1], around]).astype(np.int32)  # the word repeats its left neighbour
    network = language_model.WindowNetwork(10)

    def likelihood(rows):
        """All classes at once, row by row."""
        hidden = np.tanh(network.parts[0][rows[:, 1:]].reshape(len(rows), -1) @ network.parts[1] + network.parts[2])
        groups = np.exp(hidden @ network.parts[3] + network.parts[4])
        inside = np.exp(np.einsum("nh,ghs->ngs", hidden, network.parts[5]) + network.parts[6])
        joint = (groups / groups.sum(axis=1, keepdims=True))[:, :, None] * inside / inside.sum(axis=2, keepdims=True)
        return joint.reshape(len(rows), -1)[:, :10]

    for _ in range(2):
        every = likelihood(rows[:500])
        assert np.allclose(every.sum(axis=1), 1, atol=1e-4)
        assert np.allclose(np.log(every[np.arange(500), rows[:500, 0]]), network.log_chances(rows[:500]), atol=1e-3)
        for i in range(20):
            network.train(rows[random.permutation(len(rows))])
    assert network.log_chances(rows).mean() > -0.5


def test_rare_words_share_what_common_ones_leave(documents, monkeypatch):
    monkeypatch.setattr(language_model, "COUNTED", 1)
    text = "the " * 9 + "".join(f"often{i} " * 3 for i in range(16)) + "rare seldom"
    vocabulary = language_model.learn_vocabulary(documents([(1, text)]), frequent=1, hashed=1)
    assert len(vocabulary.frequent) == len(vocabulary.counts) == 4
    hashed = " ".join(set(text.split()).difference(vocabulary.frequent))
    assert np.isclose(np.exp(vocabulary.read(hashed)[1]).sum(), 1)
