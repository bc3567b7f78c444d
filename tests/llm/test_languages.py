import random

import numpy as np

from crashsift.llm.languages import codewords, identify, known_language, language_id, train

WORDS = {
    "en": "the and of that with from this is was people water through should would thing".split(),
    "de": "der die und das nicht mit für über schön zwischen wäre können wasser straße".split(),
    "fr": "le la les des est une pour dans être où français eau toujours peut ça".split(),
}


def rows(n, seed=0):
    r = random.Random(seed)
    return [(i, " ".join(r.choices(WORDS[lang], k=r.choice([6, 40]))), lang) for i in range(n) for lang in [r.choice(list(WORDS))]]


def test_held_out_texts_are_told_apart(spark, stored):
    docs = spark.createDataFrame([*rows(400), (900, None, "en"), (901, "", None), (902, "123 ...", "de"), (903, "the people", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id(spark, stored(documents=docs)).collect()}
    truth = {i: lang for i, _, lang in rows(400)}
    held_out = [i for i in truth if found[i].held_out]
    assert len(found) == 404 and 60 < len(held_out) < 140
    assert np.mean([found[i].lang_pred == truth[i] for i in held_out]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in range(900, 904)] == ["und", "und", "und", "en"]


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 9, 30):
        codes = codewords(n)
        distances = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(distances) >= 3


def test_bits_are_weighed_on_texts_that_were_not_counted(spark):
    r = random.Random(5)
    # "aa" and "bb" are the same noise: only known by heart could they be told apart.
    noise = [("".join(chr(r.randrange(0x400, 0x4FF)) for _ in range(30)), r.choice(["aa", "bb"])) for _ in range(400)]
    model = train(spark.createDataFrame([*noise, *((text, "en") for _, text, lang in rows(600) if lang == "en")], "text string, lang string"))
    alone = dict(zip(model.languages, model.trust))  # the first bits single out one language each
    assert alone["en"] > 3 * max(alone["aa"], alone["bb"])


def test_without_known_languages_nothing_is_predicted(documents):
    model = train(documents(["some text"], lang=None))
    assert identify(documents(["some text", None]), model).select("lang_pred").distinct().collect()[0][0] == "und"
    assert identify(documents([]), model).count() == 0


def test_filter_keeps_columns_and_all_texts_with_letters(documents):
    docs = documents(["the people", None, "...", "der und das", "the und le"])
    kept = known_language(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4]


def test_filter_without_known_languages_drops_only_texts_without_letters(documents):
    kept = known_language(documents(["the people", None, "...", "été"], lang=None))
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(0, None), (3, None)]


def test_filter_fills_in_a_missing_language(spark):
    docs = spark.createDataFrame([*rows(200), (900, "the people and the water", None), (901, "der und das nicht mit", None), (902, "the people", "xx")], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.lang for r in known_language(docs).collect()}
    assert len(kept) == 203 and [kept[i] for i in (900, 901, 902)] == ["en", "de", "xx"]
