import random

from ledgerlake.llm.language_id import fit_languages, identify_languages, with_known_language
from ledgerlake.llm.toxicity import fit_toxicity, score_toxicity

# Made-up words of two invented languages and a made-up insult.
WORDS = {"aa": ["kalo", "mira", "tano", "selu", "pari"], "bb": ["schtrum", "brixt", "knulp", "grompf", "wurst"]}


def prose(language, rng, n=60):
    return " ".join(rng.choice(WORDS[language]) + rng.choice(["", ",", "s"]) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    train = spark.createDataFrame([(i, prose(lang, rng), lang) for i, lang in enumerate(["aa", "bb"] * 40)] + [(999, None, "aa"), (998, "x", None)],
                                  "doc_id long, text string, lang string")
    model = fit_languages(train)
    docs = spark.createDataFrame([(1, prose("aa", rng), 0.5), (2, prose("bb", rng), None), (3, None, 0.0), (4, "12 34 !!", 0.0), (5, "", 0.0),
                                  (6, " ".join("".join(rng.choice("qxzjvy") for _ in range(7)) for _ in range(60)), 0.0)],
                                 "doc_id long, text string, score double")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "und", "und", "und"]
    assert not got[1].rejected and not got[2].rejected and all(got[i].rejected for i in (3, 4, 5, 6))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.doc_id for r in with_known_language(docs, model).collect()} == {1, 2}


def test_other_scripts_and_odd_training_texts(spark):
    # Made-up texts; the odd short ones are labelled but hold no word of their language.
    rng = random.Random(5)
    odd = [(1000 + i, text, "aa") for i, text in enumerate(["q", "zz 1", "ж", "xq jv", "漢字"])]
    train = spark.createDataFrame([(i, prose(lang, rng), lang) for i, lang in enumerate(["aa", "bb"] * 300)] + odd, "doc_id long, text string, lang string")

    def foreign(first, last, words):
        return " ".join("".join(chr(rng.randint(first, last)) for _ in range(5)) for _ in range(words))

    texts = [foreign(*script, words) for script in ((0x430, 0x44F), (0x3B1, 0x3C9), (0x4E00, 0x9FFF), (97, 122)) for words in (60, 3000)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts + [prose("aa", rng), prose("bb", rng)])], "doc_id long, text string")
    assert {r.doc_id for r in with_known_language(docs, fit_languages(train)).collect()} == {len(texts), len(texts) + 1}


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "kalo mira")], "doc_id long, text string")
    assert fit_languages(empty) is None
    assert identify_languages(docs, None).first().lang_pred == "und"
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels) is None
    assert score_toxicity(docs, None).first().score == 0


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(3)

    def text(toxic):
        words = prose("aa", rng).split()
        if toxic:
            words[rng.randrange(60)] = "dufflehead" + rng.choice(["", "s", "ed"])
        return " ".join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(1000, None, 0), (1001, "", 0)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    assert all(got[i].predicted == toxic for i, _, toxic in rows if i >= 300)
    assert got[1000].score == got[1001].score and 0 <= got[1000].score <= 1


def test_a_toxic_word_made_of_common_pieces(spark):
    # A made-up insult; every run of five of its letters also occurs in harmless made-up words.
    rng, insult = random.Random(4), "grubnackel"
    pieces = ["o" + insult[i : i + 5] + "o" for i in range(len(insult) - 4)] + [insult[:4] + "i"]

    def text(toxic):
        words = prose("aa", rng, 40).split() + pieces + [insult + "o"] * toxic
        rng.shuffle(words)
        return " ".join(words)

    rows = [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    assert {r.doc_id for r in score_toxicity(docs, model).where("predicted = 1 and doc_id >= 300").collect()} == {i for i, _, toxic in rows if toxic and i >= 300}
