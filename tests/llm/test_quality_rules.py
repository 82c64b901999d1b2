import re
from collections import defaultdict

from ledgerlake.llm.quality_rules import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    places = defaultdict(list)
    for i in range(len(words) - 2):
        places[tuple(words[i : i + 3])].append(i)
    repeated = {p + k for found in places.values() if len(found) > 1 for p in found for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_and_verdicts(spark):
    plain = " ".join(f"word{i % 37}{i % 41}" for i in range(200))
    # Made-up junk: symbols after every word, repeated lines, repeated words, odd white space.
    texts = [None, "", "\n\n", "a b", plain, plain.replace(" ", "### "), "a b c a b c\u00a0d\v\fa b c", "x y\nx y\n \nx y", "go " * 300,
             "é à\tü <p> & |", plain + "\n" + plain[:300], "same line here\n" * 60 + plain]
    rows = list(enumerate(texts)) + [(100 + i, plain + f" end{i}") for i in range(200)]
    rows += [(400 + i, plain.replace(" ", "### ") + f" end{i}") for i in range(20)]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for doc, text in rows:
        r = got[doc]
        want = measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert got[4].kept and all(got[100 + i].kept for i in range(200)) and not got[5].kept
    assert judge_quality(docs.limit(0)).count() == 0
