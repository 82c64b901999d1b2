import random
import re

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {doc: shingles(text) for doc, text in rows}
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return " ".join(words)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    texts = []
    for family in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(120)]
        texts += [edited(base, edits, rng) for edits in (0, 0, 1, 2, 3, 4, 5, 8)]
    # Made-up odd texts: null, empty, blank, short ones that differ in case or white space only, one long word.
    texts += [None, "", " \t\n", "One two", "one\ttwo ", "one", "x" * 200_000, "a b c d e", "a b c d e f"]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(d, t, "other") for d, t in rows], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == expected(rows)


def test_empty_table_null_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (1, "a b c")], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(None, 1, None, True), (2, 1, 1, False), (2, 1, 1, False), (1, 1, 1, True)], key=repr)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(50, 60), (60, 50), (70, 70)]
    got = {r.u: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {i: 10 for i in range(11, 41)} | {60: 50}
