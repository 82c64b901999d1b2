import random

from ledgerlake.llm.decontamination import RADIUS, BenchmarkIndex, benchmark_passages, without_benchmark_passages


def test_passages_inside_documents(spark):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    items = [words(n) for n in (14, 30, 59, 30)] + [["too", "short"]]
    changed = list(items[2])
    changed[30] = "changed"
    texts = {1: words(50) + items[0] + words(7), 2: items[1] + words(300) + items[1], 3: words(400), 4: words(3) + changed,
             5: items[3][:15] + words(15), 6: ["too", "short"], 7: [], 8: items[0]}
    docs = spark.createDataFrame([(d, " ".join(t).upper(), "x") for d, t in texts.items()] + [(9, None, "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] * 2 + [(77, None), (None, "a b c d e f")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.first_word, r.n_words) for r in benchmark_passages(docs, benchmark).collect()}
    assert got == {(1, 0, 50, 14), (2, 1, 0, 30), (2, 1, 330, 30), (4, 2, 3, 59), (8, 0, 0, 14)}
    clean = without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {3, 5, 6, 7, 9}
    assert benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_blocks_find_every_fingerprint_within_the_radius():
    rng = random.Random(5)
    index = BenchmarkIndex([(i, " ".join(f"w{rng.random()}" for _ in range(20))) for i in range(50)])
    import numpy as np

    prints, owners = [], []
    for item in range(50):
        for distance in (0, 1, RADIUS, RADIUS):
            flips = sum(1 << b for b in rng.sample(range(64), distance))
            prints.append(int(index.prints[item]) ^ flips)
            owners.append(item)
    found = set(map(tuple, index.near(np.array(prints, np.uint64), np.full(len(prints), 20)).tolist()))
    assert {(i, owner) for i, owner in enumerate(owners)} <= found


def test_a_document_shorter_than_the_item(spark):
    words = [f"word{i}" for i in range(40)]
    docs = spark.createDataFrame([(1, " ".join(words[:-1])), (2, " ".join(words[:20]))], "doc_id long, text string")
    found = benchmark_passages(docs, spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.n_words, round(r.similarity, 4)) for r in found] == [(1, 7, 0, 39, round(35 / 36, 4))]
