import os
import zlib
from math import ceil

import numpy as np
from tokenizers import Tokenizer

from ledgerlake.llm.source_mixing import BLOCK_DOCUMENTS, mix_sources, pfair_cycle, tempered_weights
from ledgerlake.llm.token_files import read_token_files, token_index, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_every_source_stays_within_a_block_of_its_share():
    shares = {"a": 613, "b": 200, "c": 150, None: 36, "e": 1}
    placed = dict.fromkeys(shares, 0)
    for slot, source in enumerate(pfair_cycle(shares), 1):
        placed[source] += 1
        assert all(abs(placed[s] - slot * share / 1000) < 1 for s, share in shares.items())
    assert placed == shares


def test_mix_places_every_document_once(spark):
    sizes = {"big": 900, "small": 100, "unweighted": 50, None: 40}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows + [(5, "big")], "doc_id long, source string").selectExpr("*", "0 AS position", "'x' AS slot")
    mix = mix_sources(docs, {"big": 0.5, "small": 0.25, None: 0.25})
    placed = mix.selectExpr("row.doc_id", "row.source", "slot", "position").orderBy("position").collect()
    assert sorted(r.doc_id for r in placed) == sorted([i for i, _ in rows] + [5])
    assert len({r.position for r in placed}) == len(placed)
    slots = {r.slot: r.source for r in placed}
    assert sorted(slots) == list(range(sum(ceil((n + (s == "big")) / BLOCK_DOCUMENTS) for s, n in sizes.items())))
    first = [slots[i] for i in range(8)]
    assert (first.count("big"), first.count("small"), first.count(None)) == (4, 2, 2)
    assert mix_sources(docs.limit(0), {}).count() == 0


def test_weights_hold_over_a_long_mix(spark):
    # One source with a third of the documents, 19 that share the rest.
    sizes = {"big": 160_000} | {f"s{i}": 16_000 + 160 * i for i in range(19)}
    docs = spark.createDataFrame(list(sizes.items()), "source string, n int").selectExpr("source", "explode(sequence(1, n)) AS doc_id")
    weights = tempered_weights(docs)
    placed = dict.fromkeys(sizes, 0)
    for r in mix_sources(docs, weights).selectExpr("row.source", "slot").distinct().where("slot < 15000").orderBy("slot").collect():
        placed[r.source] += 1
        assert all(abs(n - (r.slot + 1) * weights[s]) < 1.001 for s, n in placed.items())


def test_token_files_hold_the_ids_of_whole_texts(spark, scratch):
    # Made-up texts with white space of all kinds and a special token.
    texts = ["One  two\n\nthree, four.\nFive", None, "", " x ", "a\u00a0b c", "it's 5.5% of (this)! ok", "<|endoftext|> a", "é à ü, 🙂 z", "word " * 5000]
    docs = spark.createDataFrame([(90 - i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    write_token_files(docs, f"{scratch}/tokens", TOKENIZER, ["doc_id"])
    tokenizer, start, want = Tokenizer.from_file(TOKENIZER), 0, {}
    for doc, text in sorted((90 - i, t) for i, t in enumerate(texts)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        want[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    tokens = read_token_files(spark, f"{scratch}/tokens")
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_index(tokens).collect()} == want
    assert tokens.where("doc_id = 90").count() == 1
