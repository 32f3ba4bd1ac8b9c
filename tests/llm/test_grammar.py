import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyrank.llm import grammar
from tallyrank.llm.tokens import tokenizer_path


@pytest.mark.parametrize("seed", range(12))
def test_shards_round_trip_and_decode_single_documents(seed):
    rng = random.Random(seed)
    docs = [[rng.choice([1, 2, 3, 70_000]) for _ in range(rng.randint(0, 400))] * rng.randint(1, 3) + [1] for _ in range(rng.randint(1, 40))]
    payload = grammar.write_shard(list(range(len(docs))), [np.array(d, "<u4").tobytes() for d in docs])
    shard = grammar.read_shard(payload)
    assert shard.decode().tolist() == [x for d in docs for x in d]
    for i in (0, len(docs) // 2, len(docs) - 1):
        assert shard.decode(i, i + 1).tolist() == docs[i]
    for rule, (pair, length) in enumerate(zip(shard.pairs, shard.lengths, strict=True)):
        single = grammar.Grammar(shard.base, 1, shard.pairs, shard.lengths, shard.docs[:1], np.array([1]), np.array([shard.base + rule], "<u4"))
        assert len(single.decode()) == length and (pair < shard.base + rule).all()


def test_repeated_phrases_shrink():
    phrase = list(range(10, 42))
    docs = [phrase * 20 + [1] for _ in range(50)]
    shard = grammar.read_shard(grammar.write_shard(list(range(50)), [np.array(d, "<u4").tobytes() for d in docs]))
    assert len(shard.symbols) < sum(map(len, docs)) / 4


def test_files_hold_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(grammar, "SHARD_IDS", 300)
    texts = ['He said "no", and ""left"".', None, "", "the end of the line\n" * 30, "É é  日本"] * 20
    rows = [(7 * i % 101, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (5, "again", "x")]
    path = tokenizer_path("word_bpe_49k.json")
    grammar.write_tokens(spark.createDataFrame(rows, "doc_id long, text string, payload string").repartition(5), f"{scratch}/tokens", path, 1)
    plain = Tokenizer.from_file(path)
    found = sorted(grammar.read_tokens(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    at = 0
    for r in found:
        assert r.start == at and r.n_tokens == len(r.ids) // 4
        at += r.n_tokens
    want = sorted((i or 0, plain.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, _ in rows)
    assert sorted((r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in found) == want
    grammar.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", path, 1)
    assert grammar.read_tokens(spark, f"{scratch}/none").count() == 0
