import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyrank.llm import packing
from tallyrank.llm.tokens import TextEncoder, tokenizer_path

ODD_TEXTS = [
    None, "", " ", "\n", "a", " a", "a ", "a  b", "a \n b", "a\n\nb", "a\t b", "a\x1c b", "a b 　c", "it's  we'll\n'tis", "a <|endoftext|> x", "a<|endoftext|>",
    "é ́a", "ΑΣ ΑΣ.", "x" * 5000, "the the\nthe The,\nthe", "\n\nthe\n", "tab\tnew\r\nline  two   three    four \n", "日本語 テキスト 123 4567",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_remembered_words_give_the_tokenizers_ids(encoders, text):
    encoder, plain = encoders
    for _ in range(2):
        assert ids(encoder.encode(text)) == plain.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(list("ab'sT.1 \n\t\r\x0b\x1c\x85 ́éÉΣ")), max_size=30))
def test_any_white_space_gives_the_tokenizers_ids(encoders, text):
    encoder, plain = encoders
    assert ids(encoder.encode(text)) == plain.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from(list("aenssthß ÀàÇçÉéÖöÿ×ªµ\u0301.*#' \n")), max_size=40))
def test_accented_words_give_the_tokenizers_ids(encoders, text):
    encoder, plain = encoders
    assert ids(encoder.encode(text)) == plain.encode(text, add_special_tokens=False).ids


def test_a_word_is_remembered_once_whatever_punctuation_follows():
    encoder = TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    for _ in range(3):
        encoder.encode("a stone, stone. stone!\nstone; stone")
    assert set(encoder.known) == {"a", " stone", "stone", ",", ".", "!", ";", "\n"}


def test_few_words_are_remembered():
    encoder = TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [f" {a}{b}{c}{d}" for a in letters for b in letters for c in letters for d in letters[:12]]
    for first in range(0, len(words), 1000):
        for _ in range(2):
            encoder.encode("".join(words[first : first + 1000]))
    assert len(encoder.known) <= 102_000 and len(encoder.known) + len(encoder.earlier) <= 204_000


def fewest_bins(lengths, capacity):
    """Exact optimum by trying every item in every bin."""
    best = len(lengths)

    def place(i, free):
        nonlocal best
        if len(free) >= best:
            return
        if i == len(lengths):
            best = len(free)
            return
        for b in {f: b for b, f in enumerate(free) if f >= lengths[i]}.values():
            place(i + 1, free[:b] + [free[b] - lengths[i]] + free[b + 1 :])
        place(i + 1, [*free, capacity - lengths[i]])

    place(0, [])
    return best


def test_lower_bound_never_exceeds_the_optimum():
    rng = random.Random(5)
    for _ in range(150):
        capacity = rng.choice([10, 13, 24])
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        bins, offsets, free = packing.best_fit_decreasing(lengths, capacity)
        assert packing.bins_needed(lengths, capacity) <= fewest_bins(sorted(lengths.tolist(), reverse=True), capacity) <= len(free)


def check_places(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_groups_exchange_open_bins(spark):
    lengths = [random.Random(i).randint(1, 60) for i in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "id long, length long").withColumn("offset", F.lit("clash"))
    rows = packing.pack(pieces, 100, group_rows=200).collect()
    assert sorted((r.id, r.length) for r in rows) == list(enumerate(lengths))
    assert check_places(rows, 100) <= packing.bins_needed(np.array(lengths), 100) + 1


def test_documents_are_cut_and_packed(spark):
    texts = [*ODD_TEXTS, "many words here " * 40]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)], "doc_id long, text string, length int")
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack(packing.token_pieces(docs, path, 2, 16), 16).collect()
    check_places(rows, 16)
    for i, text in [*enumerate(texts), (None, "no id")]:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in ids(r.ids)] == plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert all(r.length == 16 for r in own[1:]) and [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
    assert packing.pack(packing.token_pieces(docs.limit(0), path, 2, 16), 16).count() == 0


def test_sequences_hold_the_ids_of_all_documents(spark):
    texts = [*ODD_TEXTS, "many words here " * 40]
    rows = [(i // 2, t) for i, t in enumerate(texts)] + [(None, "no id"), (None, "no id")]  # ids may be missing or occur twice
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    found = packing.packed_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), path, 2, 16).collect()
    check_places(found, 16)
    sequences = {}
    for r in found:
        own = sequences.setdefault(r.sequence_id, [])
        assert r.offset == len(own) and r.length == len(ids(r.ids)) and r.sequence_id == next(reversed(sequences))
        own += ids(r.ids)
    wanted = [plain.encode(t or "", add_special_tokens=False).ids + [2] for _, t in rows]
    assert sorted(x for own in sequences.values() for x in own) == sorted(x for own in wanted for x in own)
    for doc_id in {i for i, _ in rows}:
        own = sorted(tuple(ids(r.ids)) for r in found if r.doc_id == doc_id)
        cut = [[t[:len(t) % 16 or 16], *(t[k : k + 16] for k in range(len(t) % 16 or 16, len(t), 16))] for (i, _), t in zip(rows, wanted, strict=True) if i == doc_id]
        assert own == sorted(tuple(x) for pieces in cut for x in pieces)
