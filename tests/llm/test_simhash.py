import itertools

import pytest
import xxhash
from pyspark.sql import functions as F

from tallyrank.llm import components, simhash


def brute_components(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(sorted(nodes), 2):
        if linked(a, b) and top(a) != top(b):
            root[max(top(a), top(b))] = min(top(a), top(b))
    return {n: top(n) for n in nodes}


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark):
    base = [f"w{i % 37} x{i % 11} y{i}" for i in range(60)]
    texts = [" ".join(base), " ".join(base[:-1] + ["changed"]), " ".join(base), None, "", "  \n", "One two", "one TWO", "É é", "alone", "a b c " * 500]
    texts += [" ".join(base[:k] + ["edit"] + base[k + 1 :]) for k in range(0, 60, 7)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, None, "repeated row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert simhash.near_duplicates(docs).count() == len(rows)
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    want = brute_components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == want


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
@pytest.mark.parametrize("max_bucket", [2, 1000])
def test_links_connect_what_brute_force_connects(spark, max_bits, max_bucket):
    """Both ways of linking: by pivot tables, and halfway values for crowded segments."""
    seeds = [0, 0x123456789ABCDEF, (1 << 63) | 5]
    values = {s ^ (1 << a) ^ (1 << b) for s in seeds for a, b in [(0, 0), (1, 2), (3, 3), (1, 9), (30, 61), (62, 63), (7, 8)]}
    prints = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    links = simhash.similar_pairs(prints, max_bits, max_bucket=max_bucket).collect()
    assert all(((r.a ^ r.b) % 2**64).bit_count() <= max_bits for r in links)
    joined = {(min(r.a, r.b), max(r.a, r.b)) for r in links}
    nodes = [simhash._signed(v) for v in values]
    assert brute_components(nodes, lambda a, b: (a, b) in joined) == brute_components(
        nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_bits
    )


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    chain = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    star = spark.range(100, 140).select(F.col("id").alias("a"), F.lit(99).cast("long").alias("b"))
    found = {r.node: r.root for r in components.connected_components(chain.union(star)).collect()}
    assert found == {**{i: 0 for i in range(40)}, **{i: 99 for i in range(99, 140)}}
