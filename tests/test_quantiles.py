import random

from tallyrank.operators.quantiles import exact_quantiles
from tallyrank.plans import integer_files

PERCENTS = [0, 1, 5, 25, 50, 75, 95, 99, 100]


def by_sorting(values):
    ordered = sorted(values)
    return {p: ordered[max(1, -(-p * len(ordered) // 100)) - 1] for p in PERCENTS}


def test_equals_sorting(spark):
    rng = random.Random(6)
    skewed = [7] * 300 + [rng.randint(1, 100) for _ in range(2000)] + [rng.choice([-1, 1]) * 10 ** rng.randint(0, 18) for _ in range(300)]
    for values in [skewed, [-(2**63), 2**63 - 1, 0, -1], [5], list(range(-70_000, 70_000, 7))]:
        table = spark.createDataFrame([(v,) for v in [*values, None]], "value long").repartition(3)
        assert {r.percent: r.value for r in exact_quantiles(table, PERCENTS).collect()} == by_sorting(values)
    assert [r.value for r in exact_quantiles(table.limit(0), [0, 50]).collect()] == [None, None]


def test_text_files(spark, scratch):
    with open(f"{scratch}/a.txt", "w", newline="") as a, open(f"{scratch}/b.txt", "w", newline="") as b:
        a.write("3\r\n +1 \nx\n\n")
        b.write("2\n99999999999999999999\n-4")
    found = integer_files.text_quantiles(spark, [f"{scratch}/a.txt", f"{scratch}/b.txt"], [0, 50, 100]).collect()
    assert [(r.percent, r.value) for r in found] == [(0, -4), (50, 1), (100, 3)]
