"""Every job with reference SQL gives the same rows as DuckDB running that SQL on the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from tallyrank.plans import integer_files, integer_stream, link_graph, ranking, vectors

MODULES = [integer_files, link_graph, ranking, vectors, integer_stream]
SHARED_PREFIXES = {"INTEGER_VALUES_SQL", "LINK_EDGES_SQL", "MERGED_VECTORS_SQL", "STREAM_BATCHES_SQL"}
TABLES = ["int_lines", "int_stream", "link_lines", "node_titles", "vector_entries"]
DATASETS = ["sf0.001", "odd"]


def cases():
    for module in MODULES:
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and name not in SHARED_PREFIXES and not name.startswith("_"):
                yield module, name[: -len("_SQL")].lower(), getattr(module, name)


def normalise(value):
    if isinstance(value, float):
        return round(value, 9) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows(records):
    return sorted((tuple(normalise(v) for v in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(data_root):
    connections = {}
    for dataset in DATASETS:
        folder = os.path.join(data_root, dataset)
        if not os.path.isdir(folder):
            continue
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for table in TABLES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
        connections[dataset] = con
    return connections


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("module,query,sql", list(cases()), ids=lambda x: x if isinstance(x, str) and "\n" not in x else "")
def test_matches_reference_sql(spark, data_root, duck, dataset, module, query, sql):
    if dataset not in duck:
        pytest.skip(f"no {dataset} tables")
    folder = os.path.join(data_root, dataset)
    got = rows(getattr(module, query)(spark, folder).collect())
    expected = rows(duck[dataset].sql(sql).fetchall())
    assert got == expected
