"""Every query that has reference SQL must return the same rows as that SQL on DuckDB.

Run on the smallest generated tables and on the odd tables (nulls, repeated
rows and repeated keys).
"""

import importlib
import pkgutil

import pytest

import storeledger.plans as plans
import storeledger.streaming as streaming
from tests.oracle import compare, duck


def _cases():
    out = []
    for pkg in (plans, streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            out.extend(_module_cases(importlib.import_module(f"{pkg.__name__}.{info.name}"), info.name))
    return out


def _module_cases(mod, short):
    out = []
    for attr in sorted(dir(mod)):
        if attr.endswith("_SQL") and not attr.startswith("_"):
            name = attr[:-4].lower()
            if callable(getattr(mod, name, None)):
                out.append(pytest.param(mod, name, getattr(mod, attr), id=f"{short}.{name}"))
    return out


CASES = _cases()


@pytest.fixture(scope="module")
def connections(sf_small, odd_dir):
    return {"small": (sf_small, duck(sf_small)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("mod,name,sql", CASES)
def test_query_matches_sql(spark, connections, which, mod, name, sql):
    folder, con = connections[which]
    _, problems = compare(getattr(mod, name)(spark, folder), con, sql)
    assert not problems, "\n".join(problems)
