"""Every job that has reference SQL beside it must return the same rows.

Runs at sf0.01 and on the small table copy with nulls, repeats and
duplicate keys.
"""

import importlib
import pkgutil

import pytest

import tidemark.plans
from compare import assert_same


def _pairs():
    out = []
    for mod_info in pkgutil.iter_modules(tidemark.plans.__path__):
        mod = importlib.import_module(f"tidemark.plans.{mod_info.name}")
        for name in dir(mod):
            if name.endswith("_SQL"):
                fn_name = name[: -len("_SQL")].lower()
                fn = getattr(mod, fn_name, None)
                if callable(fn):
                    out.append((f"{mod_info.name}.{fn_name}", fn, getattr(mod, name)))
    return sorted(out, key=lambda p: p[0])


PAIRS = _pairs()


@pytest.mark.parametrize("name,fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, name, fn, sql, scale, sf001, odd_dir):
    base = sf001 if scale == "sf0.01" else odd_dir
    assert_same(fn(spark, base), sql, base)
