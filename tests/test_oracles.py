"""Every query with reference SQL equals that SQL run by DuckDB over the same tables."""

import pytest

from conftest import assert_same_rows
from fedtox.plans import analysis, corpus, dedup, federation, scoring

MODULES = (corpus, dedup, scoring, analysis, federation)


def _cases():
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[: -len("_SQL")].lower()):
                yield pytest.param(mod, attr[: -len("_SQL")].lower(), getattr(mod, attr), id=attr[: -len("_SQL")].lower())


@pytest.mark.parametrize("mod,name,sql", list(_cases()))
def test_query_matches_reference_sql(spark, sf001, mod, name, sql):
    assert_same_rows(getattr(mod, name)(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ["ingest_posts", "extract_plaintext", "propagate_scores_exact", "category_summary", "consensus_labels"])
def test_query_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    mod = next(m for m in MODULES if hasattr(m, name))
    assert_same_rows(getattr(mod, name)(spark, odd), odd, getattr(mod, name.upper() + "_SQL"))
