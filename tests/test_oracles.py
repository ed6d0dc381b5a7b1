"""Each query with reference SQL returns exactly the rows DuckDB computes over the same tables."""

import pytest

from entigraph.operators import  entities, exports
from entigraph.plans import  reporting
from entigraph.sources import statements

from .helpers import duck


def _parsed(line):
    import json

    return {k: v for k, v in json.loads(line).items() if v is not None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_entities_as_parsed_json(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    got = {r["id"]: _parsed(r["line"]) for r in reporting.export_entities(spark, path).collect()}
    want = {i: _parsed(line) for i, line in duck(path).sql(exports.EXPORT_ENTITIES_SQL).fetchall()}
    assert got == want
