"""Input checks, the validation gate and the loaders on hand-made exports."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from tests import fixtures


def _ids(spark, ids):
    return fixtures.customers(spark, [(i, "n", "30", "e", "SP") for i in ids])


def test_missing_path_is_named(spark, tmp_path):
    from spendlens.sources.tables import read_table

    with pytest.raises(AnalysisException) as err:
        read_table(spark, str(tmp_path / "nowhere"), "customer_rows")
    assert "nowhere" in str(err.value)
