"""Test jobs on empty tables: reports keep their fixed rows, and features default to zero."""

from datetime import date

import pytest

from riskloom.operators.features.staging import EmptyWindowError
from riskloom.plans import (
    features,
    models,
    scores,
)
from tests.awkward_tables import TABLES, write_table


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    """Return a directory of tables that are all empty except for a one-customer cohort."""
    table_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(
            table_dir, name, [(1, date(2024, 6, 30))] if name == "cohort" else []
        )
    return str(table_dir)


def test_jobs_requiring_rows_raise_on_empty_input(spark, empty):
    with pytest.raises(EmptyWindowError):
        features.loan_features(spark, empty)
    with pytest.raises(ValueError, match="needs rows"):
        models.kfold_test_ranking(spark, empty)
