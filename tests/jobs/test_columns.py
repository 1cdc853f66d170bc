"""Tests that jobs return their expected schemas, even when all input tables are empty."""

import inspect

import pytest

from sedge.jobs import JOBS
from tests.support import handmade
from tests.support.compare import load_expected_schemas

EXPECTED_SCHEMAS = load_expected_schemas()


def needs_only_tables(job):
    parameters = inspect.signature(job).parameters
    required = {
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    }
    return list(parameters)[:2] == ["spark", "root"] and required <= {"spark", "root"}


@pytest.fixture(scope="module")
def empty_root(spark, tmp_path_factory):
    return handmade.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name", [name for name in EXPECTED_SCHEMAS if needs_only_tables(JOBS[name])]
)
def test_job_returns_expected_schema_on_empty_input(spark, empty_root, name):
    assert JOBS[name](spark, empty_root).dtypes == EXPECTED_SCHEMAS[name]
