"""Reject query plans with cross joins in these tests, and plans with Python UDFs for UDF-free operators."""

from collections.abc import Iterator

import pytest

from tests.support import refusing_plans

_CROSS_JOIN_PATTERN = "CartesianProduct|BroadcastNestedLoopJoin"
_PYTHON_UDF_PATTERN = "EvalPython|InArrow|InPandas"
_UDF_FREE_MODULES = ("test_exact_dedup", "test_licenses", "test_mixing")


@pytest.fixture(autouse=True)
def scalable_plans(request: pytest.FixtureRequest) -> Iterator[None]:
    with refusing_plans(
        f"{_CROSS_JOIN_PATTERN}|{_PYTHON_UDF_PATTERN}"
        if request.path.stem in _UDF_FREE_MODULES
        else _CROSS_JOIN_PATTERN
    ):
        yield
