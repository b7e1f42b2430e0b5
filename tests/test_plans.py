"""Test that every plan with a reference SQL query returns the same result as that query."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from ratewright.plans.catalog import PLANS
from ratewright.plans.sql import list_query_names
from tests.compare import FORCE_SHUFFLE_CONF, assert_matches_reference_sql, settings
from tests.work import get_physical_plan, recorded_plans

# Book fixture names mapped to the Spark config overrides used for their comparisons.
BOOKS = {
    "medium_book": {},
    "hostile_book": {
        **FORCE_SHUFFLE_CONF,
        "spark.sql.session.timeZone": "America/St_Johns",
    },
    "claim_free_book": {},
    "empty_book": {},
}
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


@pytest.fixture(scope="module", params=BOOKS)
def comparisons(request, spark) -> Iterator[dict[str, Future]]:
    """Run the selected comparisons on one book concurrently, since each leaves most cores idle."""
    book_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    plan_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def check_plan(name: str) -> None:
        result_df = PLANS[name](spark, book_dir)
        assert_matches_reference_sql(result_df, book_dir, name)
        assert not UNSCALABLE_OPERATORS.search(
            "".join([*get_plans(), get_physical_plan(result_df)])
        )

    # Recording plans each query twice, so check the plans of materialized results on one book only.
    plan_recorder = (
        recorded_plans() if request.param == "hostile_book" else nullcontext(list)
    )
    with (
        settings(spark, BOOKS[request.param]),
        plan_recorder as get_plans,
        ThreadPoolExecutor(max_workers=5) as pool,
    ):
        yield {name: pool.submit(check_plan, name) for name in plan_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in list_query_names() if name in PLANS])
def test_plan_matches_reference_sql(comparisons, name):
    comparisons[name].result()
