"""Check reports against hand-computed results for inputs with boundary values, nulls and duplicates."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetwright.cli import COMMANDS
from tests.support import SAMPLE_OPTIONS, as_multiset, write_snapshot
from tests.worked_examples import EXAMPLES


@pytest.fixture(scope="module")
def reported(spark, request, tmp_path_factory):
    """Map each selected report to a future of its rows. Reports run concurrently, as small queries leave most cores idle."""

    def run_report(name, snapshot_dir):
        data_dir = write_snapshot(snapshot_dir, EXAMPLES[name].tables)
        return as_multiset(
            COMMANDS[name](spark, data_dir, **SAMPLE_OPTIONS.get(name, {}))
        )

    selected_reports = [
        item.callspec.id
        for item in request.session.items
        if "reported" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_report, name, tmp_path_factory.mktemp(name))
            for name in selected_reports
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(reported, name):
    assert reported[name].result() == as_multiset(EXAMPLES[name].rows)
