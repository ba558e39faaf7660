import json
from pathlib import Path

import pytest

from cartwheel import cli, jobs
from tests.support import (
    at,
    make_delivery_event,
    make_message,
    order,
    make_packing_event,
    values,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run_command(*args) -> str:
        cli.main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_every_job_is_listed_with_its_summary_and_documented_in_readme(run):
    jobs_output = run("jobs")
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    for area_jobs in jobs.AREAS.values():
        for job in area_jobs:
            assert jobs.get_job_summary(job) in jobs_output
            assert f"`{job.__name__}`" in readme


def test_help_lists_job_names(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert "heavy_zone_items_approx" in capsys.readouterr().out


def test_lakehouse_commands_end_to_end(run, data, out_dir, tmp_path):
    data.add(
        order_messages=[
            make_message(offset, event_time=at(2 * offset).isoformat())
            for offset in range(-5, 30)
        ]
    )
    (tmp_path / "catalog.json").write_text(
        json.dumps([{"item_id": "item_1", "category": "Dairy", "price": 5}])
    )
    run("lakehouse", "ingest", out_dir, data.path)
    run("lakehouse", "catalog", out_dir, tmp_path / "catalog.json")
    assert "Dairy" in run("lakehouse", "gold", out_dir)
    assert "[3, 2, 3, 2, 3, 2]" in run("lakehouse", "forecast", out_dir)
    assert "2025-03-01" in run("lakehouse", "compact", out_dir, "--day", "2025-03-01")

    export_dir = run(
        "lakehouse", "report", out_dir, "--run-time", "2025-03-01T02:10:00"
    ).strip()
    assert (
        "".join(path.read_text() for path in Path(export_dir).glob("*.csv")) == "A,25\n"
    )

    status = dict(
        line.split(": ") for line in run("lakehouse", "status", out_dir).splitlines()
    )
    assert (status["bronze"], status["silver"], status["series"]) == ("35", "35", "14")
    assert "|175 " in run(
        "sql", status["data folder"], "SELECT sum(order_amount) FROM accepted_orders"
    )
    assert "|item_1 |Dairy   |35 " in run("run", "top_items", status["data folder"])

    assert status["data folder"] in run("lakehouse", "reset", out_dir)
    assert "bronze: 0" in run("lakehouse", "status", out_dir)
    run("lakehouse", "ingest", out_dir, data.path)
    assert "Dairy" in run("lakehouse", "gold", out_dir)


def test_current_command_shows_latest_row_per_key(run, data, out_dir):
    for batch in (
        {"processing_events": [make_packing_event("a", at())]},
        {"delivery_events": [make_delivery_event("a", at(9))]},
    ):
        run("run", "order_status_stream", data.add(**batch), "--out-dir", out_dir)
    output = run("current", f"{out_dir}/order_status/table", "order_id")
    assert "DELIVERED" in output and "PACKED" not in output
