import pytest

from tallymart import catalog
from tallymart.cli import main
from tallymart.jobs import suite
from tallymart.plans import queries
from tests.support import line, rows

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_all_commands_with_descriptions(capsys):
    assert main(["list"]) == 0
    entries = [
        text.split(maxsplit=1)
        for text in capsys.readouterr().out.splitlines()
        if text.startswith(" ")
    ]
    assert [name for name, description in entries if description.endswith(".")] == list(
        catalog.commands()
    )


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_run_passes_options_and_saves_the_result(spark, warehouse, tmp_path, kind):
    warehouse_dir = warehouse(sales=[line("2024-01-15")])
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "churn_buckets",
                warehouse_dir,
                "as_of=2024-03-01",
                "--save",
                output_path,
                "--format",
                kind,
            ]
        )
        == 0
    )
    assert rows(spark.read.load(output_path, kind, header=True), "status") == [
        ("Warm (31-90 days)",)
    ]


def test_sql_reads_tables_and_views(warehouse, capsys):
    query = "SELECT sum(line_total) + (SELECT max(revenue) FROM v_monthly_kpis) FROM fact_sales"
    assert main(["sql", warehouse(sales=[line(total=61.5)]), query]) == 0
    assert "123.00" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["report_suite_run", "executive_kpis"])
def test_missing_warehouse_exits_with_error_message(tmp_path, capsys, name):
    assert main(["run", name, str(tmp_path / "nowhere")]) == 1
    assert "nowhere" in capsys.readouterr().err


def test_failed_report_returns_nonzero_exit_code(warehouse, monkeypatch):
    monkeypatch.setattr(suite, "SECTIONS", {"short": (queries.budget_variance,)})
    assert main(["run", "report_suite_run", warehouse()]) == 0
    assert main(["run", "report_suite_run", warehouse(budget=None)]) == 1
