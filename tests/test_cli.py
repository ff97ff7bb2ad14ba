"""End-to-end CLI tests, from CSV ingestion to reporting. The test record is synthetic."""

import uuid
from contextlib import redirect_stdout
from io import StringIO

import pytest

from tillhouse.cli import main
from tillhouse.jobs import all_jobs
from tillhouse.plans.lakehouse import Lakehouse
from tillhouse.plans.lakehouse.analyses import ANALYSES, Star

RECORD = "1,2024-04-01 3:7:9,aBc-01234,Lamp,Acme,Toys,2,40.5,1 Elm St,Alby,North,Avia,Ada Lind,Single,Other,1990-02-03"


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Load one valid and one malformed line into a lakehouse and return the CLI arguments that identify it."""
    root = tmp_path_factory.mktemp("lake")
    (root / "raw").mkdir()
    (root / "raw" / "april.csv").write_text(f"{RECORD}\nbroken\n")
    cli_args = [str(root), "--name", f"cli_{uuid.uuid4().hex}"]
    with redirect_stdout(StringIO()) as stdout:
        main(["load", *cli_args, "--clock", "2025-01-05"])
    assert "finished loads: 1" in stdout.getvalue()
    return cli_args


def test_load_populates_reports_and_quarantine(lake, capsys):
    main(["report", *lake, "demographic"])
    main(["report", *lake, "quarantine"])
    main(["report", *lake, "brand-shares"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|Avia|Middle-AgedAdults|Other|1|1|40.5|100.0|" in stdout
    assert "|shape|broken|" in stdout
    assert "|Toys|Acme|1|1|40.5|100.0|" in stdout


def test_all_analyses_run_on_gold_tables(spark, lake):
    star_schema = Star.of(Lakehouse(spark, root=lake[0], name=lake[2]))
    empty_analyses = {
        name
        for name, analysis in ANALYSES.items()
        if not analysis(star_schema).collect()
    }
    assert empty_analyses == {
        "price-outliers",
        "product-pairs",
        "revenue-bridge",
    }, "only these need a second order"


def test_refresh_ages_updates_customers_and_status(spark, lake, capsys):
    main(["refresh-ages", *lake, "--year", "2030"])
    main(["status", *lake])
    stdout = capsys.readouterr().out
    assert spark.table(f"{lake[2]}_gold.dim_customers").first().age == 40
    assert "unfinished loads: none" in stdout
    assert "dim_customers: version 2\n    superseded: " in stdout


def test_report_does_not_create_lakehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="no lakehouse"):
        main(["report", str(tmp_path), "monthly"])
    assert list(tmp_path.iterdir()) == []


def test_job_accepts_options_and_writes_output(spark, sample_dir, tmp_path):
    main(
        [
            "job",
            "top_products_by_country",
            sample_dir,
            "--set",
            "top=2",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert {
        row.sales_rank for row in spark.read.parquet(f"{tmp_path}/out").collect()
    } == {1, 2}


@pytest.mark.parametrize("option", ["nope=1", "time=yesterday"])
def test_invalid_option_exits_with_error_message(sample_dir, option):
    with pytest.raises(SystemExit, match="option"):
        main(["job", "products_as_of", sample_dir, "--set", option])


def test_every_job_is_listed(capsys):
    main(["jobs"])
    listed_jobs = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if not line.startswith(" ")
    }
    assert listed_jobs == set(all_jobs())
