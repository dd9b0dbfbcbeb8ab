"""Tests for the CLI commands, chained as a scheduler would run them."""

import json
import os
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

import tillbook
from tests.compare import assert_rows_equal
from tests.rows import (
    FEATURES_HEADER,
    SALES_HEADER,
    STORES_HEADER,
    make_feature_line,
    write_landing_file,
)
from tillbook.cli.main import COMMANDS, build_parser


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Write sample inputs and provide a command runner that expands ``~`` to ``tmp_path`` and returns stdout."""
    write_landing_file(
        tmp_path / "sales" / "a.csv",
        SALES_HEADER,
        "1,1,05/04/2024,100,True",
        "1,2,,7,False",
    )
    offer_line = make_feature_line(1, "05/04/2024", cpi=8, markdown1=5)
    write_landing_file(tmp_path / "features" / "a.csv", FEATURES_HEADER, offer_line)
    write_landing_file(tmp_path / "stores" / "a.csv", STORES_HEADER, "1,b,5")

    def run_command(command):
        args = build_parser().parse_args(
            [arg.replace("~", str(tmp_path)) for arg in shlex.split(command)]
        )
        args.action(spark, args)
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def jdbc(relational, tmp_path):
    (tmp_path / "jdbc.json").write_text(json.dumps(dict(relational.options)))
    return "--jdbc ~/jdbc.json --connections 2"


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda directory: spark.read.parquet(f"{tmp_path}/{directory}").count()


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([command.name, "--help"])
        assert command.action.__doc__.split()[0] in capsys.readouterr().out


def test_individual_pipeline_steps_from_ingestion_to_reports(
    spark, run, jdbc, relational, database, rows_in
):
    run("clean-sales ~/sales ~/processed")
    assert "loaded" in run(f"load-sales ~/processed {jdbc} --report ~/loaded")
    run(f"load-stores ~/stores {jdbc}")
    run(f"publish-features ~/features {database}")
    run(f"import-tables {database} {jdbc}")
    assert "12.5" in run(f"reports {database} ~/reports")
    assert "null_date" in run(f"check-quality catalog:{database} ~/quality")
    run(f"query store_year_sales catalog:{database} --output ~/years {jdbc}")
    assert_rows_equal(
        relational.read("store_year_sales", ["store"]),
        [(1, 2024, 100.0), (1, None, 7.0)],
    )
    assert [rows_in(name) for name in ("loaded", "quality", "years")] == [1, 17, 2]

    run(f"publish-stores catalog:{database} {database}")
    run(f"publish-enriched catalog:{database} {database}")
    assert_rows_equal(spark.table(f"{database}.stores_clean"), [(1, "B", 5, 1)])
    assert_rows_equal(
        spark.table(f"{database}.sales_enriched").select("customer_visits"), [(12.5,)]
    )


def test_end_to_end_pipeline_commands(run, jdbc, database, rows_in):
    assert "rows_out" in run(
        f"ingest-all ~/sales ~/features ~/stores {database} ~/a {jdbc}"
    )
    assert "107.0" in run(f"run-chain ~/sales ~/features {database} ~/b {jdbc}")
    assert rows_in("b/reports/type_b_april_visits") == 1


def test_landing_file_validation_commands(run, rows_in):
    run("quarantine-sales ~/sales ~/accepted ~/faulty")
    assert "standard" in run("audit-files ~/sales ~/audit")
    run("merge-backfill ~/sales ~/merged ~/skipped")
    run("store-history ~/stores ~/history")
    output_dirs = ["accepted", "faulty", "audit", "skipped", "history"]
    assert [rows_in(name) for name in output_dirs] == [1, 1, 1, 0, 1]


def test_partitioned_table_maintenance_commands(run, database, rows_in):
    run("append-sales ~/sales ~/monthly")
    run("upsert-sales ~/sales ~/monthly ~/aside")
    run("refresh-dept-months ~/sales ~/monthly ~/totals")
    run(f"refresh-sales ~/sales ~/monthly {database} ~/report ~/run --stop-after load")
    run(f"refresh-sales ~/sales ~/monthly {database} ~/report ~/run")
    run("compact ~/monthly")
    run("rebuild-year ~/sales ~/yearly 2024")
    run("upsert-features ~/features ~/weekly --period week")
    output_dirs = ["monthly", "aside", "totals", "report", "yearly", "weekly"]
    assert [rows_in(name) for name in output_dirs] == [2, 1, 1, 2, 1, 1]


def test_catalog_maintenance_commands(spark, run, awkward, database):
    run(f"start-catalog {awkward.folder} {database}")
    run(f"append-backfill ~/sales {database} ~/skipped --extra 'remark string'")
    assert "months_touched" in run(
        f"refresh-catalog ~/sales ~/features {database} ~/refreshed"
    )
    run(
        f"consolidate-history ~/stores ~/sales catalog:{database} ~/sales {database} ~/findings"
    )
    latest_df = spark.table(f"{database}.sales_history").filter("source = 'sales_raw'")
    assert_rows_equal(latest_df.select("store", "dept", "weekly_sales"), [(1, 1, 100)])


def test_partition_and_repair_commands_write_dataset_copies(run, awkward, rows_in):
    run(f"partition sales {awkward.folder} ~/yearly --period year")
    run(f"repair-sales {awkward.folder} ~/repaired")
    assert rows_in("yearly") == awkward.sales.count()
    assert rows_in("repaired") == awkward.sales.distinct().count()


def test_streaming_commands(run, awkward):
    assert "100.0" in run(
        "stream weekly-top-store ~/sales ~/board --csv maxFilesPerTrigger=5"
    )
    assert "100.0" in run(
        f"stream-holiday-averages ~/sales {awkward.folder} ~/averages"
    )
    assert "100.0" in run("stream-offer-sales ~/sales ~/features ~/offers")
    run(f"learn-model {awkward.folder} ~/model 2024-03-01")
    assert "100.0" in run("stream-scores ~/sales ~/model 2024-03-01 ~/scores")


def test_failed_job_exits_with_nonzero_status(landing, tmp_path):
    process = subprocess.run(
        [sys.executable, "-m", "tillbook", "clean-sales", landing, "processed"],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": str(Path(tillbook.__file__).parents[1])},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == 1
    assert "no files matching" in process.stderr
