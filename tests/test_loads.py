"""Tests for loading CSV files through the layers: rejected loads, audit logging, restarts and the CLI.

The customer records and malformed lines in these files are synthetic.
"""

from datetime import date
from pathlib import Path

import pytest

from stratamart import cli
from stratamart.feeds import CUSTOMERS, FEEDS, LOCATIONS, PRODUCTS, SALES, to_ddl
from stratamart.plans import views
from stratamart.plans.audit import DataQualityError, LoadAttempt, read_load_history
from stratamart.plans.bronze import load_bronze
from stratamart.plans.lineage import LOADED_FILES
from stratamart.plans.refresh import full_refresh
from stratamart.queries.loads import fact_sales_lineage, load_audit
from stratamart.sources.csv_feeds import Landing
from stratamart.sources.extracts import LINE_ARCHIVE, LINE_ARCHIVE_COLUMNS
from stratamart.sources.line_archive import restore_files
from stratamart.sources.scratch import create_literal_df
from stratamart.sources.warehouse import (
    AUDIT,
    BRONZE,
    GOLD,
    QUARANTINE,
    SILVER,
    Warehouse,
)
from tests.support import RUN_TIME, rows, write_extracts, write_parquet

FILES = {
    "source_crm/cust_info.csv": "header\r\n7,CN7, Ana ,Berg,S,,2020-01-01\r\n",
    "source_crm/prd_info.csv": "header\r\n1,AA-BB-P1,Tent,,R ,2020-01-01,\r\n2,AA-BB-P1,Tent,9,R ,2021-01-01,\r\n",
    "source_crm/sales_details/monday.csv": "header\nO1,P1,7,20240105,20240106,20240110,,2,-5\n",
    "source_crm/sales_details/late/tuesday.csv": "header\n\nO2,P2,8,20240230,0,,3,1,3\nshort,line\n",
    "source_erp/CUST_AZ12.csv": "﻿CID,BDATE,GEN\r\nNASCN7,1990-05-01,F\r\n",
    "source_erp/LOC_A101.csv": "CID,COUNTRY\r\nCN-7,DE\r\n",
    "source_erp/PX_CAT_G1V2.csv": "ID,CAT,SUBCAT,MAINTENANCE\r\nAA_BB,Shelter,Tents,No",
}
FACT_ROWS = [
    ("O1", 1, 1, date(2024, 1, 5), date(2024, 1, 6), date(2024, 1, 10), 5, 2, 10),
    ("O2", None, None, None, None, None, 3, 1, 3),
]
ELEVEN_BAD_LINES = {"source_crm/sales_details/broken.csv": "header\n" + "bad\n" * 11}


def write_landing_files(spark, base_dir: Path, files: dict[str, str]) -> Landing:
    for name, text in files.items():
        (base_dir / "landing" / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / "landing" / name).write_bytes(text.encode())
    return Landing(spark, str(base_dir / "landing"))


def get_step_outcomes(warehouse, layer, attempt_no):
    steps_df = read_load_history(warehouse).filter(
        f"layer = '{layer}' AND attempt_no = {attempt_no} AND step_no IS NOT NULL"
    )
    return [outcome for _, outcome in rows(steps_df.select("step_no", "outcome"))]


def test_failed_refresh_publishes_nothing_and_resumes_from_audit_log(
    spark, warehouse, tmp_path
):
    landing = write_landing_files(spark, tmp_path, FILES | ELEVEN_BAD_LINES)
    with pytest.raises(DataQualityError, match="broken.csv has 11 bad lines"):
        full_refresh(warehouse, landing, RUN_TIME, load_id="night")
    assert get_step_outcomes(warehouse, BRONZE, 1) == [
        "loaded",
        "loaded",
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert read_load_history(warehouse).filter("error LIKE '%broken.csv%'").count() == 2
    first_attempt_files = warehouse.read(BRONZE, PRODUCTS.name).inputFiles()

    # A new prefix simulates a new session with no catalog entries from the first attempt.
    reopened = Warehouse(spark, warehouse.root, prefix="reopened_")
    with pytest.raises(DataQualityError, match="O2 has the impossible date 20240230"):
        full_refresh(
            reopened,
            landing,
            RUN_TIME,
            max_bad_lines=11,
            strict_dates=True,
            load_id="night",
        )
    assert get_step_outcomes(reopened, BRONZE, 2) == [
        "kept",
        "kept",
        "loaded",
        "loaded",
        "loaded",
        "loaded",
    ]
    assert not spark.catalog.tableExists(reopened.name(GOLD, views.FACT_SALES))

    assert (
        rows(
            full_refresh(reopened, landing, RUN_TIME, load_id="night").layers.star.fact
        )
        == FACT_ROWS
    )
    assert get_step_outcomes(reopened, SILVER, 2) == [
        "kept",
        "kept",
        "loaded",
        "loaded",
        "loaded",
        "loaded",
    ]
    assert reopened.read(BRONZE, PRODUCTS.name).inputFiles() == first_attempt_files


def test_rejected_or_missing_delivery_preserves_existing_rows(
    spark, warehouse, tmp_path
):
    load_bronze(warehouse, write_landing_files(spark, tmp_path, FILES))
    with pytest.raises(DataQualityError):
        load_bronze(warehouse, write_landing_files(spark, tmp_path, ELEVEN_BAD_LINES))
    with pytest.raises(FileNotFoundError, match="cust_info"):
        load_bronze(warehouse, Landing(spark, str(tmp_path / "mistyped")))
    assert warehouse.read(BRONZE, CUSTOMERS.name).count() == 1
    assert warehouse.read(BRONZE, SALES.name).count() == 2
    assert warehouse.read(QUARANTINE, SALES.name).count() == 12


def test_errors_are_audited_and_table_overwritten_by_another_load_needs_reload(
    warehouse,
):
    def fail_on_products(feed):
        if feed is PRODUCTS:
            raise OSError("disk lost")
        return {"rows_loaded": 1}

    for load_id in ("first", "second"):
        with pytest.raises(OSError):
            LoadAttempt(warehouse, BRONZE, load_id).run(fail_on_products)
    assert rows(
        read_load_history(warehouse, "first").filter("step_no = 2").select("error")
    ) == [("disk lost",)]
    assert CUSTOMERS not in LoadAttempt(warehouse, BRONZE, "second").unfinished
    assert LoadAttempt(warehouse, BRONZE, "first").unfinished == list(FEEDS)


def test_only_header_is_dropped_from_file_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    landing = write_landing_files(
        session, tmp_path, {"source_erp/LOC_A101.csv": "CID,COUNTRY\r\n" * 301}
    )
    assert landing.lines(LOCATIONS).rdd.getNumPartitions() > 5
    assert (
        rows(landing.delivery(LOCATIONS).rows.drop("source_file"))
        == [("CID", "COUNTRY")] * 300
    )


def test_blank_first_line_is_treated_as_header_and_files_are_read_once(spark, tmp_path):
    blank_header_files = {
        f"source_erp/LOC_A101/{n}.csv": f"{header}\nA,US\nB,DE\n \n"
        for n, header in enumerate(["", " ", "\r"])
    }
    delivery = write_landing_files(spark, tmp_path, blank_header_files).delivery(
        LOCATIONS
    )
    write_landing_files(spark, tmp_path, dict.fromkeys(blank_header_files, ""))
    assert (
        rows(delivery.rows.drop("source_file")) == [("A", "US")] * 3 + [("B", "DE")] * 3
    )
    assert rows(delivery.bad_lines.select("line_text")) == [(" ",)] * 3
    assert (delivery.file_count, delivery.most_bad_lines) == (3, 1)


def test_skipped_step_leaves_bronze_and_quarantine_tables_unchanged(
    spark, warehouse, tmp_path
):
    locations_path = "source_erp/LOC_A101.csv"
    load_bronze(
        warehouse,
        write_landing_files(
            spark, tmp_path, FILES | {locations_path: "header\nOLD,US\nold bad line\n"}
        ),
    )
    with pytest.raises(DataQualityError):
        load_bronze(
            warehouse,
            write_landing_files(
                spark,
                tmp_path,
                ELEVEN_BAD_LINES | {locations_path: "header\nNEW,US\nnew bad\n"},
            ),
        )
    assert rows(warehouse.read(BRONZE, LOCATIONS.name)) == [("OLD", "US")]
    assert rows(warehouse.read(QUARANTINE, LOCATIONS.name).select("line_text")) == [
        ("old bad line",)
    ]


def test_archived_file_restored_in_chunks_counts_as_one_file(spark):
    lines = [
        (5, LOCATIONS.name, n, f"K{n},US" if n % 10 else "bad") for n in range(1, 51)
    ]
    landing = restore_files(
        create_literal_df(spark, lines, to_ddl(LINE_ARCHIVE_COLUMNS)), lines_per_piece=7
    )
    delivery = landing.delivery(LOCATIONS)
    assert delivery.file_count == 1
    assert delivery.rows.count() == 44
    assert [
        count for _, count in rows(delivery.bad_lines.groupBy("source_file").count())
    ] == [5]


def test_load_audit_returns_failed_and_skipped_steps(spark, tmp_path):
    write_parquet(tmp_path / f"{CUSTOMERS.name}.parquet", CUSTOMERS.columns, [])
    steps = {
        step.table_name: step for step in load_audit(spark, str(tmp_path)).collect()
    }
    assert [steps[feed.name].outcome for feed in FEEDS] == [
        "loaded",
        "failed",
        *["skipped"] * 4,
    ]
    assert PRODUCTS.name in steps[PRODUCTS.name].error
    assert steps[CUSTOMERS.name].seconds > 0 and steps[PRODUCTS.name].seconds > 0


def test_lineage_load_increments_batch_id_and_records_source_files(
    in_warehouse, warehouse, tmp_path
):
    lines = {
        1: (SALES, "O1,P1,7,,,,,,"),
        3: (CUSTOMERS, "7,K,,,,,"),
        2: (CUSTOMERS, "7,K,,,,,"),
    }
    input_dir = write_extracts(
        tmp_path,
        {LINE_ARCHIVE: [(n, feed.name, 2, text) for n, (feed, text) in lines.items()]},
    )
    for batch_id in (1, 2):
        lineage_df = fact_sales_lineage(in_warehouse, str(input_dir))
        assert rows(lineage_df) == [
            ("O1", None, None, 7, None, 1, 2, None, None, None, None, batch_id)
        ]
    loaded_files_df = (
        warehouse.batch_table(AUDIT, LOADED_FILES)
        .read()
        .select("batch_id", "file_id", "run_time")
    )
    assert rows(loaded_files_df) == [
        (batch_id, file_id, RUN_TIME) for batch_id in (1, 2) for file_id in (1, 2, 3)
    ]


def test_cli_refreshes_checks_and_reports(spark, tmp_path, capsys):
    def run_cli(*args):
        exit_code = cli.main(
            [*map(str, args), "--run-time", "2025-01-01"], spark.newSession()
        )
        return exit_code, "".join(capsys.readouterr())

    root = tmp_path / "mart"
    landing_dir = write_landing_files(spark, tmp_path, FILES).folder
    assert run_cli("check", root)[0] == cli.REFUSED
    exit_code, output = run_cli("headers", landing_dir)
    assert (
        exit_code == cli.CHECKS_FAILED
        and "monday.csv" in output
        and "source_erp" not in output
    )
    exit_code, output = run_cli(
        "refresh", root, landing_dir, "--max-bad-lines", 0, "--load-id", "night"
    )
    assert exit_code == cli.REFUSED and "--load-id night" in output
    assert run_cli("refresh", root, landing_dir, "--load-id", "night")[0] == cli.OK
    exit_code, output = run_cli("check", root)
    assert exit_code == cli.CHECKS_FAILED and "fact_orphans" in output
    assert (
        "Germany" in run_cli("sql", root, "SELECT country FROM gold.dim_customers")[1]
    )
    quarantine_sql = "SELECT line_text FROM later_quarantine.crm_sales_details"
    assert "short,line" in run_cli("sql", root, quarantine_sql, "--prefix", "later_")[1]
    assert (
        run_cli("run", "gold_fact_sales", root, "--output", tmp_path / "fact")[0]
        == cli.OK
    )
    assert rows(spark.read.parquet(str(tmp_path / "fact"))) == FACT_ROWS
    assert cli.main(["list"]) == cli.OK and "sales_cube" in capsys.readouterr().out
