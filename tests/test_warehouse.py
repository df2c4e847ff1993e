"""Tests for warehouse storage: shared directories, write safety, and the star schema build."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallymart.jobs import build, suite
from tallymart.operators.lineage import materialize, release
from tallymart.plans import queries
from tallymart.sources import folders, schemas
from tallymart.sources.warehouse import Revision, Warehouse, WarehouseError
from tests.support import (
    Stop,
    customer,
    files_by_month,
    line,
    product,
    rows,
    collect_sorted_rows,
    stopping_at,
    read_stored_table,
    write_file,
)


def make_fake_session(master, shared_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={folders.SHARED_DIR_CONF_KEY: shared_dir}, sparkContext=context
    )


def test_scratch_paths_use_configured_shared_dir():
    assert folders.new_shared_path(
        make_fake_session("yarn", "hdfs:///shared/"), "job"
    ).startswith("hdfs:///shared/tallymart/")


def test_shared_dir_is_required_except_in_local_mode():
    assert Path(
        folders.new_shared_path(make_fake_session("local[2]", None), "job")
    ).is_absolute()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.new_shared_path(make_fake_session("yarn", None), "job")


def test_materialized_dataframe_is_read_from_shared_dir(spark):
    materialized_df = materialize(spark.range(5))
    shared_dir = folders.qualify_path(
        spark, folders.new_shared_path(spark, "job")
    ).rpartition("/")[0]
    assert collect_sorted_rows(materialized_df) == [(i,) for i in range(5)]
    assert folders.qualify_path(spark, materialized_df.inputFiles()[0]).startswith(
        shared_dir
    )


def test_release_deletes_only_materialized_files(spark, warehouse):
    source_df = Warehouse(spark, warehouse(sales=[line()])).read(schemas.SALES)
    materialized_df = materialize(source_df)
    files = materialized_df.inputFiles() + source_df.inputFiles()
    release(materialized_df, source_df, materialized_df)
    assert [folders.exists(spark, file) for file in files] == [False, True]


def test_failed_write_leaves_unversioned_table_unchanged(spark, output):
    target = Warehouse(spark, output)
    target.write("numbers", spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        target.write(
            "numbers",
            spark.range(2).selectExpr("bigint(raise_error('made-up failure')) AS id"),
        )
    assert collect_sorted_rows(target.table("numbers")) == [(0,), (1,)]


def test_readers_have_snapshot_isolation_and_conflicting_commit_fails(spark, output):
    def stage_overwrite(row_count):
        txn = Revision(Warehouse(spark, output))
        txn.replace("numbers", spark.range(row_count, numPartitions=1))
        return txn

    stage_overwrite(1).publish()
    reader = Warehouse(spark, output)
    assert reader.table("numbers").count() == 1
    for row_count in range(2, 7):
        stage_overwrite(row_count).publish()
    first_txn = stage_overwrite(7)
    conflicting_txn = stage_overwrite(8)
    first_txn.publish()
    with pytest.raises(WarehouseError, match="another job"):
        conflicting_txn.publish()

    assert (
        reader.table("numbers").count(),
        read_stored_table(spark, output, "numbers").count(),
    ) == (1, 7)
    superseded_dirs = Warehouse(spark, output).superseded_folders()
    assert len(superseded_dirs) == 7
    assert set(superseded_dirs).isdisjoint(first_txn.target.paths("numbers"))


def test_failed_build_publishes_nothing_and_preserves_previous_warehouse(
    spark, warehouse, output
):
    with stopping_at("publish"), pytest.raises(Stop):
        build.warehouse_build(spark, warehouse(sales=[line()]), output)
    with pytest.raises(WarehouseError, match="did not finish"):
        suite.report_suite_run(spark, output)

    build.warehouse_build(spark, warehouse(sales=[line()]), output)
    corrupt_dir = warehouse(sales=None, customers=[customer("c1")])
    write_file(
        Path(corrupt_dir, "fact_sales.parquet", "1.parquet"),
        schemas.SALES,
        [line(total=99)],
    )
    Path(corrupt_dir, "fact_sales.parquet", "2.parquet").write_text(
        "corrupted on purpose"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="2.parquet"):
        build.warehouse_build(spark, corrupt_dir, output)

    assert rows(queries.executive_kpis(spark, output))[0] == (
        "Total Revenue",
        10,
        "EUR",
    )
    assert read_stored_table(spark, output, "dim_customer").isEmpty()


def test_reports_reject_missing_column_and_partially_written_table(spark, warehouse):
    warehouse_dir = warehouse(sales=[line()])
    queries.executive_kpis(spark, warehouse_dir)
    columns = {
        name: dtype
        for name, dtype in schemas.SALES.columns.items()
        if name != "cost_total"
    }
    write_file(
        Path(warehouse_dir, "fact_sales.parquet"),
        schemas.TableSpec("fact_sales", columns),
        [],
    )
    with pytest.raises(
        WarehouseError, match="cost_total should be decimal.18,2. but is missing"
    ):
        queries.executive_kpis(spark, warehouse_dir)

    warehouse_dir = warehouse(sales=None)
    write_file(
        Path(warehouse_dir, "fact_sales.parquet", "1.parquet"), schemas.SALES, [line()]
    )
    Path(warehouse_dir, "fact_sales.parquet", "_temporary").mkdir()
    with pytest.raises(WarehouseError, match="fact_sales is unfinished"):
        suite.report_suite_run(spark, warehouse_dir)


def test_append_does_not_commit_temporary_files_from_interrupted_write(spark, output):
    target = Warehouse(spark, output)
    df = spark.range(3, numPartitions=1)
    target.write("finished", df)
    shutil.copytree(
        target.path("finished"),
        f"{target.path('stopped')}/_temporary/0/task_202401010000_0001_m_000000",
    )

    assert collect_sorted_rows(target.append_new("stopped", df, ["id"])) == [
        (0,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        target.append_new("stopped", spark.range(2, 4), ["id"])
    ) == [(0,), (1,), (2,), (3,)]


@pytest.mark.parametrize(
    "spelling", ["{folder}", "file://{folder}/elsewhere/../", "{link}"]
)
def test_job_rejects_output_path_that_resolves_to_source(
    spark, warehouse, tmp_path, spelling
):
    warehouse_dir = warehouse(sales=[line()])
    link = tmp_path / "link"
    link.symlink_to(warehouse_dir)
    with pytest.raises(WarehouseError, match="replace the tables it reads"):
        build.warehouse_build(
            spark, warehouse_dir, spelling.format(folder=warehouse_dir, link=link)
        )
    assert Warehouse(spark, warehouse_dir).read(schemas.SALES).count() == 1


def test_build_reports_all_source_validation_errors_and_writes_nothing(
    spark, warehouse, output
):
    warehouse_dir = warehouse(budget=None)
    invalid_spec = schemas.TableSpec(
        "dim_sales_rep", {"rep_id": schemas.INT, "rep_name": schemas.TEXT}
    )
    write_file(Path(warehouse_dir, "dim_sales_rep.parquet"), invalid_spec, [])

    with pytest.raises(WarehouseError) as exc_info:
        build.warehouse_build(spark, warehouse_dir, output)

    assert "rep_id should be string but is int" in str(exc_info.value)
    assert "team should be string but is missing" in str(exc_info.value)
    assert "fact_budget is missing" in str(exc_info.value)
    assert not list(Path(output).iterdir())


def test_build_overwrites_existing_tables_and_reports_constraint_violations(
    spark, warehouse, awkward_folder, output
):
    build.warehouse_build(spark, awkward_folder, output)
    warehouse_dir = warehouse(
        sales=[line(currency=None, discount_pct=None, rep_id=None, product_id="p9")]
        * 2,
        customers=[customer("c1", country_code="FR")],
        products=[product("p1", product_name=None), product("p1")],
    )

    summary_df = build.warehouse_build(spark, warehouse_dir, output)

    assert rows(summary_df.filter("table_name = 'fact_sales'")) == [
        ("fact_sales", 2, 2, 20)
    ]
    assert (
        rows(read_stored_table(spark, output, "fact_sales"), "currency", "discount_pct")
        == [("EUR", 0)] * 2
    )
    assert collect_sorted_rows(
        read_stored_table(spark, output, build.CONSTRAINT_VIOLATIONS)
    ) == [
        ("dim_customer", "allowed values", "country_code", 1),
        ("dim_product", "key", "product_id", 1),
        ("dim_product", "not null", "product_name", 1),
        ("fact_sales", "foreign key", "product_id", 2),
    ]
    Warehouse(spark, output).verify(*schemas.STAR_SOURCES, schemas.CALENDAR)


def test_build_partitions_sales_by_month_and_sorts_by_date(spark, warehouse, output):
    january_dates = ["2024-01-30", "2024-01-01", "2024-01-15"]
    build.warehouse_build(
        spark, warehouse(sales=map(line, [None, "2024-03-01", *january_dates])), output
    )

    files = files_by_month(spark, output, "fact_sales")
    assert {month: len(paths) for month, paths in files.items()} == {
        "2024-01": 1,
        "2024-03": 1,
        "undated": 1,
    }
    pruned_df = Warehouse(spark, output).read(schemas.SALES, ["2024-01"])
    assert set(pruned_df.inputFiles()) == files["2024-01"]
    assert rows(pruned_df, "invoice_date") == [(day,) for day in sorted(january_dates)]


def test_apply_defaults_is_idempotent_and_preserves_schemas(
    spark, awkward_folder, output
):
    assert all(
        filled > 0
        for (filled,) in rows(
            build.apply_defaults(spark, awkward_folder, output), "filled_rows"
        )
    )
    Warehouse(spark, output).verify(
        schemas.CUSTOMERS, schemas.PRODUCTS, schemas.SALES, schemas.BUDGET
    )
    assert rows(build.apply_defaults(spark, output), "filled_rows") == [(0,)] * 5
