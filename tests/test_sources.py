from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, call
from urllib.parse import urlparse

import pytest

from shelfmark import scratch, staging
from shelfmark.cli import main
from shelfmark.jobs.load_dump import load_files_strictly, summarize_strict_load
from shelfmark.schemas import PRODUCT, TABLES
from shelfmark.session import session_settings
from shelfmark.sources.csv_files import (
    export_report_csv,
    scan_staging_csv,
    write_staging_csv,
)
from shelfmark.sources.filesystem import Location
from shelfmark.sources.tables import read_catalog, read_table
from shelfmark.sources.text_files import read_dump, read_staging, write_lines
from shelfmark.sources.warehouse import Warehouse, create_warehouse
from tests.helpers import make_df, collect_sorted_rows, sort_rows, write_text

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "60000",
    "spark.sql.files.openCostInBytes": "0",
}


def test_lines_round_trip_across_part_files_and_splits(spark, sample_dir, tmp_path):
    lines_df = read_table(spark, sample_dir, "dump_lines")
    with session_settings(spark, NO_COALESCE_CONF):
        write_lines(lines_df.repartition(5), str(tmp_path / "dump"), ["file_no"])
    expected = collect_sorted_rows(lines_df)
    part_files = sorted(tmp_path.glob("dump/*/part-*"))
    assert len(part_files) > len({path.parent for path in part_files})
    assert b"".join(map(Path.read_bytes, part_files)).decode() == "".join(
        f"{row[2]}\n" for row in expected
    )

    with session_settings(spark, SMALL_SPLITS_CONF):
        actual = collect_sorted_rows(read_dump(spark, str(tmp_path / "dump")).lines)
    # The reader treats CRLF as a single line ending, so the trailing CR is dropped.
    assert actual == [
        (file_no, line_no, text.removesuffix("\r"))
        for file_no, line_no, text in expected
    ]


def test_round_trip_preserves_bom_at_line_start(spark, tmp_path):
    rows = [
        (1 + n // 50, 1 + n % 50, "\ufeff" * (1 + n % 2) + f"Id: {n}")
        for n in range(150)
    ]
    with session_settings(spark, NO_COALESCE_CONF):
        write_lines(
            make_df(spark, "dump_lines", rows), str(tmp_path / "dump"), ["file_no"]
        )
    assert collect_sorted_rows(read_dump(spark, str(tmp_path / "dump")).lines) == rows


@pytest.mark.parametrize("first", ["\ufeffz", None])
def test_staging_csv_preserves_bom_or_null_in_first_row(
    spark, empty_dir, tmp_path, first
):
    rows = [(first,), (" a ",), ('q"\n,',), ("#",)]
    customer_df = make_df(spark, "customer", rows).coalesce(1)
    write_staging_csv(
        {**read_catalog(spark, empty_dir), "customer": customer_df}, str(tmp_path)
    )
    assert collect_sorted_rows(
        scan_staging_csv(spark, str(tmp_path))["customer"]
    ) == sort_rows(rows)


def test_empty_file_is_assigned_a_file_number(spark, tmp_path):
    for name, text in (("a 1.txt", "Id: 1\n"), ("b é.txt", ""), ("c.txt", "Id: 2\n")):
        write_text(tmp_path / "dump" / name, text)
    tables = load_files_strictly(
        spark, str(tmp_path / "dump"), str(tmp_path / "tables")
    )
    assert collect_sorted_rows(
        summarize_strict_load(tables), "file_no", "products"
    ) == [(1, 1), (2, 0), (3, 1)]


def test_load_csv_fails_without_writing_when_staging_files_are_missing(spark, tmp_path):
    write_text(tmp_path / "staging/product.csv", "1,A,,,,,\n")
    cli_args = ["--staging", f"{tmp_path}/staging", "--warehouse", f"{tmp_path}/tables"]
    assert main(["load-csv", *cli_args]) == 1 and not (tmp_path / "tables").exists()


def test_file_and_part_names_use_natural_sort_order(spark, tmp_path):
    files = {
        "d10.txt": "e\r\n\r\nf",
        "d9.txt": "d\n",
        "c/part-100000": "c\n",
        "c/part-99999": "a\nb\n",
    }
    for name, text in files.items():
        write_text(tmp_path / name, text)

    expected = [
        (1, 1, "a"),
        (1, 2, "b"),
        (1, 3, "c"),
        (2, 1, "d"),
        (3, 1, "e"),
        (3, 2, ""),
        (3, 3, "f"),
    ]
    lines_df, files_df = read_dump(spark, str(tmp_path))
    assert collect_sorted_rows(lines_df) == expected
    file_rows = collect_sorted_rows(
        files_df, "file_no", "substring_index(source, '/', -1)", "line_count"
    )
    assert file_rows == [(1, "c", 3), (2, "d9.txt", 1), (3, "d10.txt", 3)]


def test_each_staging_folder_is_a_batch(spark, tmp_path):
    for name in (
        "b2/Customers.csv",
        "b2/Review.csv/part-0",
        "b10/Customers.csv",
        "b10/notes.txt",
    ):
        write_text(tmp_path / name, f"{name}\r\n")

    assert collect_sorted_rows(read_staging(spark, str(tmp_path)).lines) == [
        (1, "Customers.csv", 1, "b2/Customers.csv"),
        (1, "Review.csv", 1, "b2/Review.csv/part-0"),
        (2, "", 1, "b10/notes.txt"),
        (2, "Customers.csv", 1, "b10/Customers.csv"),
    ]


def test_staging_csv_round_trip_only_converts_empty_strings_to_null(
    spark, odd_dir, tmp_path
):
    source_tables = read_catalog(spark, odd_dir)
    write_staging_csv(source_tables, str(tmp_path))
    reloaded_tables = scan_staging_csv(spark, str(tmp_path))

    for table in TABLES:
        rows = collect_sorted_rows(source_tables[table.name], *table.field_names)
        expected = sort_rows(
            [None if value == "" else value for value in row] for row in rows
        )
        assert collect_sorted_rows(reloaded_tables[table.name]) == expected


def test_exported_numbers_pass_bulk_load_validation(spark, empty_dir, tmp_path):
    averages = [5e-324, 1e-7, 0.1, 4.0, 12345678.9, 1e21]
    rows = [
        (n, None, None, None, None, None, average) for n, average in enumerate(averages)
    ]
    write_staging_csv(
        {**read_catalog(spark, empty_dir), "product": make_df(spark, "product", rows)},
        str(tmp_path),
    )

    parsed_df = staging.parse_lines(read_staging(spark, str(tmp_path)).lines, PRODUCT)
    assert (
        collect_sorted_rows(parsed_df.filter("faults IS NULL"), *PRODUCT.columns)
        == rows
    )


def test_scan_staging_csv_fails_on_malformed_row(spark, tmp_path):
    for table in TABLES:
        write_text(tmp_path / table.csv_name, "one,two\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        scan_staging_csv(spark, str(tmp_path))["product_categories"].collect()


@pytest.mark.parametrize("name", ["", "../up", "a/b", "*", "_hidden"])
def test_export_rejects_unsafe_report_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        export_report_csv(spark.range(1), name, str(tmp_path))


def test_transaction_commits_atomically(spark, tmp_path):
    warehouse = create_warehouse(spark, str(tmp_path), {"a": spark.range(1)})
    snapshot_df = warehouse["a"]

    with pytest.raises(
        ValueError, match="Table a is"
    ), warehouse.transaction() as transaction:
        transaction.replace({"b": spark.range(5)})
        transaction.append({"a": spark.range(1).toDF("other")})
    assert list(warehouse) == list(Warehouse(spark, str(tmp_path))) == ["a"]

    with warehouse.transaction() as transaction:
        transaction.append({"a": warehouse["a"].selectExpr("id + 1 AS id")})
        transaction.mark_applied("a", "feed", 3)
    reopened = Warehouse(spark, str(tmp_path))
    assert collect_sorted_rows(reopened["a"]) == [(0,), (1,)]
    assert collect_sorted_rows(snapshot_df) == [(0,)]
    assert reopened.has_applied("a", "feed", 3) and not reopened.has_applied(
        "a", "feed", 4
    )
    assert not create_warehouse(spark, str(tmp_path), {"a": snapshot_df}).has_applied(
        "a", "feed", 3
    )


def test_compaction_preserves_rows_and_applied_batches(spark, tmp_path):
    with Warehouse(spark, str(tmp_path)).transaction() as transaction:
        for batch_id in range(3):
            transaction.append({"a": spark.range(batch_id)})
            transaction.mark_applied("a", "feed", batch_id)

    assert main(["compact", "--warehouse", str(tmp_path)]) == 0

    warehouse = Warehouse(spark, str(tmp_path))
    assert len(warehouse.folders("a")) == 1 and warehouse.has_applied("a", "feed", 2)
    assert collect_sorted_rows(warehouse["a"]) == [(0,), (0,), (1,)]


def test_stale_writer_cannot_overwrite_newer_commit(spark, tmp_path):
    stale_warehouse = Warehouse(spark, str(tmp_path))
    create_warehouse(spark, str(tmp_path), {"a": spark.range(1)})
    with pytest.raises(FileExistsError), stale_warehouse.transaction() as transaction:
        transaction.reset({"a": "id BIGINT"})
    assert read_table(spark, str(tmp_path), "a").count() == 1


def test_cleanup_removes_only_library_created_temp_folders(spark, tmp_path):
    with scratch.temporary_folder(spark, "test") as temp_dir:
        assert temp_dir.startswith(spark.sparkContext.getCheckpointDir())
        assert Path(urlparse(temp_dir).path).is_dir()
    assert not Path(urlparse(temp_dir).path).exists()

    Location(spark, str(tmp_path)).remove_temporary_folder()
    assert tmp_path.is_dir()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize(
    "current", [None, "file:/elsewhere/app", "hdfs://name:1/shared/app"]
)
def test_scratch_root_uses_configured_checkpoint_dir(current):
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": current})
    conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf=conf))
    expected_calls = [] if "shared" in str(current) else [call("hdfs:///shared/")]
    assert spark_context.setCheckpointDir.call_args_list == expected_calls
