import pytest

from shelfmark.schemas import TABLES
from shelfmark.sources import csv_files
from shelfmark.sources.filesystem import VERSIONS_DIR
from shelfmark.sources.text_files import read_staging
from tests.helpers import make_df, collect_sorted_rows


def read_saved_report(spark, output_dir) -> list[tuple]:
    return collect_sorted_rows(
        csv_files.read_report_csv(spark, "totals", str(output_dir), "id BIGINT")
    )


def test_overwriting_report_archives_entire_previous_directory(spark, tmp_path):
    csv_files.export_report_csv(
        spark.range(2, numPartitions=1), "totals", str(tmp_path)
    )
    (tmp_path / "totals.csv" / "notes.txt").write_text("checked by hand")

    csv_files.export_report_csv(spark.range(5, 6), "totals", str(tmp_path))

    assert read_saved_report(spark, tmp_path) == [(5,)]
    [archived_dir] = (tmp_path / VERSIONS_DIR).iterdir()
    assert (archived_dir / "notes.txt").read_text() == "checked by hand"
    assert [part.read_text() for part in archived_dir.glob("part-*")] == ["id\n0\n1\n"]


def test_failed_write_preserves_previous_report(spark, tmp_path):
    csv_files.export_report_csv(spark.range(2), "totals", str(tmp_path))
    failing_df = spark.range(1, numPartitions=1).selectExpr(
        "IF(id = 0, raise_error('stop'), id) id"
    )

    with pytest.raises(Exception, match="stop"):
        csv_files.export_report_csv(failing_df, "totals", str(tmp_path))

    assert read_saved_report(spark, tmp_path) == [(0,), (1,)]


def test_replaced_staging_files_are_not_loaded(spark, tmp_path):
    tables = {table.name: make_df(spark, table.staging_ddl, []) for table in TABLES}
    for customer in ("old", "new"):
        tables["customer"] = make_df(spark, "id_customer STRING", [(customer,)])
        csv_files.write_staging_csv(tables, str(tmp_path))

    assert collect_sorted_rows(
        read_staging(spark, str(tmp_path)).lines, "line_text"
    ) == [("new",)]
    assert collect_sorted_rows(
        csv_files.scan_staging_csv(spark, str(tmp_path))["customer"]
    ) == [("new",)]
