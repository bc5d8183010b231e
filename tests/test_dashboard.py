from shelfmark.cli import main
from shelfmark.jobs import dashboard
from shelfmark.reports.products import STATS_TABLES, product_by_asin
from shelfmark.session import session_settings
from shelfmark.sources.tables import read_catalog, read_tables
from tests.helpers import (
    make_df,
    read_csv_parts,
    collect_sorted_rows,
    write_data_folder,
    write_text,
)
from tests.sample_dump import SAMPLE_DUMP, SAMPLE_TABLES, record

EXPECTED_TOP_FIVE = [
    ["id_product", "title", "quantidade_reviews"],
    ["1", 'Rivers: A "Field" Guide, Vol. 1', "3"],
    ["2", "The Id: Night Songs", "1"],
    ["0", "", "0"],
    ["3", "", "0"],
]


def test_failed_report_does_not_stop_remaining_reports(spark, tmp_path):
    tables = read_catalog(spark, write_data_folder(tmp_path / "data", **SAMPLE_TABLES))
    output_dir = tmp_path / "new" / "reports"
    dashboard.run_reports(
        spark, tables, str(output_dir), {dashboard.REVIEW_COUNT_REPORT: "SELECT 'old'"}
    )
    reports = {
        "misspelt": "SELECT * FROM prodcut",
        "failing": "SELECT CAST(title AS INT) FROM Product",
        "nothing": "SELECT id_product FROM View_review WHERE downloaded > 99 ORDER BY 1",
        **dashboard.DASHBOARD_REPORTS,
    }

    statuses = dashboard.run_reports(spark, tables, str(output_dir), reports)

    assert [status.row_count for status in statuses] == [None, None, 0, 1, 4, 1]
    assert "prodcut" in statuses[0].error
    assert read_csv_parts(output_dir / "01_contagem_total_produtos.csv") == [
        [["total_de_produtos"], ["4"]]
    ]
    assert read_csv_parts(output_dir / "02_top_5_produtos_com_mais_reviews.csv") == [
        EXPECTED_TOP_FIVE
    ]
    assert read_csv_parts(output_dir / "03_quantidade_de_review.csv") == [
        [["count"], ["4"]]
    ]


def test_ranking_export_is_sorted_across_part_files(spark, sample_dir, tmp_path):
    tables = read_tables(spark, sample_dir, "product", "review")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        dashboard.export_review_ranking(**tables, output_dir=str(tmp_path))

    parts = read_csv_parts(tmp_path / "review_ranking.csv")
    assert len(parts) > 1
    assert all(
        part[0] == ["pos", "id_product", "title", "quantidade_reviews"]
        for part in parts
    )
    ranks = [int(row[0]) for part in parts for row in part[1:]]
    assert ranks == list(range(1, tables["product"].count() + 1))


def test_product_lookup_handles_unknown_and_duplicate_asins(spark):
    tables = {name: make_df(spark, name, SAMPLE_TABLES[name]) for name in STATS_TABLES}
    assert product_by_asin("11' OR '1' = '1", **tables).collect() == []

    tables["product"] = make_df(
        spark, "product", [(n, "SAME") for n in range(1_500, -1, -1)]
    )
    rows = collect_sorted_rows(
        product_by_asin("SAME", **tables), "id_product", "downloaded"
    )
    assert len(rows) == 1_501 and rows[:3] == [(0, 0), (1, 3), (2, 1)]


def test_cli_end_to_end_from_dump_to_reports(spark, tmp_path, capsys):
    dump_path = write_text(tmp_path / "dump.txt", SAMPLE_DUMP)
    warehouse_dir = str(tmp_path / "tables")
    output_args = ["--output-dir", str(tmp_path / "out")]

    assert (
        main(["run", "--input", dump_path, "--warehouse", warehouse_dir, *output_args])
        == 0
    )
    assert read_csv_parts(
        tmp_path / "out" / f"{dashboard.TOP_REVIEWED_REPORT}.csv"
    ) == [EXPECTED_TOP_FIVE]

    crawl_path = write_text(
        tmp_path / "crawl.txt", record(4, "NEW", "NEWCOMER") + "|Books[10]|New[15]"
    )
    assert main(["merge", "--input", crawl_path, "--warehouse", warehouse_dir]) == 0
    assert main(["audit", "--data-dir", warehouse_dir]) == 0

    invalid_sql_path = write_text(
        tmp_path / "broken.sql", "SELECT nothing FROM product"
    )
    assert (
        main(
            [
                "report",
                "--data-dir",
                warehouse_dir,
                *output_args,
                "--product-asin",
                "NEW",
                "--sql",
                invalid_sql_path,
            ]
        )
        == 1
    )
    assert read_csv_parts(tmp_path / "out" / "product_by_asin.csv")[-1][1][:2] == [
        "4",
        "NEW",
    ]

    assert main(["query", "category_paths", "--data-dir", warehouse_dir]) == 0
    assert "|Books[10]|New[15]" in capsys.readouterr().out
