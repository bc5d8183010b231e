"""Test shuffle volume when repairing a large review table with few invalid rows."""

from shelfmark.jobs.repair import repair_catalog
from shelfmark.sources.tables import read_catalog
from shelfmark.sources.warehouse import Warehouse
from tests.helpers import collect_sorted_rows, write_data_folder
from tests.workload import workload


def test_repair_shuffles_only_hashes_of_valid_reviews(spark, tmp_path):
    valid_rows = [(n, 1, None, "ann", 5, n) for n in range(20_000)]
    invalid_rows = [
        (20_000, 1, None, "ann", 5, 7),
        (20_001, 2, None, "ann"),
        (20_002, 1, None, "bo"),
    ]
    data_dir = write_data_folder(
        tmp_path / "stored",
        product=[(1, "A")],
        customer=[("ann",)],
        review=valid_rows + invalid_rows,
    )
    target = Warehouse(spark, str(tmp_path / "copy"))

    with workload(spark) as metrics:
        changes = collect_sorted_rows(
            repair_catalog(read_catalog(spark, data_dir), target), "row_key", "action"
        )

    assert changes == [("20000", "repeat"), ("20001", "orphan"), ("20002", "orphan")]
    assert target["review"].count() == len(valid_rows)
    assert 0 < metrics["rows_shuffled"] < 1.5 * len(valid_rows)
