"""CSV exports round-trip their tables."""
from shelfwise.sources import tables
from shelfwise.sources.sinks import read_csv_folder, write_csv_folder


def test_large_export_has_several_files(spark, tmp_path):
    rows = spark.range(0, 1_200_000, 1, 1)
    write_csv_folder(rows, str(tmp_path / "rows"))
    assert len(list((tmp_path / "rows").glob("*.csv"))) == 3
    assert read_csv_folder(spark, str(tmp_path / "rows"), rows.schema).distinct().count() == 1_200_000
