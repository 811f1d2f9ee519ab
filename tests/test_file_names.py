"""Landed files load whatever characters their names hold."""

from contactlake.schema import EXPORT_COLUMNS
from contactlake.sources.exports import landing_from_folder


def test_every_line_meets_its_delivery(spark, scratch):
    names = ["plain_calls_20240101.csv", "with blank_calls_20240102.csv", "añejo_calls_20240103.csv", "a%20b_calls_20240104.csv"]
    for name in names:
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write(";".join(EXPORT_COLUMNS) + "\n" + ";".join(["x"] * len(EXPORT_COLUMNS)) + "\n")
    deliveries, lines = landing_from_folder(spark, scratch)
    found = lines.join(deliveries, "delivery_id").select("file_name").collect()
    assert sorted(r.file_name for r in found) == sorted(names)
