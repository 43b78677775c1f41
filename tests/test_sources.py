import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from patternlab.sources.plant_lines import parse_plant_lines, read_plant_text
from patternlab.sources.rating_lines import read_rating_text
from tests.oracle import rows_of


def test_plant_text_numbered_in_file_order_across_splits(spark, sf, scratch_dir):
    src = spark.read.parquet(f"{sf}/plant_lines.parquet").orderBy("line_no")
    lines = [r.line for r in src.collect()]
    folder = os.path.join(scratch_dir, "plants")
    os.makedirs(folder)
    # two files; the first is large enough to be read as several splits
    half = len(lines) // 2
    for name, chunk in [("a.txt", lines[:half]), ("b.txt", lines[half:])]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(chunk) + "\n")
    prev = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        numbered = read_plant_text(spark, folder)
        got = [(r.line_no, r.line) for r in numbered.orderBy("line_no").collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", prev)
    assert got == list(enumerate(lines))
    baskets = parse_plant_lines(numbered)
    want = parse_plant_lines(src.select((F.row_number().over(Window.orderBy("line_no")) - 1).alias("line_no"), "line"))
    assert sorted(rows_of(baskets)) == sorted(rows_of(want))


def test_rating_text_files_parse_and_quarantine(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ratings")
    os.makedirs(folder)
    # made-up rating lines, two of them malformed
    with open(os.path.join(folder, "r.dat"), "w", encoding="utf-8") as fh:
        fh.write("1::10::5::1700000000\n2::20::3.5::1700000001\nbad line\n3::30::9::1700000002\n")
    good, bad = read_rating_text(spark, folder)
    assert sorted(rows_of(good)) == [(1, 10, 5.0, 1700000000), (2, 20, 3.5, 1700000001)]
    assert sorted(r.line for r in bad.collect()) == ["3::30::9::1700000002", "bad line"]
