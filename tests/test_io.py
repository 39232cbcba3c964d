import csv
import io

import pytest
from retailstar.operators import warehouse as wh
from retailstar.plans import  report
from retailstar.plans.star import build_star
from retailstar.schema import RAW_FIELDS
from retailstar.sources import warehouse
from retailstar.sources.csv import read_sales_csv

from helpers import feed, stores

HEADER = ("Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,"
          "Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit")

# Made-up export lines: a quoted name with a comma and doubled quotes, outer spaces, an empty field,
# a line short of its last two fields, a CRLF ending and an empty line.
LINES = [
    '1,O1,01-02-2021,01-05-2021,Ground,C1,Ann,Household,Land,Town,State,01234,North,P1,Cat,Sub,"Shelf 30"" wide, oak",10.5,2,0,1.5',
    '2,O1,01-02-2021,,Ground,C1," Ann ",Household,Land,Town,State,01234,North,P2,Cat,Sub,Lamp,n/a,1,0,0',
    '3,O2,2021-03-04,2021-03-09,Two Day,C2,Bo,Trade,Land,City,State,A1B 2C3,South,P3,Cat,Sub,Desk,"1,200.5",1',
    '4,O3,3/4/2021,3/6/2021,Ground,C3,Cy,Trade,Land,City,State,5,South,P3,Cat,Sub,Desk,5,1,0,1\r',
    '',
    '5,"",a\rb," ""x"" ",,C9',
    '   ',
]


def test_csv_reader_matches_python_csv(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(("\n".join([HEADER] + LINES) + "\n").encode("utf-8"))
    got = [tuple(r) for r in read_sales_csv(spark, str(path)).collect()]
    expected = []
    for line in LINES:
        if not line:
            continue
        if line.startswith("5,"):
            fields = ["5", "", "a\rb", ' "x" ', None, "C9"]
        else:
            fields = [f or None for f in next(csv.reader(io.StringIO(line.rstrip("\r"))))]
        expected.append(tuple(fields + [None] * (21 - len(fields))))
    assert got == expected
    assert got[0][16] == 'Shelf 30" wide, oak' and got[1][6] == " Ann " and got[2][17] == "1,200.5"


def test_header_is_the_first_line_of_each_file(spark, tmp_path):
    quoted = ",".join(f'"{name}"' for name in HEADER.split(","))
    for name, header in (("a", quoted), ("b", HEADER), ("c", "")):
        (tmp_path / f"{name}.csv").write_text("\n".join([header, f"{name}1,O1", HEADER, f"{name}2,O2"]) + "\n")
    ids = [r.row_id for r in read_sales_csv(spark, str(tmp_path)).collect()]
    assert sorted(ids) == sorted(["a1", "a2", "b1", "b2", "c1", "c2"] + ["Row ID"] * 3)


def test_header_of_a_file_read_by_many_tasks(spark, tmp_path):
    (tmp_path / "big.csv").write_text("\n".join([HEADER] + [f"{i},O{i}" for i in range(20000)]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        lines = read_sales_csv(spark, str(tmp_path))
        assert lines.rdd.getNumPartitions() > 5
        assert sorted(int(r.row_id) for r in lines.collect()) == list(range(20000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def made_up_sales(n):
    return [dict(row_id=i, order_id=f"O{i}", order_date="2021-05-05", customer_id="C1", product_id=f"P{i % 3}",
                 sales=10 + i, profit=1) for i in range(n)]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_failed_run_leaves_the_previous_star(spark, tmp_path, monkeypatch):
    dest = str(tmp_path / "wh")
    with pytest.raises(RuntimeError, match="no completed"):
        warehouse.open_star(spark, dest)
    build_star(feed(spark, made_up_sales(5)), stores(spark), dest=dest)
    before = rows_of(warehouse.open_star(spark, dest).fact)
    monkeypatch.setattr(wh, "number_fact", lambda keyed: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        build_star(feed(spark, made_up_sales(9)), stores(spark), dest=dest)
    assert rows_of(warehouse.open_star(spark, dest).fact) == before


def test_amount_beyond_its_type_is_rejected(spark):
    rows = made_up_sales(2) + [dict(row_id=9, order_id="O9", order_date="2021-05-05", customer_id="C1", product_id="P1", sales="1e20")]
    star = build_star(feed(spark, rows), stores(spark))
    assert star.fact.count() == 2 and [r.reasons for r in star.rejects.collect()] == [["amount"]]


def test_report_continues_after_failure(spark, tmp_path):
    rows = [dict(row_id=i, order_id=f"O{i}", order_date="2021-05-05", customer_id=f"C{i}", product_id="P1",
                 sales=10, profit=1) for i in range(5)]
    star = build_star(feed(spark, rows), stores(spark))
    manifest = report.report_tables(star, str(tmp_path / "r"), ["total_revenue", "no_such_kpi", "store_ranking"])
    got = {r.kpi_name: (r.status, r.row_count) for r in manifest.collect()}
    assert got == {"total_revenue": ("ok", 1), "no_such_kpi": ("failed", None), "store_ranking": ("ok", 5)}
    assert spark.read.parquet(str(tmp_path / "r" / "store_ranking")).count() == 5


def test_run_sql_binds_parameters(spark):
    rows = [dict(row_id=i, order_id=f"O{i}", order_date=f"2021-0{1 + i % 2}-05", customer_id="C1", product_id="P1",
                 sales=10, profit=1) for i in range(6)]
    star = build_star(feed(spark, rows), stores(spark))
    out = warehouse.run_sql(star, "SELECT count(*) AS n FROM sales_fact WHERE order_month = :m", {"m": 2})
    assert out.first().n == 3
