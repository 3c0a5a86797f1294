"""Loading the programmes' own files: columns by header, and text that survives."""

import os

import pytest

from tidewater.sources.exports import EXPORTS, Export, load_exports, read_export

SMALL = Export({"station": "WW.ID", "note": "Comment", "depth": "Depth (m)"}, {"depth": "double"})


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as out:
        out.write(text)


def test_columns_are_found_by_the_header_of_each_file(spark, scratch):
    write(scratch, "a.csv", 'WW.ID,Comment,Depth (m)\n00300,"a, ""b""\nc",1.5\n,NA,x\n" s ","NA",2\n')
    write(scratch, "b 2.csv", 'Depth (m),Extra,"WW.ID",Comment\n3,e,B,\n4,e\n')
    write(os.path.join(scratch, "sub"), "c.csv", "WW.ID,Comment,Depth (m)\n")
    got = sorted((tuple(r) for r in read_export(spark, scratch, SMALL).collect()), key=str)
    wanted = [("00300", 'a, "b"\nc', 1.5), (None, None, None), (" s ", None, 2.0), ("B", None, 3.0), (None, None, 4.0)]
    assert got == sorted(wanted, key=str)


def test_file_without_header_is_an_error(spark, scratch):
    write(scratch, "a.csv", "WW.ID,Comment,Depth (m)\nA,,1\n")
    write(scratch, "b.csv", "WW.ID,Comment\nA,\n")
    with pytest.raises(ValueError, match="b.csv"):
        read_export(spark, scratch, SMALL)


def test_portal_lines_know_their_file_and_order(spark, scratch):
    header = list(EXPORTS["wqp_results"].columns.values())
    for name, columns in (("WQP_a+1.csv", header), ("WQP_b.csv", header[::-1])):
        lines = [",".join(columns)] + [",".join(f"{i}" if c == "ResultIdentifier" else f"{c[:4]} {i}" for c in columns) for i in range(5)]
        write(os.path.join(scratch, "files", "wqp_results"), name, "\n".join(lines) + "\n")
    load_exports(spark, f"{scratch}/files", f"{scratch}/tables", {"wqp_results": EXPORTS["wqp_results"]})
    rows = spark.read.parquet(f"{scratch}/tables/wqp_results.parquet").orderBy("file_name", "line_no").collect()
    assert [(r.file_name, r.result_id) for r in rows] == [(f, i) for f in ("WQP_a+1.csv", "WQP_b.csv") for i in range(5)]
    assert all(r.usgs_pcode == f"USGS {r.result_id}" and r.received_at for r in rows)
