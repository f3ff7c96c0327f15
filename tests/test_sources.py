"""Round trips through the file sources and sinks, and the snapshot store's refusals."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import json
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from refcurate.plans.ingest import LoadError, ingest_edited_copy, new_store_from
from refcurate.sources.readers import import_feed, read_delimited
from refcurate.sources.request_files import read_request_files, whole_files
from refcurate.sources.snapshots import SnapshotError, SnapshotStore, exit_status, validate_replacement
from refcurate.sources.writers import write_release_csv, write_sql_dump


def _concat_parts(folder: str, pattern: str = "part-*") -> str:
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(folder, pattern))))


def _new_dir() -> str:
    return tempfile.mkdtemp(prefix="refcurate-test-")


def test_release_csv_round_trip_keeps_quotes_newlines_and_accents(spark):
    rows = [
        (3, "Émeu \"big\"", "line one\nline two", None),
        (1, "comma, inside", None, 7),
        (2, "", "plain", 0),
    ]
    df = spark.createDataFrame(rows, "pos long, taxon_name string, notes string, aust_rli_2010 int")
    out = os.path.join(_new_dir(), "csv")
    write_release_csv(df.repartition(3), out)
    text = _concat_parts(out)
    lines = text.split("\n")
    assert lines[0] == '"taxonName","notes","austRli2010"'
    parsed = list(csv.reader(io.StringIO(text)))
    assert parsed[1] == ["comma, inside", "", "7"]
    assert parsed[2] == ["", "plain", "0"]
    assert parsed[3] == ['Émeu "big"', "line one\nline two", ""]
    assert '"Émeu ""big"""' in text and ',7\n' in text  # numbers bare, quotes doubled


def test_sql_dump_literals_and_order(spark):
    rows = [
        (2, "it's", Decimal("0.5"), True, dt.datetime(2025, 1, 2, 3, 4, 5, 678)),
        (1, None, None, None, None),
        (None, "line\nbreak", Decimal("1.0"), False, None),
    ]
    df = spark.createDataFrame(rows, "taxon_sort long, name string, change decimal(3,1), flag boolean, ts timestamp")
    out = os.path.join(_new_dir(), "sql")
    write_sql_dump(df, "taxa", out, ["taxon_sort"])
    text = _concat_parts(out)
    assert text.startswith('CREATE TABLE "taxa" (')
    inserts = [line for line in text.split(";\n") if line.startswith("INSERT")]
    assert inserts[0].endswith("VALUES (1, NULL, NULL, NULL, NULL)")
    assert inserts[1].endswith("VALUES (2, 'it''s', 0.5, TRUE, '2025-01-02 03:04:05')")
    assert "VALUES (NULL, 'line\nbreak', 1.0, FALSE, NULL)" in inserts[2]


def test_read_delimited_round_trip_and_failures(spark):
    folder = _new_dir()
    good = os.path.join(folder, "good.txt")
    with open(good, "w", encoding="utf-8") as f:
        f.write('"u1";"5a/b";"note ""quoted""\nsecond line";"3"\n"u2";;"";\n')
    schema = "taxon_id string, change_class string, note string, score int"
    rows = [tuple(r) for r in read_delimited(spark, good, schema).collect()]
    assert rows == [("u1", "5a/b", 'note "quoted"\nsecond line', 3), ("u2", None, "", None)]
    for bad_text in ('"u1";"a";"b"\n', '"u1";"a";"b";"x"\n'):
        bad = os.path.join(folder, f"bad{len(bad_text)}.txt")
        with open(bad, "w", encoding="utf-8") as f:
            f.write(bad_text)
        with pytest.raises(Exception):
            read_delimited(spark, bad, schema).collect()


def test_import_feed_headers_repeats_and_types(spark):
    folder = _new_dir()
    path = os.path.join(folder, "list.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('Taxon Name,Taxon sort,Unnamed: 18,Score,population,population\n')
        f.write('"Emu",12,"",1.5,"a","other"\n')
        f.write('"Kiwi","",,2,"b","more"\n')
    loaded = import_feed(spark, path)
    assert loaded.n_rows == 2 and loaded.repeated == ["population"]
    assert loaded.rows.columns == ["taxon_name", "taxon_sort", "extra_unnamed__18", "score", "population"]
    types = dict(loaded.rows.dtypes)
    assert types["taxon_sort"] == "bigint" and types["score"] == "decimal(38,10)" and types["taxon_name"] == "string"
    got = sorted((r.taxon_name, r.taxon_sort, r.population) for r in loaded.rows.collect())
    assert got == [("Emu", 12, "a"), ("Kiwi", None, "b")]


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_one_large_csv_is_read_by_many_tasks(spark, end):
    # Line breaks, quotes and commas in quoted fields, a quote inside plain text, empty fields and a blank line; made up for the test.
    fields = ['"a, b"', '"line one%sline two"' % end, '5" bill', '"said ""yes"""', '"""%s%s,"' % (end, end), '""', "", '"%s"' % ("long%s" % end * 40)]
    rows = [f"{i},{fields[i % 8]},{fields[i * 5 % 7]}" for i in range(300)]
    path = os.path.join(_new_dir(), "list.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(end.join(['id,"two%slines",third' % end, *rows[:100], "", *rows[100:]]) + end)
    whole = spark.read.options(header=True, multiLine=True, escape='"', nullValue="\x01").schema("a long, b string, c string").csv(path)
    want = sorted(map(str, whole.collect()))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        loaded = import_feed(spark, path)
        assert loaded.rows.rdd.getNumPartitions() > 4
        assert loaded.n_rows == 300 and sorted(map(str, loaded.rows.toDF("a", "b", "c").collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_aliases_apply_to_a_csv_that_many_tasks_read(spark):
    path = os.path.join(_new_dir(), "list.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Taxon name,English name,Sequence\n" + "".join(f'"name\n{i}","other {i}",{i}\n' for i in range(100)))
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        loaded = import_feed(spark, path, aliases={"english_name": "taxon_name", "sequence": "taxon_sort"}, known=["taxon_name", "taxon_sort"])
        assert loaded.rows.columns == ["taxon_name", "english_name", "taxon_sort"] and loaded.rows.rdd.getNumPartitions() > 4
        assert {tuple(r) for r in loaded.rows.collect()} == {(f"name\n{i}", f"other {i}", i) for i in range(100)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)


def test_lines_of_one_block_are_dealt_to_many_tasks(spark):
    # Two lines a record after a header of one, so that every stretch of lines but the first begins inside quotes.
    n = 350_000
    path = os.path.join(_new_dir(), "list.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("note\n" + '"a\nb"\n' * n)
    assert spark.read.text(path).rdd.getNumPartitions() == 1
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        loaded = import_feed(spark, path)
        assert loaded.n_rows == n and [tuple(r) for r in loaded.rows.distinct().collect()] == [("a\nb",)]
        lines = spark.read.parquet(*loaded.rows.inputFiles()).groupBy(F.input_file_name()).count()
        assert lines.agg(F.max("count")).first()[0] < 2 * n
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_read_request_files_numbers_records_in_file_order(spark):
    folder = _new_dir()
    columns = ["action", "taxon_id", "taxon_name"]
    with open(os.path.join(folder, "4.csv"), "w", encoding="utf-8") as f:
        f.write("action,taxon_id,taxon_name\nadd,u1,\"A, b\"\ndelete,u2,\nadd,,\"multi\nline\"\n")
    # Made-up requests; keys in another order and a JSON empty string, which reads as NULL.
    with open(os.path.join(folder, "7.json"), "w", encoding="utf-8") as f:
        json.dump([{"taxon_name": "Z", "action": "add", "taxon_id": ""}, {"taxon_id": "u9", "action": "delete", "taxon_name": None}], f)
    rows = read_request_files(whole_files(spark, folder), columns)
    got = sorted((r.batch_id, r.seq, r.action, r.taxon_id, r.taxon_name) for r in rows.collect())
    assert got == [
        (4, 1, "add", "u1", "A, b"),
        (4, 2, "delete", "u2", None),
        (4, 3, "add", None, "multi\nline"),
        (7, 1, "add", None, "Z"),
        (7, 2, "delete", "u9", None),
    ]


def test_snapshot_store_refuses_reused_labels_and_empty_input(spark):
    store = SnapshotStore(spark, os.path.join(_new_dir(), "table"))
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    store.commit(first, "v1")
    with pytest.raises(SnapshotError):
        store.commit(first, "v1")
    with pytest.raises(SnapshotError):
        store.archive_and_replace(first.limit(0), "backup")
    store.archive_and_replace(spark.createDataFrame([(2, "b")], "id long, v string"), "backup")
    assert [tuple(r) for r in store.read_current().collect()] == [(2, "b")]
    archived = [e for e in store.log().collect() if e.label == "backup"][0]
    assert [tuple(r) for r in spark.read.parquet(archived.path).collect()] == [(1, "a")]
    with pytest.raises(SnapshotError):
        store.archive_and_replace(first, "backup")


def test_validate_replacement_reports_order_and_missing_tables(spark):
    folder = _new_dir()
    spark.createDataFrame([(1, "a")], "id long, v string").write.parquet(os.path.join(folder, "live"))
    spark.createDataFrame([("a", 1)], "v string, id long").write.parquet(os.path.join(folder, "staged"))
    report = validate_replacement(spark, os.path.join(folder, "live"), os.path.join(folder, "staged"))
    row = report.first()
    assert (row.live_exists, row.staged_exists, row.same_columns, row.valid) == (True, True, False, False)
    assert exit_status(report) == 4
    missing = validate_replacement(spark, os.path.join(folder, "live"), os.path.join(folder, "nothing")).first()
    assert missing.staged_exists is False and missing.staged_rows is None and missing.messages


def test_ingest_refuses_a_value_that_does_not_cast(spark, small_dir):
    taxa = spark.read.parquet(os.path.join(small_dir, "taxa.parquet")).limit(5)
    folder = _new_dir()
    store = new_store_from(spark, taxa, os.path.join(folder, "live"))
    path = os.path.join(folder, "edited.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("TAXON ID,TAXON SORT\nu1,not-a-number\n")
    with pytest.raises(LoadError):
        ingest_edited_copy(spark, path, store, "before")
    assert store.read_current().count() == 5
    with open(path, "w", encoding="utf-8") as f:
        f.write(' TAXON ID ,TAXON  SORT,TAXON NAME,Comments \nu1, 12," Emu ",ok\n')
    new = ingest_edited_copy(spark, path, store, "before")
    # Numbers may carry outer spaces, as a database's integer input allows; text keeps them.
    assert [(r.taxon_id, r.taxon_sort, r.taxon_name) for r in new.collect()] == [("u1", 12, " Emu ")]
    with pytest.raises(SnapshotError):
        ingest_edited_copy(spark, path, store, "before")  # the archive label is used now


def _tiny_workbook(path: str) -> None:
    """A made-up two-sheet workbook: shared and inline strings, a number, a gap and a boolean."""
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   '<sheet name="List" sheetId="1" r:id="rId1"/><sheet name="Other" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/>'
                   '</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>TAXON ID</t></si><si><t>TAXON NAME</t></si>'
                   '<si><t>Émeu "big"</t></si></sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="inlineStr"><is><t>FLAG</t></is></c></row>'
                   '<row r="2"><c r="A2"><v>12</v></c><c r="B2" t="s"><v>2</v></c><c r="C2" t="b"><v>1</v></c></row>'
                   '<row r="3"><c r="A3" t="inlineStr"><is><t>u3</t></is></c></row>'
                   '</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{main}"><sheetData></sheetData></worksheet>')


def test_read_workbooks_cells_as_text(spark):
    from refcurate.sources.workbooks import read_sheets, sheet_table, workbook_files

    folder = _new_dir()
    _tiny_workbook(os.path.join(folder, "edited.xlsx"))
    sheets = read_sheets(workbook_files(spark, folder), ["flag", "taxon_id", "population"])
    assert [r.dropped for r in sheets.filter("row_number is null").collect()] == [["taxon_name"]]
    got = [tuple(r) for r in sheet_table(sheets, ["taxon_id", "population", "flag"]).orderBy("row_number").collect()]
    assert got == [("edited.xlsx", 2, "12", None, "TRUE"), ("edited.xlsx", 3, "u3", None, None)]


def test_ingest_from_a_workbook(spark, small_dir):
    taxa = spark.read.parquet(os.path.join(small_dir, "taxa.parquet")).limit(3)
    folder = _new_dir()
    store = new_store_from(spark, taxa, os.path.join(folder, "live"))
    books = os.path.join(folder, "books")
    os.makedirs(books)
    _tiny_workbook(os.path.join(books, "edited.xlsx"))
    new = ingest_edited_copy(spark, books, store, "before-workbook", fmt="xlsx")
    assert sorted((r.taxon_id, r.taxon_name) for r in new.collect()) == [("12", 'Émeu "big"'), ("u3", None)]
