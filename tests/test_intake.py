"""What editors send, made up for these tests: request files and edited workbooks with all kinds of faults."""

from __future__ import annotations

import base64
import io
import json
import os
import zipfile
from decimal import Decimal
from xml.sax.saxutils import escape

import pytest

from refcurate.plans import intake
from refcurate.plans.intake import take_in_requests
from refcurate.sources.workbooks import plain_number

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
FILES = {
    "good.csv": "t_order , taxon_id,action,sp_id,colour\r\n Apodes ,u1,add, 12 ,red\r\n\r\n\"a \"\"b\"\",\nc\",u2,delete\r\n",
    "again.csv": "action,taxon_id\nadd,u1\nadd,u1\n",
    "header.csv": "action,taxon_id\n",
    "wide.csv": "action,taxon_id\nadd,u1\nadd,u2,u3\n",
    "quote.csv": 'action,taxon_id\nadd,"u1\n',
    "number.csv": "action,sp_id,aust_rli\nadd,1.5,2\nadd,7,x\nadd,8,9\n",
    "empty.csv": "",
    "one.json": json.dumps({"action": "add", "order": "Apodes", "sp_id": 7, "taxon_name": None, "bird_sub_group": " ", "extra": {"a": 1}}),
    "many.json": '[{"action":"delete","taxon_id":"u9"},{"sp_id":12345678901234567890}]',
    "sound.json": '[{"action":"delete","taxon_id":"u9"},{}]',
    "cut.json": '[{"action":"add"',
    "text.json": '"add u1"',
    "mixed.json": '[{"action":"add"},3]',
    "half.json": '{"action":"\\ud800"}',
    "none.json": None,
}


def test_request_files_are_accepted_or_rejected_whole(spark, tmp_path):
    files = spark.createDataFrame([(n, n.rsplit(".", 1)[1], t) for n, t in FILES.items()], "file_name string, format string, content string")
    taken = take_in_requests(files.repartition(3), str(tmp_path / "intake"))
    receipts = {r.file_name: r for r in taken.receipts.collect()}
    accepted = {n for n, r in receipts.items() if r.accepted}
    assert set(receipts) == set(FILES) and accepted == {"good.csv", "again.csv", "header.csv", "one.json", "sound.json"}
    assert receipts["number.csv"].reasons == ["request 1: no integer in sp_id", "request 2: no integer in aust_rli"]
    assert receipts["header.csv"].n_requests == 0 and all(r.reasons for n, r in receipts.items() if n not in accepted)
    assert {tuple(r) for r in taken.quarantine.collect()} == {(n, n.rsplit(".", 1)[1], t) for n, t in FILES.items() if n not in accepted}
    rows = {(r.file_name, r.seq): r for r in taken.requests.collect()}
    assert len(rows) == 2 + 2 + 1 + 2
    assert (rows["good.csv", 1].t_order, rows["good.csv", 1].sp_id) == ("Apodes", 12)
    assert (rows["good.csv", 2].t_order, rows["good.csv", 2].action, rows["good.csv", 2].sp_id) == ('a "b",\nc', "delete", None)
    assert (rows["one.json", 1].t_order, rows["one.json", 1].sp_id, rows["one.json", 1].bird_group) == ("Apodes", 7, None)


def workbook(rows: dict[int, list[str | float | None]]) -> str:
    """A workbook as Base64 whose first listed sheet is stored second; text in runs, numbers as they are."""
    def cell(place: int, number: int, value) -> str:
        at = f'r="{chr(65 + place)}{number}"'
        if value is None:
            return f"<c {at}/>"
        if isinstance(value, str):
            runs = "".join(f'<r><rPr><b/></rPr><t xml:space="preserve">{escape(part)}</t></r>' for part in (value[:2], value[2:]))
            return f'<c {at} t="inlineStr"><is>{runs}<rPh sb="0" eb="1"><t>aloud</t></rPh></is></c>'
        return f"<c {at}><v>{value}</v></c>"

    sheet = "".join(f'<row r="{n}">{"".join(cell(i, n, v) for i, v in enumerate(row))}</row>' for n, row in rows.items())
    relation = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    with zipfile.ZipFile(data := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as book:
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData/></worksheet>')
        book.writestr("xl/worksheets/sheet2.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{relation}"><sheets><sheet name="a" r:id="x2"/><sheet name="b" r:id="x1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="x1" Target="worksheets/sheet1.xml"/><Relationship Id="x2" Target="/xl/worksheets/sheet2.xml"/></Relationships>')
    return base64.b64encode(data.getvalue()).decode()


HEADER = [" Taxon ID", "TAXON NAME", "aust_rli", "Alist change", "taxon name", "Comments"]
BOOKS = {
    "a.xlsx": workbook({1: HEADER, 2: ["u1", " Emu", "1.0", 0.5, "x", None], 4: ["u2", None, 3, "n/a", None, "?"], 5: [None, None, None, None], 7: [None, "no id"]}),
    "b.xlsx": workbook({1: ["taxon_id", "aust_rli", "taxon_name"], 2: ["u1", 2.0, "Emu "], 3: ["u9", 1, "x"], 4: ["u3", "0.7", "New"], 5: ["u1", 2, "Emu"]}),
    "c.xlsx": workbook({1: ["taxon_id", "taxon_name"], 2: ["u3", "New"], 3: ["u2", "Kiwi"]}),
    "cut.xlsx": workbook({1: ["taxon_id"], 2: ["u1"]})[:-200],
    "text.xlsx": base64.b64encode(b"no workbook").decode(),
    "bytes.xlsx": "***",
}
TAXA = [("u1", "Emu", 1, Decimal("0.5")), ("u2", "Kiwi", 3, Decimal("1.0")), ("u3", "Moa", None, None)]


@pytest.fixture(scope="module")
def returned(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("returned")
    spark.createDataFrame(list(BOOKS.items()), "file_name string, content_base64 string").write.parquet(str(folder / "workbooks.parquet"))
    taxa = spark.createDataFrame(TAXA, "taxon_id string, taxon_name string, aust_rli smallint, alist_change decimal(3,1)")
    taxa.write.parquet(str(folder / "taxa.parquet"))
    return str(folder)


def test_workbooks_have_headers_and_faults_of_their_own(spark, returned):
    rows = intake.read_workbooks(spark, returned)
    got = {(r.file_name, r.row_number): (r.taxon_id, r.taxon_name, r.aust_rli, r.alist_change) for r in rows.collect()}
    assert {k: v for k, v in got.items() if k[0] == "a.xlsx"} == {
        ("a.xlsx", 2): ("u1", " Emu", "1.0", "0.5"), ("a.xlsx", 4): ("u2", None, "3", "n/a"), ("a.xlsx", 7): (None, "no id", None, None),
    }
    assert got["b.xlsx", 2] == ("u1", "Emu ", "2", None) and len(got) == 3 + 4 + 2


def test_changes_cell_by_cell(spark, returned):
    assert {tuple(r) for r in intake.workbook_changes(spark, returned).collect()} == {
        ("a.xlsx", 2, "u1", "taxon_name", "Emu", " Emu", True), ("a.xlsx", 4, "u2", "taxon_name", "Kiwi", None, True),
        ("a.xlsx", 4, "u2", "alist_change", "1", "n/a", False), ("a.xlsx", 7, None, "taxon_id", None, None, True),
        ("b.xlsx", 2, "u1", "aust_rli", "1", "2", True), ("b.xlsx", 2, "u1", "taxon_name", "Emu", "Emu ", True),
        ("b.xlsx", 3, "u9", "taxon_id", None, "u9", True), ("b.xlsx", 4, "u3", "aust_rli", None, "0.7", False),
        ("b.xlsx", 4, "u3", "taxon_name", "Moa", "New", True), ("b.xlsx", 5, "u1", "aust_rli", "1", "2", True),
        ("c.xlsx", 2, "u3", "taxon_name", "Moa", "New", True),
    }


def test_copies_are_merged_where_they_agree(spark, returned):
    got = {tuple(r) for r in intake.merge_edited_copies(spark, returned).collect()}
    assert got == {("u1", "Emu", 2, Decimal("0.5")), ("u2", None, 3, Decimal("1.0")), ("u3", "New", None, None)}


def test_unedited_tables_merge_to_themselves(spark, returned, small_dir):
    from refcurate.operators.cells import cell_changes
    from pyspark.sql import functions as F

    taxa = spark.read.parquet(os.path.join(small_dir, "taxa.parquet"))
    cells = F.map_from_arrays(F.array(*map(F.lit, taxa.columns)), F.array(*[F.col(c).cast("string") for c in taxa.columns]))
    assert cell_changes(taxa.select(F.lit("x").alias("file_name"), F.lit(2).alias("row_number"), cells.alias("cells")), taxa).isEmpty()


@pytest.mark.parametrize("stored,plain", [("3", "3"), ("3.0", "3"), ("0.50", "0.5"), ("1E3", "1000"), ("5.0000000000000001E-2", "0.05"), ("-0", "0"), ("-0.0", "0"), ("100", "100")])
def test_plain_numbers(stored, plain):
    assert plain_number(stored) == plain
