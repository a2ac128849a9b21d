"""CSV scans over several folders, faulty fields and changed layouts. The files are made up for the tests."""

import gzip

from textpulse.schema import RAW_COLUMNS
from textpulse.sources.layouts import scan_changed_layouts

HEADER = ",".join(["", *RAW_COLUMNS[1:]])


def record(index, userid="7", text="a"):
    fields = dict.fromkeys(RAW_COLUMNS, "") | {"_c0": str(index), "userid": userid, "text": text}
    return ",".join(fields.values())


def test_fields_follow_their_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("TEXT,userid,mood\nhello,1,good\n")
    (tmp_path / "b.csv").write_text("userid,text\n2,bye\n3,\"x\ny\"\n")
    (tmp_path / "empty.csv").write_text("")
    rows, layouts = scan_changed_layouts(spark, str(tmp_path))
    assert sorted((r.userid, r.text, r.language, r.filename) for r in rows.collect()) == [
        (1, "hello", None, "a.csv"), (2, "bye", None, "b.csv"), (3, "x\ny", None, "b.csv")]
    found = {r.path.rsplit("/", 1)[1]: (r.unknown, len(r.missing)) for r in layouts.collect()}
    assert found == {"a.csv": (["mood"], 16), "b.csv": ([], 16)}
