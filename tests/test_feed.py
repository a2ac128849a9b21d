"""Parsing of landed CSV bytes, including malformed records."""

import gzip

HEADER = ",userid,username,acctdesc,location,following,followers,totaltweets,usercreatedts,tweetid," \
         "tweetcreatedts,retweetcount,text,hashtags,language,coordinates,favorite_count,extractedts"


def _record(text='hello', retweets='3', extra=None, drop=0):
    fields = ["0", "11", "bob", '"a, ""quoted""\nbio"', "Kyiv", "1", "2", "3", "2020-01-01 00:00:00",
              "1500000000000000001", "2022-05-01 10:00:00.123456", retweets, text, "[]", "en", "", "4",
              "2022-05-02 00:00:00"]
    if extra is not None:
        fields.insert(5, extra)
    if drop:
        fields = fields[:-drop]
    return ",".join(fields)


def test_archive_members_stay_inside_the_output(spark, tmp_path):
    import zipfile

    from textpulse.sources.archives import extract_zip_archives

    (tmp_path / "in").mkdir()
    with zipfile.ZipFile(tmp_path / "in" / "a.zip", "w") as archive:
        archive.writestr("../escaped.csv", "x")
        archive.writestr("day/kept.csv", "y")
    got = extract_zip_archives(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {r.member: r.status for r in got} == {"../escaped.csv": "outside", "day/kept.csv": "done"}
    assert not (tmp_path / "escaped.csv").exists() and (tmp_path / "out" / "day" / "kept.csv").read_text() == "y"
