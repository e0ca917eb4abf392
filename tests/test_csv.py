"""The CSV dialect of article deliveries."""

from __future__ import annotations

import pytest

from content_triage.plans import jobs
from content_triage.sources.csv import read_articles_csv


def test_quoted_fields_nulls_and_empties_survive(spark, tmp_path):
    path = tmp_path / "delivery.csv"
    # A made-up delivery: header names differ from the schema, a field holds a
    # comma, doubled quotes and line breaks, NULL is an empty unquoted field.
    path.write_text(
        '"TITLE","TEXT","SUBJECT","DATE"\n'
        '" Padded, ""quoted"" ","line1\nline2\r\nline3",,""\n'
        '"",,"s","  "\n',
        encoding="utf-8",
    )
    rows = [tuple(r) for r in read_articles_csv(spark, str(path)).collect()]
    assert rows == [(' Padded, "quoted" ', "line1\nline2\r\nline3", None, ""), ("", None, "s", "  ")]


def test_ingest_from_csv_reports_repeats(spark, tmp_path):
    path = tmp_path / "d.csv"
    path.write_text('"title","text","subject","date"\n"a","b","c","d"\n"a","b","c","d"\n"e",,"c","d"\n', encoding="utf-8")
    report = jobs.ingest_text(spark, str(path), str(tmp_path / "table"))
    assert (report.input_rows, report.repeats_removed, report.inserted) == (3, 1, 2)


@pytest.mark.parametrize("record", ['"a","b","c"', '"a","b","c","d","e"'])
def test_records_of_another_length_fail_the_job(spark, tmp_path, record):
    path = tmp_path / "d.csv"
    path.write_text(f'"title","text","subject","date"\n"a","b","c","d"\n{record}\n', encoding="utf-8")
    with pytest.raises(Exception, match="MALFORMED|Malformed"):
        read_articles_csv(spark, str(path)).collect()


def test_broken_records_are_set_aside_with_their_text(spark, tmp_path):
    from content_triage.plans import jobs
    from content_triage.sources.tables import read_table

    header = '"title","text","subject","date"\n'
    (tmp_path / "in").mkdir()
    broken = [('"x","y\n\nz",', 3), ('"x, ""y""","y","s","d","x"', 5), ("one", 1), ('"cut off', None)]
    (tmp_path / "in" / "a.csv").write_text(header + '"a","b\nc, ""q""","s","d"\n' + "\n".join(text for text, _ in broken[:3]) + "\n,,,\n" + broken[3][0], encoding="utf-8")
    open_last = '"a","b, b",,"open, and\nmore'
    (tmp_path / "in" / "b.csv").write_text(header + '"fine","b",,""\n' + open_last, encoding="utf-8")
    paths = (str(tmp_path / "in"), str(tmp_path / "articles"), str(tmp_path / "rejects"))
    for inserted in (3, 0):
        assert jobs.ingest_text_with_rejects(spark, *paths).inserted == inserted
        rejects = read_table(spark, paths[2]).collect()
        assert sorted((r.file[-5:], r.record, r.fields or 0) for r in rejects) == sorted([("a.csv", text, n or 0) for text, n in broken] + [("b.csv", open_last, 0)])
    stored = {tuple(r)[:4] for r in jobs.read_articles(spark, paths[1]).collect()}
    assert stored == {("a", 'b\nc, "q"', "s", "d"), (None,) * 4, ("fine", "b", None, "")}
