"""Verdicts on report documents; all documents here are made up for the tests."""

import json

from revmetrics.plans.report_check import check_reports, read_expected_reports, read_submissions

REPORT = {"metric": "mrr", "data": [{"a": "1", "b": ""}, {"a": "é", "b": "2.00"}], "columns": ["a", "b"], "pivot": {"k": None}}


def changed(**fields):
    return json.dumps({**REPORT, **fields})


def test_each_document_gets_its_own_verdict(spark, work):
    text = json.dumps(REPORT)
    cases = {
        "same": ("r", text, "success", None, 0),
        "fields in another order": ("r", json.dumps(dict(reversed(REPORT.items())), indent=3, ensure_ascii=False), "success", None, 0),
        "rows in another order": ("r", changed(data=REPORT["data"][::-1]), "fail", None, 2),
        "row too many": ("r", changed(data=[*REPORT["data"], {"a": ""}]), "fail", None, 1),
        "field left out": ("r", changed(data=[{"a": "1"}, REPORT["data"][1]]), "fail", None, 1),
        "other case": ("r", changed(metric="MRR"), "fail", None, 0),
        "null left out": ("r", changed(pivot={}), "fail", None, 0),
        "data is no array": ("r", changed(data="x"), "fail", None, 2),
        "other value": ("r", "[]", "fail", None, 2),
        "number for text": ("r", changed(data=[{"a": 1, "b": ""}, REPORT["data"][1]]), "fail", None, 1),
        "cut": ("r", text[:40], "fail", "Invalid JSON", None),
        "two documents": ("r", text + text, "fail", "Invalid JSON", None),
        "list of documents": ("r", f"{text}, {text}", "fail", "Invalid JSON", None),
        "empty": ("r", "", "fail", "Invalid JSON", None),
        "no text": ("r", None, "fail", "Invalid JSON", None),
        "cut and unnamed": (None, "{", "fail", "Invalid JSON", None),
        "unnamed": (None, text, "fail", "Missing metric field", None),
        "empty name": ("", text, "fail", "Missing metric field", None),
        "unknown": ("R", text, "fail", "Invalid metric", None),
    }
    spark.createDataFrame([(name, case[0], case[1]) for name, case in cases.items()],
                          "submission string, expected string, document string").write.json(f"{work}/submissions")
    spark.createDataFrame([(text,)], "value string").write.text(f"{work}/expected")
    found = check_reports(read_submissions(spark, f"{work}/submissions"), read_expected_reports(spark, {"r": f"{work}/expected"}))
    got = {r.submission: (r.expected, r.status, r.error, r.rows_unequal) for r in found.collect()}
    assert got == {name: (case[0], *case[2:]) for name, case in cases.items()}
