"""Dirty lookup lines and odd log lines."""

from __future__ import annotations

from weblens.operators import lookup as lk
from weblens.operators import parse
from weblens.plans import reports
from tests.fixtures import clf_line, lookup_df, raw_log_df


def pairs(df):
    return sorted(tuple(r) for r in df.collect())


def test_lookup_cleaning_rules(spark):
    lines = [
        "\ufeffbom.example,Canada",       # byte-order mark at the start of a file
        "t1,X,", "t2,X,,",           # trailing commas are dropped
        "r1", "r2,", "r3,X,Y", "r4,,X", 'r5,"Korea, Republic of"', "",
        ",Empty Host",               # empty host is an ordinary value
        " s1 , Spain\t",             # padding stripped
        "s2,\u00a0Norway",           # no-break space is kept
        "s3, ",                      # empty country
        "s4,Chile\r",                # carriage return stripped from the field
        "s5,Peru,\r",                # carriage return after a comma makes a third field
    ]
    got = pairs(lk.clean_host_country(lookup_df(spark, lines)))
    assert got == sorted([
        ("bom.example", "Canada"), ("t1", "X"), ("t2", "X"), ("", "Empty Host"), ("s1", "Spain"),
        ("s2", "\u00a0Norway"), ("s3", ""), ("s4", "Chile"),
    ])
    rejected = sorted((r.line, r.fields) for r in lk.rejected_lookup_lines(lookup_df(spark, lines)).collect())
    assert rejected == sorted([
        ("r1", 1), ("r2,", 1), ("r3,X,Y", 3), ("r4,,X", 3), ('r5,"Korea, Republic of"', 3), ("", 1), ("s5,Peru,\r", 3),
    ])


def test_greatest_label_wins_and_repeats_do_not_multiply(spark):
    lines = ["h,Canada", "h,Robot", "h,Robot", "g,", "g,Canada"]
    assert pairs(lk.host_country(lookup_df(spark, lines))) == [("g", "Canada"), ("h", "Robot")]
    log = raw_log_df(spark, [clf_line("h", "/a"), clf_line("g", "/a")])
    assert [tuple(r) for r in reports.country_request_count(log, lookup_df(spark, lines)).collect()] == [
        ("Canada", 1), ("Robot", 1)]


def test_log_tokens(spark):
    lines = [
        clf_line("a", "/x"),
        'b - - [01/Jan/2024:00:00:00 +0000]  "GET /y HTTP/1.1" 200 5',   # doubled space shifts tokens
        "c - - [01/Jan/2024:00:0",                                         # cut short
        "   ",                                                              # spaces only
        "",
        ' d - - [01/Jan/2024:00:00:00 +0000] "GET /z HTTP/1.1" 200 5',    # leading space: empty host
        'e - - [01/Jan/2024:00:00:00 +0000] "GET /t\tab HTTP/1.1" 200 5',  # tab kept inside the URL
        'f - - [01/Jan/2024:00:00:00 +0000] "GET /sp ace HTTP/1.1" 200 5',  # raw space cuts the URL
        clf_line("g", "/w") + "   ",                                        # trailing spaces
    ]
    got = [(r.host, r.url) for r in parse.extract_host_url(raw_log_df(spark, lines)).orderBy("byte_offset").collect()]
    assert got == [
        ("a", "/x"), ("b", '"GET'), ("c", None), ("", None), ("", None), ("", '"GET'),
        ("e", "/t\tab"), ("f", "/sp"), ("g", "/w"),
    ]


def test_quarantine_reasons(spark):
    lines = ["", "   ", "a b c", clf_line("a", "/x")]
    got = sorted((r.line, r.reason) for r in parse.quarantine_bad_log_lines(raw_log_df(spark, lines)).collect())
    assert got == [("", "blank"), ("   ", "blank"), ("a b c", "short")]


def test_case_matters_for_matching(spark):
    log = raw_log_df(spark, [clf_line("H.example", "/a"), clf_line("h.example", "/a")])
    got = [tuple(r) for r in reports.country_request_count(log, lookup_df(spark, ["h.example,Canada"])).collect()]
    assert got == [("Canada", 1)]


def test_counts_are_bigint(spark):
    log = raw_log_df(spark, [clf_line("a", "/a")])
    schema = reports.country_request_count(log, lookup_df(spark, ["a,X"])).schema
    assert schema["n"].dataType.typeName() == "long"
