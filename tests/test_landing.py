"""Parsing landed text: tokens, validation and quarantine."""

from wearwatch.sources.landing import parse_rul_labels, parse_telemetry

FIELDS = " ".join(["1.5"] * 24)


def test_telemetry_lines(spark):
    # made-up lines covering the accepted and rejected shapes
    lines = [
        (f"1 1 {FIELDS}  ", True),
        (f"\t1\t2 {FIELDS}\r", True),
        ("1 3 nan NaN 4.210e+01 .5 -2.", True),          # short line: trailing fields NULL
        ("", None), ("   ", None),                        # blank: skipped
        (f"1 4 {FIELDS} 9", False),                        # 27 tokens
        ("1 5 n/a", False), ("1 6 --", False), ("1 7 1.2.3", False), ("1 8 0x1F", False),
        ("1\u00a09 1.0", False),                       # a no-break space is not a separator
        ("-1 10 1.0", False), ("1", False),
    ]
    raw = spark.createDataFrame([("landing/b0/train_FD003.txt", i + 1, t) for i, (t, _) in enumerate(lines)],
                                "file string, line_no long, line string")
    good, bad = parse_telemetry(raw)
    g = {r["line_no"]: r for r in good.collect()}
    b = {r["line_no"] for r in bad.collect()}
    assert set(g) == {i + 1 for i, (_, ok) in enumerate(lines) if ok}
    assert b == {i + 1 for i, (_, ok) in enumerate(lines) if ok is False}
    r = g[3]
    assert (r["fd_id"], r["split"], r["unit"], r["cycle"]) == (3, "train", 1, 3)
    assert r["setting_1"] is None and r["setting_2"] is None and r["setting_3"] == 42.1
    assert r["sensor_1"] == 0.5 and r["sensor_2"] == -2.0 and r["sensor_3"] is None


def test_label_lines(spark):
    lines = ["112 ", "", "  98\r", "x1", "7", ""]
    raw = spark.createDataFrame([("landing/b0/RUL_FD002.txt", i + 1, t) for i, t in enumerate(lines)],
                                "file string, line_no long, line string")
    good, bad = parse_rul_labels(raw)
    assert sorted((r["unit"], r["rul"], r["fd_id"]) for r in good.collect()) == [(1, 112, 2), (2, 98, 2), (4, 7, 2)]
    assert [r["unit"] for r in bad.collect()] == [3]


def test_odd_line_ends_and_file_names_are_quarantined(spark):
    """Made-up lines: a number followed by a line separator is no number, and notes are no fleet."""
    from wearwatch.sources.landing import parse_telemetry
    line = " ".join(["1", "1", *["0.5"] * 24])
    raw = spark.createDataFrame([("a/train_FD001.txt", 1, line), ("a/train_FD001.txt", 2, line + "\u0085"),
                                 ("a/train_FD001.txt", 3, line + "\u2028"), ("a/train_notes.txt", 1, line)],
                                "file string, line_no long, line string")
    good, bad = parse_telemetry(raw)
    assert [r.line_no for r in good.collect()] == [1]
    assert sorted((r.file, r.line_no) for r in bad.collect()) == [("a/train_FD001.txt", 2), ("a/train_FD001.txt", 3), ("a/train_notes.txt", 1)]
