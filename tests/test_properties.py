"""Generated-value checks of the column functions, each batch evaluated in one Spark job."""

from __future__ import annotations

import datetime as dt
import math
import random

from aeroframe.functions.calendar import calendar_columns, parse_flight_date
from aeroframe.functions.delay import delay_class
from aeroframe.functions.requests import parse_decimal

RNG_SEED = 20270110


def test_every_accepted_date_form_parses_to_its_date(spark):
    rng = random.Random(RNG_SEED)
    start = dt.date(1990, 1, 1)
    rows = []
    for _ in range(600):
        day = start + dt.timedelta(days=rng.randrange(0, 60 * 365))
        form = rng.randrange(4)
        if form == 0:
            text = day.isoformat()
        elif form == 1:
            text = day.strftime("%Y%m%d")
        elif form == 2:
            offset = rng.choice(["Z", "+05:30", "-08:00", "", "+0200"])
            text = f"{day.isoformat()}T{rng.randrange(24):02d}:{rng.randrange(60):02d}:{rng.randrange(60):02d}{offset}"
        else:
            text = f"  {day.isoformat()}\t"
        rows.append((text, day))
    df = spark.createDataFrame(rows, "t string, expected date")
    d = parse_flight_date("t")
    cal = calendar_columns(d)
    out = df.select("expected", d.alias("got"), *[c.alias(n) for n, c in cal.items()]).collect()
    for r in out:
        assert r.got == r.expected
        assert r.DayOfWeek == r.expected.isoweekday()
        assert r.DayOfYear == r.expected.timetuple().tm_yday
        assert r.DayOfMonth == r.expected.day


def test_impossible_and_malformed_dates_are_null(spark):
    rng = random.Random(RNG_SEED + 1)
    # Made-up malformed date texts, then random junk.
    bad = ["2016-02-30", "2015-02-29", "2016-13-01", "2016-00-10", "20160230", "2016-4-1", "16-04-01",
           "2016/04/01", "04/01/2016", "2016-04-01T24:00:00", "2016-04-01 junk", "T2016-04-01", "n/a"]
    bad += ["".join(rng.choice("0123456789-T:/ ") for _ in range(rng.randrange(1, 14))) for _ in range(200)]
    df = spark.createDataFrame([(b,) for b in bad], "t string")
    got = [r[0] for r in df.select(parse_flight_date("t")).collect()]
    for text, value in zip(bad, got):
        if value is not None:  # a random string can still be a real date in an accepted form
            t = text.strip()
            assert t[:10] == value.isoformat() or t == value.strftime("%Y%m%d"), text


def test_delay_class_matches_the_edges(spark):
    rng = random.Random(RNG_SEED + 2)
    values = [rng.uniform(-200, 400) for _ in range(2000)] + [-15.0, 0.0, -0.0, 30.0, 29.999999, -15.000001]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r[0] for r in df.select(delay_class("d")).collect()]
    expected = [0.0 if v < -15 else 1.0 if v < 0 else 2.0 if v < 30 else 3.0 for v in values]
    assert got == expected


def test_decimal_text_reads_like_a_number(spark):
    rng = random.Random(RNG_SEED + 3)
    texts = []
    for _ in range(1000):
        x = rng.uniform(-500, 500)
        form = rng.randrange(3)
        texts.append(str(int(x)) if form == 0 else f"{x:.{rng.randrange(1, 4)}f}" if form == 1 else f" {x:.1f} ")
    texts += ["", "n/a", "5 5", "--3", "1.2.3", "abc", "+7", ".5", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    for text, value in zip(texts, got):
        try:
            expected = float(text.strip())
        except ValueError:
            expected = None
        if expected is None or math.isnan(expected):
            assert value is None, text
        else:
            assert value == expected, text
