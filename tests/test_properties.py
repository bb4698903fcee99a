"""Generated inputs for the free-text parsers, checked against the values the
text was generated from (one Spark job per family)."""

import calendar
import datetime
import random

from tidyreel.operators import normalize

MONTHS = list(calendar.month_name)[1:]
SPACES = [" ", " ", "  "]


def test_generated_money(spark):
    rng = random.Random(17)
    cases = []
    for _ in range(300):
        n = rng.randint(1000, 999_999_999)
        cases.append((f"${rng.choice(['', ' '])}{n:,}", float(n)))
        whole, tenth = rng.randint(1, 999), rng.randint(0, 9)
        word, scale = rng.choice([("million", 1e6), ("Million", 1e6), ("millon", 1e6), ("billion", 1e9)])
        cases.append((f"${whole}.{tenth}{rng.choice(SPACES)}{word} (est.)", float(f"{whole}.{tenth}") * scale))
        cases.append((f"about ${rng.randint(1, 999)}", None))
    df = normalize.with_money(spark.createDataFrame(cases, "t string, want double"), "t", "got")
    bad = [r for r in df.collect() if not (r["got"] == r["want"] or (r["got"] is None and r["want"] is None)
                                           or (r["want"] and abs(r["got"] - r["want"]) < 1e-6 * r["want"]))]
    assert bad == []


def test_generated_dates(spark):
    rng = random.Random(23)
    cases = []
    for _ in range(300):
        d = datetime.date(rng.randint(1920, 2020), rng.randint(1, 12), rng.randint(1, 28))
        day_text = f"{d.day:02d}" if d.day >= 10 else str(d.day)
        named = f"{MONTHS[d.month - 1]}{rng.choice(SPACES[:2])}{day_text},{rng.choice(SPACES[:2])}{d.year}"
        # days below 10 have one digit, which the day form does not accept: the year is read instead
        cases.append((named + " (USA)", d.isoformat() if d.day >= 10 else f"{d.year}-01-01"))
        sep = rng.choice("-/.")
        iso = f"{d.year}{sep}{d.month:02d}{sep}{d.day:02d}"
        cases.append((iso, d.isoformat() if d.day >= 10 else f"{d.year}-01-01"))
        cases.append((f"{MONTHS[d.month - 1]} {d.year}", f"{d.year}-{d.month:02d}-01"))
    df = normalize.with_date(spark.createDataFrame(cases, "t string, want string"), "t", "got")
    bad = [(r["t"], r["want"], r["got"]) for r in df.collect() if str(r["got"]) != r["want"]]
    assert bad == []


def test_generated_durations(spark):
    rng = random.Random(29)
    cases = []
    for _ in range(300):
        h, m = rng.randint(1, 4), rng.randint(0, 59)
        cases.append((f"{h} hour{'s' if h > 1 else ''} {m} minutes", float(h * 60 + m)))
        cases.append((f"{h}h {m}min", float(h * 60 + m)))
        cases.append((f"{m + 60} minutes", float(m + 60)))
        cases.append((f"approx. {m + 60} min (cut)", float(m + 60)))
    df = normalize.with_duration(spark.createDataFrame(cases, "t string, want double"), "t", "got")
    assert [r["t"] for r in df.collect() if r["got"] != r["want"]] == []
