"""The strict date rule against a plain-Python reading of it, on random date-like texts."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.functions.dates import is_padded_date, parse_date

# The rule: surrounding white space removed, the text reads YYYY-MM-DD and names a real day.
_SHAPE = re.compile(r"\s*(\d{4})-(\d{2})-(\d{2})\s*", re.ASCII)


def expected(text):
    """The date the rule gives, as YYYY-MM-DD text, or None.

    Year 0000 counts too (the proleptic calendar's year before 0001, a leap
    year); Python's dates start at year 1, so it is checked as year 2000.
    """
    if text is None:
        return None
    m = _SHAPE.fullmatch(text)
    if not m:
        return None
    year, month, day = int(m.group(1)), int(m.group(2)), int(m.group(3))
    try:
        dt.date(year or 2000, month, day)
    except ValueError:
        return None
    return f"{m.group(1)}-{m.group(2)}-{m.group(3)}"


space = st.sampled_from(["", " ", "  ", "\t", "\n", " \t"])


def digits(n):
    return st.integers(0, 10**n - 1).map(lambda v: str(v).zfill(n))


date_like = st.one_of(
    st.builds(lambda a, y, m, d, b: f"{a}{y}-{m}-{d}{b}", space, digits(4), digits(2), digits(2),
              space),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1, 99999).map(str),
              st.integers(0, 99).map(str), st.integers(0, 99).map(str)),
    st.sampled_from(["", "N/A", "--", "unknown", "0000-00-00", "31.12.2022", "2021-02-30",
                     "2020-02-29", "2021-13-01", "2021/01/05", "2021-01-05T10:00", "+2021-01-05",
                     "0000-02-29", "1900-02-29", " 0001-01-01"]),
    st.text(alphabet="0123456789- \t/.:T", max_size=14),
    st.none(),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(date_like, min_size=50, max_size=300))
def test_parse_date_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r["i"]: (r["d"], r["p"]) for r in df.select(
        "i", parse_date("s").cast("string").alias("d"), is_padded_date("s").alias("p")).collect()}
    for i, t in enumerate(texts):
        want = expected(t)
        assert got[i][0] == want, (t, got[i][0], want)
        padded = want is not None and t != t.strip(" \t\n\r\f\v")
        assert bool(got[i][1]) == padded, (t, got[i][1])
