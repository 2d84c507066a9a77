"""The number rule against Python's float over generated texts."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fundscope.functions.columns import NUMBER_PATTERN, parse_number

PLAIN = re.compile(r" *[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity)) *")

pieces = st.sampled_from(["", " ", "+", "-", "0", "7", "12", ".", "5", "e", "E", "-3", "inf", "Infinity", "nan", "%", ",", "d", "f", "0x1p3", "1,234"])
texts = st.lists(pieces, min_size=1, max_size=6).map("".join)


def expected(text):
    return float(text) if PLAIN.fullmatch(text) else None


def test_pattern_is_the_documented_rule():
    assert NUMBER_PATTERN.startswith("^") and NUMBER_PATTERN.endswith(r"\z")


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=200, max_size=200))
def test_parse_number_matches_float(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(parse_number("s").alias("v")).collect()]
    assert got == [expected(v) for v in values]
