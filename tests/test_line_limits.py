"""Lines at the edge of what the parsers accept; all texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from carousel_analytics.functions.lines import parse_event_lines, parse_pay_lines
from carousel_analytics.windows import parse_date


def test_a_long_quoted_field_is_one_field(spark):
    offer = 'a,""b' * 10_000
    df = spark.createDataFrame([(f'2025-04-01,1.50,7,"{offer}"',)], "body string")
    df = df.withColumn("header", F.array(*[F.lit(c) for c in ("pay_date", "total", "user_id", "value_prop")]))
    row = parse_pay_lines(df, F.lit(False)).first()
    assert row.verdict == "good" and row.value_prop == offer.replace('""', '"')


def test_only_one_json_object_makes_a_good_line(spark):
    good = '{"day":"2025-04-01","event_data":{"position":1,"value_prop":"x"},"user_id":5}'
    bodies = [good, f"  {good} ", f"{good} xyz", good + good, f'{good},{{"a":1}}', f"[{good}]"]
    df = spark.createDataFrame([(k, b) for k, b in enumerate(bodies)], "k int, body string")
    verdicts = [r.verdict for r in parse_event_lines(df).orderBy("k").collect()]
    assert verdicts == ["good", "good", "bad_json", "bad_json", "bad_json", "bad_json"]


@pytest.mark.parametrize("text", ["2025-W14-2", "20250401", "2025-4-01", "2025-02-30"])
def test_only_plain_dates_are_pivots(text):
    with pytest.raises(ValueError):
        parse_date(text)
