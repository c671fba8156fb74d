"""Order text rules against plain Python on random made-up strings (unicode, spaces, colons)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoppulse.functions.masking import mask_phone
from shoppulse.operators import orders as O

text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("0123456789 :-aé电\t")), max_size=24))


def py_mask(t):
    return None if t is None else t[:4] + "*******"


def py_date_hour(t):
    if t is None or " " not in t:
        return None, None
    date, rest = t.split(" ", 1)
    return date, rest.split(":", 1)[0]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(text, min_size=1, max_size=30))
def test_mask_and_date_hour_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(mask_phone(F.col("t")).alias("m"),
                    F.when(O.has_time(F.col("t")), O.create_date(F.col("t"))).alias("d"),
                    F.when(O.has_time(F.col("t")), O.create_hour(F.col("t"))).alias("h")).collect()
    for v, r in zip(values, got):
        assert r["m"] == py_mask(v)
        assert (r["d"], r["h"]) == py_date_hour(v)
