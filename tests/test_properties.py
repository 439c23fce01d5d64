"""Property tests on generated rows: statistics against a brute-force computation,
trigram counts, and independence from partitioning."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from threadlens.functions.text import text_trigrams, tokens
from threadlens.operators.stats import group_stats

SETTINGS = dict(max_examples=15, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]),
              st.one_of(st.none(), st.integers(min_value=-10**6, max_value=10**6))),
    min_size=1, max_size=40)


def brute_force(rows):
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value)
    out = {}
    for key, values in groups.items():
        n = len(values)
        mean = Fraction(sum(values), n)
        variance = sum((Fraction(v) - mean) ** 2 for v in values) / n
        out[key] = (float(mean), float(variance), max(values), min(values), n)
    return out


@settings(**SETTINGS)
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=5))
def test_group_stats_match_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, v long").repartition(parts)
    got = {r["k"]: (r["mean"], r["variance"], r["max"], r["min"], r["count"])
           for r in group_stats(df, ["k"], "v").collect()}
    assert got == brute_force(rows)
    for mean, variance, mx, mn, _ in got.values():
        assert mn <= mean <= mx and variance >= 0


words = st.lists(st.sampled_from(["Rust", "spark", "x²", "café", "_a", "42", "é", "b"]),
                 min_size=0, max_size=12)
separators = st.sampled_from([" ", "  ", ", ", "!", "\n", " 7 ", "<p>"])


@settings(**SETTINGS)
@given(parts=words, sep=separators)
def test_n_tokens_give_n_minus_two_trigrams(spark, parts, sep):
    text = sep.join(parts)
    row = spark.createDataFrame([(text,)], "t string").select(
        tokens("t").alias("tok"), text_trigrams("t").alias("tri")).first()
    assert len(row["tri"]) == max(len(row["tok"]) - 2, 0)
    assert row["tri"] == [" ".join(row["tok"][i:i + 3]) for i in range(len(row["tok"]) - 2)]
