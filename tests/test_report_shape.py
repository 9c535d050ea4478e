"""Order and flags of the scorecard on the sample data."""

from embudo import jobs


def test_scorecard_is_ordered_by_id_then_day(spark, sf001):
    keys = [(r["broker_id"], r["date"]) for r in jobs.broker_scorecard(spark, sf001).select("broker_id", "date")
            .collect()]
    nulls = [k for k in keys if k[0] is None]
    assert keys[:len(nulls)] == nulls
    rest = keys[len(nulls):]
    assert rest == sorted(rest)
    assert sorted(d for _, d in nulls) == [d for _, d in nulls]


def test_flags_take_both_values(spark, sf001):
    s = jobs.broker_scorecard(spark, sf001)
    for flag in ["broker_por_gestionar", "broker_con_clientes_a_gestionar", "broker_con_visitas_a_gestionar",
                 "broker_con_gestion"]:
        assert {r[0] for r in s.select(flag).distinct().collect()} == {0, 1}
