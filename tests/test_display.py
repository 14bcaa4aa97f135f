"""Values as the reports display them."""

from __future__ import annotations

from ddtledger.functions import display


def test_numbers_round_halves_of_their_shortest_form_away_from_zero(spark):
    values = [1234.5, -0.001, 1.005, -2.675, float("nan"), float("-inf"), None]
    shown = display.formatted(spark.createDataFrame([(v,) for v in values], "x double"))
    assert [r.x for r in shown.collect()] == ["1,234.50", "0.00", "1.01", "-2.68", "", "", ""]
