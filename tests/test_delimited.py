"""The join of delimited lines against a plain comparison of all rows, and what it compares."""

import pytest

from martflow.streaming.delimited import join_delimited

# Made up for the test: one busy id over a minute, before and after 1970, and a row without a time.
LEFT = [("a", second) for second in range(-30, 30)] + [("b", 4), ("a", None)]
RIGHT = [("a", second) for second in range(-31, 31, 3)] + [("b", 9), ("b", 8), ("a", None)]


def lines(spark, rows):
    return spark.createDataFrame([(f"{name},x,{'' if second is None else second}",) for name, second in rows], "value string")


@pytest.mark.parametrize("lower, upper", [(-5, 5), (0, 7), (-3, -1), (2, 2)])
def test_every_pair_within_the_bounds_once(spark, lower, upper):
    for is_open in (True, False):
        joined = join_delimited(lines(spark, LEFT), lines(spark, RIGHT), lower, upper, is_open, is_open)
        shift = 1 if is_open else 0
        expected = [(name, s, t) for name, s in LEFT for other, t in RIGHT if name == other and None not in (s, t)
                    and s + lower + shift <= t <= s + upper - shift]
        assert sorted((r.id, r.left_seconds, r.right_seconds) for r in joined.collect()) == sorted(expected)


def test_rows_of_a_busy_id_meet_only_those_near_them(spark, capsys):
    join_delimited(lines(spark, LEFT), lines(spark, RIGHT)).explain()
    keys = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line).split("], ")[0]
    assert "id#" in keys and "slot#" in keys
