"""What a Python worker keeps between tasks, and when it gives it back."""

from __future__ import annotations

from sensorlake.llm import common


def test_one_thing_is_kept_until_it_is_let_go():
    first = common.kept("a", list)
    assert common.kept("a", list) is first
    common.kept("b", list)
    assert common.kept("a", list) is not first  # only the last one stays
    last = common.kept("a", list)
    common.let_go()
    assert common.kept("a", list) is not last
    common.let_go()
