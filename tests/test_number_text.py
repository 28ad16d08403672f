"""Which messages are searched for bare numbers with a fraction."""

import re

from orderflow.functions.exprs import BARE_FRACTION, FRACTION_END


def test_every_bare_fraction_is_looked_for_and_quoted_ones_are_not():
    for number in ("1.5", "-0.50", "12e3", "7E-2", "3.25e+10"):
        for text in ('{"a":%s}', '{"a": %s , "b":1}', "[1,%s ]", '{"a":"x","b":[%s]}'):
            assert re.search(BARE_FRACTION, text % number) and re.search(FRACTION_END, text % number)
        assert not re.search(FRACTION_END, '{"es":1773009852823,"data":{"a":"%s","b":2}}' % number)
