"""Parsing and deduplication against brute-force Python versions on
generated lines (made up for the test)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import lines_df
from etlforge.plans.customers import dedup_by_age, parse_customers

FIELD = st.text(alphabet="0123456789-+ $.aZñ", max_size=7)
LINE = st.lists(st.one_of(FIELD, st.sampled_from(["", "10000001", "-25", "40000", "32767",
                                                  "2147483648", "Ann", "Van Dyke"])),
                min_size=3, max_size=7).map(",".join)


def _int(text, bits):
    if text == "":
        return True, None
    if not re.fullmatch(r"-?[0-9]+", text):
        return False, None
    v = int(text)
    lo, hi = -(1 << (bits - 1)), (1 << (bits - 1)) - 1
    return lo <= v <= hi, v


def brute_parse(line):
    f = line.split(",")
    if len(f) != 5:
        return None
    ok_id, id_ = _int(f[0], 32)
    ok_age, age = _int(f[3], 16)
    if not (ok_id and ok_age):
        return None
    text = [x if x != "" else None for x in f]
    return (id_, text[1], text[2], age, text[4])


def brute_dedup(rows):
    best = {}
    for r in rows:
        key = r[0]
        rank = (r[3] is not None, r[3] if r[3] is not None else 0,
                tuple((x is None, x or "") for x in (r[1], r[2], r[4])))
        # Highest age first, then the smallest text fields (null first).
        cur = best.get(key)
        if cur is None or (rank[0], rank[1]) > (cur[0][0], cur[0][1]) or \
                ((rank[0], rank[1]) == (cur[0][0], cur[0][1]) and
                 tuple((not n, v) for n, v in rank[2]) < tuple((not n, v) for n, v in cur[0][2])):
            best[key] = (rank, r)
    return sorted((v[1] for v in best.values()), key=str)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINE, min_size=1, max_size=60))
def test_parse_and_dedup_match_brute_force(spark, lines):
    parsed = parse_customers(lines_df(spark, lines))
    want = [r for r in (brute_parse(x) for x in lines) if r is not None]
    assert sorted((tuple(r) for r in parsed.collect()), key=str) == sorted(want, key=str)
    got = sorted((tuple(r) for r in dedup_by_age(parsed.repartition(3)).collect()), key=str)
    assert got == brute_dedup(want)
