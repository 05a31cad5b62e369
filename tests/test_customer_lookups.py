"""Customer lookups and the permissive read against plain Python on made-up lines."""

import re

from etlforge.plans import customers

# Made-up extract lines: repeats with other ages, empty fields, and malformed ones (fields, age, id).
LINES = ["10,Ann,Lee,41,Pilot", "10,Ann,Lee,44,Pilot", "11,Bo,,,", "12,Cy,Van Rentor,-5,na", ",No,Id,30,Clerk", "13,too,few",
         "14,one,too,20,many,fields", "15,Di,Ng,4-5,Cook", "C16,Ed,Oz,50,Cook", "17,Fay,Po,40000,Cook", "", "18, Gus ,Qi,7,Pupil "]


def landing(spark, scratch):
    spark.createDataFrame([("landing/custs/a.csv", n + 1, x) for n, x in enumerate(LINES)],
                          "path string, line_no bigint, line string").write.parquet(scratch + "/cust_lines.parquet")
    return scratch


def parsed(line):
    f = line.split(",")
    good = len(f) == 5 and re.fullmatch("(-?[0-9]+)?", f[0]) and re.fullmatch("(-?[0-9]+)?", f[3]) and -32768 <= int(f[3] or 0) <= 32767
    return [int(f[0]) if f[0] else None, f[1] or None, f[2] or None, int(f[3]) if f[3] else None, f[4] or None] if good else None


def test_permissive_read_keeps_bad_lines_beside_their_fields(spark, scratch):
    rows = [tuple(r) for r in customers.customers_permissive(spark, landing(spark, scratch)).collect()]
    assert len(rows) == len(LINES)
    good, bad = [r for r in rows if r[-1] is None], {r[-1]: r for r in rows if r[-1] is not None}
    assert sorted(map(str, good)) == sorted(str((*parsed(x), None)) for x in LINES if parsed(x))
    assert bad.keys() == {x for x in LINES if not parsed(x)}
    assert bad["15,Di,Ng,4-5,Cook"][:5] == (15, "Di", "Ng", None, "Cook") and bad["C16,Ed,Oz,50,Cook"][:4] == (None, "Ed", "Oz", 50)


def test_lookup_gives_the_oldest_line_of_one_customer(spark, scratch):
    folder = landing(spark, scratch)
    assert [tuple(r) for r in customers.customer_by_id(spark, folder, 10).collect()] == [(10, "Ann", "Lee", 44, "Pilot")]
    assert customers.customer_by_id(spark, folder, 99).count() == 0
