"""Importing raw customer files."""

from atelier.plans.conform import import_customers

#: Made up for this test: text with quotes, commas, line breaks and outer white space.
FILE = '''customer_id,FN,Active,age,postal_code,club_member_status,fashion_news_frequency
a,1,1.0,31," 12, ""Main"" St
2nd floor ",ACTIVE ,
b,1,0,,x,"",NONE
c,1,2,x,y\\,z,None
d,1,1,40,p,q,r
d,1,1,40,p,q,r
e,1,yes,7,p,,r
'''


def test_text_comes_back_unchanged(spark, tmp_path):
    (tmp_path / "in.csv").write_text(FILE)
    out = str(tmp_path / "out")
    for _ in range(2):
        found = {r.customer_id: tuple(r)[1:] for r in import_customers(spark, str(tmp_path / "in.csv"), out).collect()}
    assert len(found) == 5 and spark.read.parquet(f"{out}/customers").count() == 5
    assert found["a"] == (True, 31, ' 12, "Main" St\n2nd floor ', "ACTIVE ", None)
    assert found["b"] == (False, None, "x", None, "NONE")
    assert found["c"][:3] == (None, None, "y\\") and found["d"][0] is True and found["e"][0] is None
