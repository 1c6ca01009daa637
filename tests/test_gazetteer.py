"""Gazetteer matching against a brute-force substring search."""

from zonewatch.operators.gazetteer import gazetteer_match

# Made-up bulletin texts and zone names for the test.
TEXTS = [(1, "Cases in GOMA and kivalu centre; Arusha too."), (2, "Nia-Nia\nand Nia Nia"), (3, "nothing here"),
         (4, "Kivalu\nCentre split by a line break"), (5, "bobo"), (6, None), (7, ""), (8, "kivalu centrale, kivalucentre, é" * 900 + "KIVALU CENTRE")]
GAZETTEERS = [["Aru", "Goma", "Kivalu Centre", "Nia-Nia", "Bo"], ["Bobo", "here", "GOMA", "Goma", "split"], []]


def test_each_gazetteer_finds_its_own_names(spark):
    texts = spark.createDataFrame(TEXTS, "bulletin_id long, text string")
    tables = [spark.createDataFrame([(z,) for z in [*zones, None]], "zone string") for zones in GAZETTEERS]
    for zones, table in zip(GAZETTEERS, tables):
        got = {r["bulletin_id"]: r["affected_zones"] for r in gazetteer_match(texts, table).collect()}
        assert got == {i: sorted({z for z in zones if z.lower() in (t or "").lower()}) for i, t in TEXTS}



def test_only_places_that_begin_a_name_move(spark, capsys):
    texts = spark.createDataFrame(TEXTS, "bulletin_id long, text string")
    gazetteer_match(texts, spark.createDataFrame([("Goma",), ("Kivalu Centre",)], "zone string")).explain()
    assert "LeftSemi, BuildRight" in capsys.readouterr().out
