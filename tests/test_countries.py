"""Free-text countries map to one canonical name."""

from __future__ import annotations

from playlens.functions.countries import with_canonical_country


def test_spellings_map_to_one_country(spark):
    # Made-up country texts covering case, accents, padding and city prefixes.
    rows = [("Colombia",), (" Colombia ",), ("Colombia ",), ("COLOMBIA",), ("Bogota, COLOMBIA",),
            ("Medellín, Colombia",), ("USA",), ("US",), ("united states",), ("España",), ("SPAIN",),
            ("Perú",), ("Ciudad de México, Mexico",), ("Brasil",), ("NA",), ("",), ("Unknown",), (None,),
            ("Narnia",), ("Medellin",), ("Uk",), ("U.S.A.",), ("Alemania",), ("Deutschland",), ("Los Angeles, CA",), ("Lima, PER ,",),
            ("Trinidad and Tobago",), (",",), ("São Tomé & Príncipe",), ("Niger",), ("Nigeria",)]
    df = spark.createDataFrame(rows, "c string")
    got = dict(with_canonical_country(df, "c", "k").select("c", "k").collect())
    for text in ["Colombia", " Colombia ", "Colombia ", "COLOMBIA", "Bogota, COLOMBIA", "Medellín, Colombia"]:
        assert got[text] == "Colombia"
    for text in ["USA", "US", "united states"]:
        assert got[text] == "United States"
    assert got["España"] == got["SPAIN"] == "Spain"
    assert got["Perú"] == "Peru"
    assert got["Ciudad de México, Mexico"] == "Mexico"
    assert got["Brasil"] == "Brazil"
    assert got["NA"] is None and got[""] is None and got["Unknown"] is None and got[None] is None
    assert got["Uk"] == "United Kingdom" and got["U.S.A."] == "United States" and got["Lima, PER ,"] == "Peru"
    assert got["Alemania"] == got["Deutschland"] == "Germany"
    assert got["Niger"] == "Niger" and got["Nigeria"] == "Nigeria"
    assert got["Trinidad and Tobago"] == "Trinidad & Tobago" and got["São Tomé & Príncipe"] == "São Tomé & Príncipe"
    for text in ["Narnia", "Medellin", "Los Angeles, CA", ","]:  # no country
        assert got[text] is None
