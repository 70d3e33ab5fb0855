"""Canonical country names from free-text country fields.

Members type their country freely: case, accents, padding (including
non-breaking spaces), city prefixes ('Bogota, COLOMBIA'), abbreviations ('USA')
and other languages ('Alemania') all occur. Texts are looked up among the names
of all ISO countries in a few languages, which the Java runtime provides.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.functions.columns import MISSING_MARKERS, col

# Accented letters and their plain forms, position by position; full stops are left out.
ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüñçÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÑÇ"
PLAIN = "aaaaaaeeeeiiiiooooouuuuncAAAAAAEEEEIIIIOOOOOUUUUNC"
IGNORED = "."

# Languages whose country names are understood; where they disagree on a spelling, the first one counts.
LANGUAGES = ("en", "es", "pt", "fr", "de", "it")

# Usual spellings that aren't official names, with the ISO code they mean. Other
# two-letter codes are no spellings: 'Los Angeles, CA' isn't in Canada.
ALIASES = {
    "czech republic": "CZ", "eeuu": "US", "england": "GB", "great britain": "GB", "holland": "NL", "scotland": "GB",
    "turkey": "TR", "uk": "GB", "united states of america": "US", "us": "US", "wales": "GB",
}


def country_key(text: str | Column) -> Column:
    """Lower-case, accent-free country part of the text (after the last comma), trimmed."""
    last = F.regexp_replace(F.element_at(F.split(F.regexp_replace(col(text), r"(?U)[\s,]+$", ""), ","), -1), r"(?U)^\s+", "")
    return F.lower(F.translate(last, ACCENTED + IGNORED, PLAIN))


@lru_cache(maxsize=1)
def _spellings(spark: SparkSession) -> tuple[tuple[str, str], ...]:
    locale = spark._jvm.java.util.Locale
    plain = str.maketrans(ACCENTED, PLAIN, IGNORED)
    countries = {code: locale("", code) for code in locale.getISOCountries()}
    canonical = {code: country.getDisplayCountry(locale.ENGLISH) for code, country in countries.items()}
    found = {spelling: canonical[code] for spelling, code in ALIASES.items()}
    for language in map(locale.forLanguageTag, LANGUAGES):
        for code, country in countries.items():
            name = country.getDisplayCountry(language).translate(plain).lower()
            for spelling in (name, name.replace("&", "and")):
                found.setdefault(spelling, canonical[code])
    for code, country in countries.items():
        found.setdefault(country.getISO3Country().lower(), canonical[code])
    return tuple(found.items())


def with_canonical_country(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the English country name that the column ``text`` means as ``name``; null if it means none.

    The spellings (under 2,000, whatever the data) are broadcast, so ``df`` isn't shuffled.
    """
    spellings = df.sparkSession.createDataFrame(_spellings(df.sparkSession), f"_country_key string, `{name}` string")
    key = F.when(~F.col(text).isin(MISSING_MARKERS), country_key(text))
    return df.withColumn("_country_key", key).join(F.broadcast(spellings), "_country_key", "left").drop("_country_key")
