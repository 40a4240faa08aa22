"""WKT and ``lon,lat`` text to coordinates, as Spark column expressions.

Parsing never leaves the JVM: the text is trimmed, upper-cased and squeezed with
``regexp_replace``, its bracket skeleton is checked with a regular expression over the
brackets and commas only (so a 3,000-vertex line costs one linear scan, never a deep
regex recursion), and the vertex strings are split and cast with ``try_cast``.
Every parser yields a ``reason`` that is null for accepted text and a short explanation
otherwise, so one pass feeds both the accepted layer and its quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A number: optional sign, digits with an optional fraction, optional exponent.
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([Ee][+-]?[0-9]+)?"
VERTEX2 = rf"^{NUMBER} {NUMBER}$"
VERTEX3 = rf"^{NUMBER} {NUMBER} {NUMBER}( {NUMBER})?$"
LONLAT = rf"^\s*({NUMBER})\s*,\s*({NUMBER})\s*$"

# Bracket skeletons (text with everything but '(' ')' ',' removed) per geometry kind.
_RING = r"\(,*\)"
_RINGS = rf"\({_RING}(,{_RING})*\)"
SKELETON = {
    "POINT": r"^\(\)$",
    "LINESTRING": rf"^{_RING}$",
    "MULTILINESTRING": rf"^{_RINGS}$",
    "POLYGON": rf"^{_RINGS}$",
    "MULTIPOLYGON": rf"^\({_RINGS}(,{_RINGS})*\)$",
}

POINT_KINDS = ("POINT",)
LINE_KINDS = ("LINESTRING", "MULTILINESTRING")
POLYGON_KINDS = ("POLYGON", "MULTIPOLYGON")


def trim_ws(c: Column) -> Column:
    """Trim blanks, tabs, CR and LF at both ends."""
    return F.regexp_replace(c, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def _tight(c: Column) -> Column:
    squeezed = F.regexp_replace(F.upper(trim_ws(c)), r"\s+", " ")
    return F.regexp_replace(squeezed, r" ?([(),]) ?", "$1")


def _vertex(s: Column) -> Column:
    xy = F.split(s, " ")
    return F.struct(
        F.get(xy, 0).try_cast("double").alias("x"),
        F.get(xy, 1).try_cast("double").alias("y"),
    )


def _finite(v: Column) -> Column:
    inf = float("inf")
    return (F.abs(v["x"]) < F.lit(inf)) & (F.abs(v["y"]) < F.lit(inf))


def _strip(rest: Column, k: int) -> Column:
    """Drop ``k`` characters at both ends of ``rest``."""
    return rest.substr(F.lit(k + 1), F.length(rest) - 2 * k)


def parse_wkt(df: DataFrame, text_col: str, kinds: tuple[str, ...], out: str = "geo") -> DataFrame:
    """Add ``<out>_parts`` and ``<out>_reason`` parsed from WKT of the given keyword family.

    ``parts`` is ``array<array<array<struct<x,y>>>>``: part > ring > vertex.  A line
    part holds one ring (the line itself); a point is one part with one one-vertex ring.
    ``reason`` is null when the text is accepted by the syntax rules.  The work is staged
    over named columns so that every intermediate value is computed once per row.
    """
    text = F.col(text_col)
    df = df.withColumn("_wt", _tight(text))
    df = df.withColumn("_wkw", F.regexp_extract(F.col("_wt"), r"^([A-Z]+)", 1))
    df = df.withColumn("_wrest", F.col("_wt").substr(F.length(F.col("_wkw")) + 1, F.length(F.col("_wt"))))
    kw, rest = F.col("_wkw"), F.col("_wrest")
    skeleton = F.regexp_replace(rest, r"[^(),]", "")
    skel_ok = F.lit(False)
    for k in kinds:
        skel_ok = skel_ok | ((kw == k) & skeleton.rlike(SKELETON[k]))
    framed = rest.startswith("(") & rest.endswith(")")
    df = df.withColumn("_wok", skel_ok & framed)

    raw = F.lit(None).cast("array<array<array<string>>>")
    for k in kinds:
        if k == "POINT":
            arr = F.array(F.array(F.array(_strip(rest, 1))))
        elif k == "LINESTRING":
            arr = F.array(F.array(F.split(_strip(rest, 1), ",")))
        elif k == "MULTILINESTRING":
            arr = F.transform(
                F.split(_strip(rest, 2), r"\),\("), lambda p: F.array(F.split(p, ","))
            )
        elif k == "POLYGON":
            arr = F.array(F.transform(F.split(_strip(rest, 2), r"\),\("), lambda r: F.split(r, ",")))
        else:
            arr = F.transform(
                F.split(_strip(rest, 3), r"\)\),\(\("),
                lambda p: F.transform(F.split(p, r"\),\("), lambda r: F.split(r, ",")),
            )
        raw = F.when(kw == k, arr).otherwise(raw)
    df = df.withColumn("_wraw", F.when(F.col("_wok"), raw))
    df = df.withColumn("_wflat", F.flatten(F.flatten(F.col("_wraw"))))
    df = df.withColumn("_wtwo", F.forall(F.col("_wflat"), lambda s: s.rlike(VERTEX2)))
    df = df.withColumn("_wthree", F.exists(F.col("_wflat"), lambda s: s.rlike(VERTEX3)))
    df = df.withColumn(
        "_wparts",
        F.when(
            F.col("_wtwo"),
            F.transform(
                F.col("_wraw"),
                lambda p: F.transform(p, lambda r: F.transform(r, lambda s: _vertex(s))),
            ),
        ),
    )
    finite = F.forall(F.flatten(F.flatten(F.col("_wparts"))), _finite)
    reason = (
        F.when(text.isNull(), "null")
        .when(F.col("_wt") == "", "empty text")
        .when(~kw.isin(*kinds), "syntax: unexpected keyword")
        .when(rest == " EMPTY", "empty geometry")
        .when(rest.rlike(r"^ ?(Z|M|ZM)\b"), "dimension: Z or M coordinates")
        .when(~F.col("_wok"), "syntax: brackets")
        .when(F.col("_wthree"), "dimension: more than two numbers per vertex")
        .when(~F.col("_wtwo"), "syntax: coordinates")
        .when(~finite, "syntax: number not finite")
    )
    df = df.withColumn(f"{out}_reason", fence(reason))
    df = df.withColumn(f"{out}_parts", F.when(F.col(f"{out}_reason").isNull(), F.col("_wparts")))
    return df.drop("_wt", "_wkw", "_wrest", "_wok", "_wraw", "_wflat", "_wtwo", "_wthree", "_wparts")


def _judged(text: Column) -> Column:
    """``struct<lon, lat, reason>`` of any text, with the reason where it is no position."""
    t = trim_ws(text)
    lon = F.regexp_extract(t, LONLAT, 1).try_cast("double")
    lat = F.regexp_extract(t, LONLAT, 4).try_cast("double")
    matched = t.rlike(LONLAT)
    n_commas = F.length(t) - F.length(F.regexp_replace(t, ",", ""))
    inf = float("inf")
    reason = (
        F.when(text.isNull(), "null")
        .when(t == "", "empty text")
        .when(F.upper(t).contains("NAN"), "not a number")
        .when(~t.contains(",") & t.rlike(r"[;:| ]"), "syntax: separator")
        .when(n_commas != 1, "syntax: field count")
        .when(~matched, "syntax: number")
        .when(~((F.abs(lon) < F.lit(inf)) & (F.abs(lat) < F.lit(inf))), "syntax: number not finite")
        .when((lon < -180) | (lon > 180) | (lat < -90) | (lat > 90), "out of range")
    )
    return F.struct(F.when(reason.isNull(), lon).alias("lon"), F.when(reason.isNull(), lat).alias("lat"), reason.alias("reason"))


def parse_lonlat(text: Column) -> Column:
    """Parse ``lon,lat`` text into ``struct<lon, lat, reason>`` (reason null = accepted).

    Nearly all texts are sound, which one pattern and two casts tell; only the others are searched for what is wrong.
    """
    lon, lat = (F.substring_index(text, ",", side).try_cast("double") for side in (1, -1))
    sound = text.rlike(LONLAT) & lon.between(-180, 180) & lat.between(-90, 90)
    place = F.struct(lon.alias("lon"), lat.alias("lat"), F.lit(None).cast("string").alias("reason"))
    # As a function of an array's element the search is built apart, so the code for sound texts stays small and fast.
    return fence(F.when(sound, place).otherwise(F.transform(F.array(text), _judged)[0]))


def fence(c: Column) -> Column:
    """Return ``c`` unchanged, but keep filters on it above the projection that computes it.

    Catalyst pushes a filter through a projection by inlining the projected expression,
    which for parse and distance kernels would evaluate the whole kernel twice (once in
    the filter, once in the projection).  A projection holding a non-deterministic
    expression is never inlined, and a partition id is never negative.
    """
    return F.when(F.spark_partition_id() >= 0, c)
