"""Scanning texts for secrets, and linking the parts of one credential.

Some spans are certain by their form: assigned passwords and tokens, access
identifiers, long hexadecimal strings.  Others are weak candidates alone: a login
name, an address, or a long random-looking string.  A weak candidate is reported only
when a complementary part lies close by in the same text: a login or access identifier
needs a secret, a secret needs an identifier, an address needs a secret.

All of it is column expressions, joins and windows.  Places follow from the lengths
of the texts between matches, so only texts with matches are cut up.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import materialize
from tidemark.sources.tables import read_table

#: Certain kinds, in the order in which spans with equal starts are listed: the
#: pattern, the least number of characters, and the group that must have them.
CERTAIN = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    "access": (r"AKIA[A-Z0-9]+", 20, 0),
    "hex": (r"[0-9a-f]{24,}", 24, 0),
}
#: Weak kinds in the same form.
WEAK = {
    "login": (r"""(?i)\b(user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 3, 2),
    "key": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}", 32, 0),
    "endpoint": (r"""\b[a-z][a-z0-9+]{1,9}://[^\x20\x09-\x0D"'<>]+""", 8, 0),
}
#: What each kind is in a credential.
PARTS = {"assign": "secret", "hex": "secret", "key": "secret",
         "access": "identifier", "login": "identifier", "endpoint": "endpoint"}
SCOPE = 200
_KINDS = {**CERTAIN, **WEAK}


def _matches(text: Column, pattern: str, least: int, group: int) -> Column:
    """For each match: characters before it since the last one, its own, and whether it is long enough."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    return F.when(text.rlike(pattern), F.zip_with(
        F.arrays_zip(F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole")), value,
        lambda found, v: F.struct(F.length(found["gap"]).alias("gap"), F.length(found["whole"]).alias("size"),
                                  (F.length(v) >= least).alias("valid"))))


def _may_match(text: Column) -> Column:
    """Whether any kind occurs; plain searches for needed characters come before patterns."""
    def has(kind: str, *needed: str) -> Column:
        found = text.rlike(_KINDS[kind][0])
        return reduce(or_, (text.contains(x) for x in needed)) & found if needed else found

    return (has("access", "AKIA") | has("assign", ":", "=") | has("login", ":", "=") | has("endpoint", "://")
            | has("hex") | has("key"))


def find_spans(docs: DataFrame) -> DataFrame:
    """Certain spans and weak candidates of ``docs (row_id, text)``: ``row_id, kind, start, end``.

    ``start`` and ``end`` count characters, ``end`` exclusive.  Matches of a kind don't
    overlap, the leftmost come first.
    """
    text = F.col("text")
    found = docs.where(_may_match(text)).select(
        "row_id", *(_matches(text, *spec).alias(kind) for kind, spec in _KINDS.items()))
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("matches")) for kind in _KINDS))
    parts = materialize(found
                        .select("row_id", F.explode(kinds).alias("x"))
                        .select("row_id", "x.kind", F.posexplode("x.matches").alias("place", "m"))
                        .select("row_id", "kind", "place", "m.*"), "matches")
    so_far = Window.partitionBy("row_id", "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("size")).over(so_far)
    return (parts.withColumn("end", end).where("valid")
            .select("row_id", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


def link_parts(spans: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``spans`` without the weak candidates that stand alone.

    Two spans are close when at most ``scope`` characters lie between them.  Texts are
    cut into stretches of that length, and a span meets the spans whose surroundings
    reach into the stretch where it starts or ends.  Spans of a kind don't overlap, so a
    stretch holds a bounded number.

    Overlapping spans don't link, since one string may match two kinds.  Only an address
    links with a certain secret that starts inside it, such as a token in its query.
    """
    part = F.create_map(*(F.lit(x) for pair in PARTS.items() for x in pair))[F.col("kind")]
    parts = spans.withColumn("part", part)
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    weak = parts.where(F.col("kind").isin(*WEAK)).withColumn("stretch", F.explode(
        F.when(F.col("part") == "endpoint", F.sequence(first, last)).otherwise(F.array_distinct(F.array(first, last)))))
    near = parts.where("part <> 'endpoint'").select(
        "row_id", F.col("part").alias("other"), F.col("start").alias("from"), F.col("end").alias("to"),
        F.col("kind").isin(*CERTAIN).alias("certain"),
        F.explode(F.sequence(F.floor(F.greatest(F.lit(0), F.col("start") - scope) / scope),
                             F.floor((F.col("end") + scope) / scope))).alias("stretch"))
    complements = F.when(F.col("part") == "secret", F.col("other") == "identifier").otherwise(F.col("other") == "secret")
    apart = F.greatest(F.col("from") - F.col("end"), F.col("start") - F.col("to"))
    inside = ((F.col("part") == "endpoint") & F.col("certain")
              & (F.col("from") > F.col("start")) & (F.col("from") < F.col("end")))
    linked = weak.alias("w").join(near.alias("n"), (F.col("w.row_id") == F.col("n.row_id"))
                                  & (F.col("w.stretch") == F.col("n.stretch")) & complements
                                  & (apart.between(0, scope) | inside), "left_semi")
    return parts.where(F.col("kind").isin(*CERTAIN)).unionByName(linked.drop("stretch").distinct()).drop("part")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """All reported spans of each row of ``docs (doc_id, text, ...)``, as ``doc_id, found``.

    ``found`` is an array of ``start, order, kind, end``, sorted, where ``order`` is the
    kind's place in the list of kinds.  It is empty for a null or empty text.  Repeated
    rows are scanned one by one.
    """
    rows = materialize(docs.select("doc_id", "text").withColumn("row_id", F.monotonically_increasing_id()), "scanned")
    order = F.create_map(*(F.lit(x) for i, kind in enumerate(_KINDS) for x in (kind, i)))[F.col("kind")]
    found = link_parts(materialize(find_spans(rows), "spans")).groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct("start", order.alias("order"), "kind", "end"))).alias("found"))
    return rows.select("row_id", "doc_id").join(found, "row_id", "left").select(
        "doc_id", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the certain kinds, their digest, and all spans as text."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    certain = F.filter("found", lambda x: x["order"] < len(CERTAIN))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select("doc_id", *map(count, CERTAIN), F.sha2(listed(certain), 256).alias("base_sha256"),
                          listed(F.col("found")).alias("spans"))
