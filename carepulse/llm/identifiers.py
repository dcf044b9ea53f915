"""Personal data in texts: fixed patterns for four kinds, and further identifiers found by their contexts.

What the fixed patterns find are the seeds, and so are long strings that mix letters and digits, as keys and passwords
do. The words around them form patterns such as `card no _` or `password= _`, and Spark scores the graph of patterns and
the strings that stand in them: a pattern is trusted if trusted strings fill most of its places, and a string is trusted
if a trusted pattern holds it. This goes on until no pattern is added. Trusted patterns then mark strings of any other
shape in their places, such as card numbers that fail the checksum, member numbers or disguised addresses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
TRUST = 0.8  # share of a pattern's places that trusted strings must fill
SEEDS = 5  # trusted strings that a pattern needs at least

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that fails inside a run of digits also fails from its start, so the rest of the run need not be tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# What may stand in the place of an identifier: a disguised address, groups of digits, or a string with a digit.
_OTHER = re.compile(
    r"(?<![\w.%+-])[\w.%+-]++ ?[(\[]at[)\]] ?[\w-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]++)+"
    r"|(?<!\w)[+(]{0,2}[0-9]++(?:[ ().-]{1,2}[0-9]++)+(?!\w)"
    r"|(?<!\w)(?=[^\W\d]*+[0-9])\w[\w-]{4,}", re.IGNORECASE)
_SECRET = re.compile(r"(?=[0-9]*+[A-Za-z])[0-9A-Za-z]{16,}")
_DIGIT = re.compile(r"[0-9]")
_NEAR, _FAR = 40, 640  # characters in which the words next to a string are sought, first and at most

_SPAN = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
_SPANS = pa.list_(pa.struct(_SPAN))
_PLACES = pa.list_(pa.struct([*_SPAN, ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the fixed patterns find in a text, by start and then by kind."""
    spans = []
    last = after = 0
    while (at := text.find("@", after)) >= 0:
        # The name before an @ reaches back to the first character that no name can have.
        own = text[max(last, after) : at]
        start = at - len(own) + len(own.rstrip(_LOCAL))
        after = at + 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            spans.append(("email", start, domain.end()))
            last = domain.end()
    if _DIGIT.search(text):
        spans += [("ip", *found.span()) for found in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                         for part in found[0].split("."))]
        spans += [("card", *found.span()) for found in _CARD.finditer(text) if _is_card(found[0])]
        spans += [("phone", *found.span()) for found in _PHONE.finditer(text)
                  if 9 <= len(_DIGIT.findall(found[0])) <= 15]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def find_identifiers(documents: DataFrame) -> DataFrame:
    """(doc_id, base_spans, spans) of every row of `documents` (doc_id, text).

    Spans are arrays of (kind, start, end) in code points, end exclusive, by start and then by kind. `base_spans`
    holds what the fixed patterns find and `spans` also secrets and what contexts give away. Null texts are empty. Each
    row is judged by itself, also where a doc_id is null or comes twice.
    """
    read = documents.select("doc_id", "text").mapInArrow(
        _read, "doc_id long, base_spans array<struct<kind:string,start:int,end:int>>, places array<struct<kind:string,"
               "start:int,end:int,value:string,patterns:array<string>>>",
    ).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    trusted = _trusted_patterns(read)
    unknown = read.select("_row", F.explode(F.filter("places", lambda place: place["kind"].isNull())).alias("place"))
    further = (
        unknown.select("_row", "place.start", "place.end", F.explode("place.patterns").alias("pattern"))
        .join(trusted, "pattern")
        .groupBy("_row", "start", "end").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
        .groupBy("_row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("_further"))
    )
    secrets = F.transform(F.filter("places", lambda place: place["kind"] == SECRET),
                          lambda place: F.struct(place["kind"], place["start"], place["end"]))
    every = F.concat("base_spans", secrets, F.coalesce("_further", F.array()))
    order = F.transform(every, lambda span: F.struct(
        span["start"].alias("start"), F.array_position(F.array(*map(F.lit, (*KINDS, SECRET))), span["kind"]).alias("place"),
        span["end"].alias("end"), span["kind"].alias("kind")))
    spans = F.transform(F.sort_array(order), lambda span: F.struct(span["kind"], span["start"], span["end"]))
    return read.join(further, "_row", "left").select("doc_id", "base_spans", spans.alias("spans"))


def _trusted_patterns(read: DataFrame) -> DataFrame:
    """(pattern, kind, score) of the patterns that mark identifiers of a kind."""
    places = read.select(F.explode("places").alias("place")).select(
        F.explode("place.patterns").alias("pattern"), "place.value", "place.kind")
    graph = places.distinct().checkpoint()
    seeds = graph.where("kind is not null").select("value", "kind").distinct()
    strings = graph.groupBy("pattern").agg(F.count_distinct("value").alias("_strings")).where(F.col("_strings") >= SEEDS)
    known = 0
    while True:
        trusted = (
            graph.select("pattern", "value").distinct().join(seeds, "value")
            .groupBy("pattern", "kind").agg(F.count("*").alias("_trusted"))
            .where(F.col("_trusted") >= SEEDS)
            .join(strings, "pattern")
            .withColumn("score", F.col("_trusted") / F.col("_strings"))
            .where(F.col("score") >= TRUST)
            .select("pattern", "kind", "score").checkpoint()
        )
        # Trusted strings are never dropped, so patterns are only ever added.
        before, known = known, trusted.count()
        if known == before:
            return trusted
        found = graph.where("kind is null").select("pattern", "value").join(trusted, "pattern").select("value", "kind")
        seeds = seeds.union(found).distinct().checkpoint()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, places = [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            own = fixed_spans(text)
            spans.append([{"kind": kind, "start": start, "end": end} for kind, start, end in own])
            places.append(_places(text, own))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(spans, _SPANS), pa.array(places, _PLACES)], ["doc_id", "base_spans", "places"])


def _places(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """The known spans and the other strings like identifiers, each with the patterns that its neighbours form."""
    found, at = list(known), 0
    if known or _DIGIT.search(text) or "at)" in text or "at]" in text:
        for other in _OTHER.finditer(text):
            while at < len(known) and known[at][2] <= other.start():
                at += 1
            if at == len(known) or known[at][1] >= other.end():
                found.append((SECRET if _SECRET.fullmatch(other[0]) else None, *other.span()))
    return [{"kind": kind, "start": start, "end": end, "value": text[start:end], "patterns": _patterns(text, start, end)}
            for kind, start, end in found]


def _patterns(text: str, start: int, end: int) -> list[str]:
    """Two words before, a word on either side, and a label such as `password=` before a string.

    Words are whole, but for those longer than _FAR characters.
    """
    near = _NEAR
    while True:
        # Words are whole once a third one precedes them.
        before = text[max(0, start - near) : start]
        words = before.lower().split()
        if len(words) > 2 or near >= min(start, _FAR):
            break
        near *= 4
    near = _NEAR
    while True:
        after = text[end : end + near].lower().split(None, 1)
        if len(after) > 1 or near >= min(len(text) - end, _FAR):
            break
        near *= 4
    patterns = []
    if len(words) > 1:
        patterns.append(f"{words[-2]} {words[-1]} _")
    if words and after:
        patterns.append(f"{words[-1]} _ {after[0]}")
    sign = " ".join(words[-2:]).rstrip("\"'(< ")
    if sign.endswith(("=", ":", "#")) and (label := sign[:-1].split()):
        patterns.append(f"{label[-1]}= _")
    return patterns


def _is_card(found: str) -> bool:
    """12 to 19 digits whose weighted sum ends in zero."""
    if len(found) > 40:
        return False
    digits = [int(digit) for digit in found if digit not in " -"]
    doubled = sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + doubled) % 10 == 0
