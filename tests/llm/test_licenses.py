"""License phrases and templates on small texts built here."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from carepulse.llm.licenses import TEMPLATES, TokenAutomaton, scan_licenses, words_of
from carepulse.llm.queries import document_licenses


def filled(template: str, optional: bool, name: str) -> str:
    """The wording of a template with its markup replaced, without nested brackets."""
    template = re.sub(r"\[([^\[\]]*)\]", r"\1" if optional else "", template)
    return re.sub(r"\{\d+\}", name, template)


@pytest.mark.parametrize("label", TEMPLATES)
def test_each_template_accepts_its_wording_and_no_other(label):
    automaton = TokenAutomaton(TEMPLATES[label])
    for optional in (True, False):
        for name in ("", "Jo's"):
            words = words_of(filled(TEMPLATES[label], optional, name).encode())
            assert automaton.accepted([b"x", *words, b"y"], 1) >= len(words)
    for at in range(len(words)):
        if not name or words[at] not in (b"jo", b"s"):
            assert automaton.accepted([*words[:at], b"purple", *words[at + 1 :]], 0) < len(words)


def test_automata_agree_with_regular_expressions():
    rnd = random.Random(8)
    for template, pattern in [("a [b] c {2} a", "a (b )?c (. ){0,2}a "), ("a [b [c] a] b", "a (b (c )?a )?b "), ("a b", "a b ")]:
        automaton = TokenAutomaton(template)
        for _ in range(500):
            words = [rnd.choice("abc") for _ in range(rnd.randint(0, 9))]
            longest = max((end for end in range(1, len(words) + 1)
                           if re.fullmatch(pattern, " ".join(words[:end]) + " ")), default=0)
            assert automaton.accepted([word.encode() for word in words], 0) == longest


@pytest.mark.parametrize("template", ["", "[a] b", "a [b", "{2} a"])
def test_templates_begin_with_a_mandatory_word(template):
    with pytest.raises((ValueError, IndexError)):
        TokenAutomaton(template)


def test_places_and_share_of_license_wording(spark):
    texts = ["Released under the MIT License.", "MIT license, mit-LICENSE and Apache\nLicense; emit license", None, "", "é ß",
             filled(TEMPLATES["mit-text"], False, "the authors"), "word " * 300_000 + "General Public License",
             filled(TEMPLATES["mit-text"], False, "the authors").replace("substantial", "small")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 score")
    found = {row.doc_id: row._ for row in rows.select("doc_id", scan_licenses(F.col("text")).alias("_")).collect()}
    assert [tuple(place) for place in found[0].mentions] == [("mit", 3, 2)]
    assert [tuple(place) for place in found[0].notices] == [("mit-notice", 1, 4)] and found[0].score == 0.8
    assert [(place.label, place.start) for place in found[1].mentions] == [("mit", 0), ("mit", 2), ("apache", 5)]
    assert all(tuple(found[i])[1:] == ([], [], 0.0) for i in (2, 3, 4)) and found[4].n_words == 2
    assert [place.label for place in found[5].notices] == ["mit-text"] and found[5].score == 1
    assert found[6].n_words == 300_003 and found[6].mentions[0].start == 300_000
    assert found[7].notices == []


def test_the_job_lists_labels_and_outer_places(spark, tmp_path):
    texts = ["an MIT License and an apache license, licensed under CC BY-NC 4.0", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(tuple(row)[:-1] for row in document_licenses(spark, str(tmp_path)).collect())
    assert rows == [(0, 14, 2, 1, 5, "apache,mit", "apache,cc-by-notice,mit"), (1, 0, 0, None, None, "", "")]
