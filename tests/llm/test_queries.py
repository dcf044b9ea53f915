"""The ready-made corpus jobs on a small folder of tables, against plain versions of what they return."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest

from carepulse.llm import queries

WORDS = "river stone cloud garden winter letter window market bridge candle forest harbour island kettle".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Documents with shared lines and invented personal data, labels for most of them, and pages."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rnd = random.Random(11)
    shared = [f"  This line number {i} stands in SEVERAL documents of the folder\t" for i in range(6)]
    texts = []
    for i in range(200):
        lines = [" ".join(rnd.choice(WORDS) for _ in range(rnd.randint(1, 12))) for _ in range(4)]
        lines += rnd.sample(shared, rnd.randint(0, 3))
        lines += [rnd.choice(["mail jo@example.org, 10.0.0.7 or 10.0.0.777", "pay 4111 1111 1111 1111 now", "+1 (383) 555-6083", ""])]
        rnd.shuffle(lines)
        texts.append("\n".join(lines).replace("river", "nastyword" if i % 2 else "river"))
    texts += [None, "", "\n", (shared[0].lower() + "\n") * 3]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 2, i % 2) for i in range(180)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    urls = [None, "no scheme", "http://Example.ORG/es/1", "x://a.example.org/en/12?q", "https://shop.com/de/", "http://shop.com#/fr/",
            "http://notexample.org/es/", "ftp://b.net/de/", "http://com/fr/x", "a://b://c.org/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    return path


def texts_of(spark, folder):
    return {row.doc_id: row.text for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_pages_follow_the_rules(spark, folder):
    found = {row.page_id: tuple(row)[1:] for row in queries.page_url_verdicts(spark, folder).collect()}
    assert {i: row[:3] for i, row in found.items()} == {
        0: ("", "", None), 1: ("", "", None), 2: ("example.org", "/es/1", "example.org/es/"),
        3: ("a.example.org", "/en/12", "example.org/en/1"), 4: ("shop.com", "/de/", "com/de/"), 5: ("shop.com", "", None),
        6: ("notexample.org", "/es/", "org/"), 7: ("b.net", "/de/", None), 8: ("com", "/fr/x", "com/fr/"), 9: ("b:", "//c.org/", None)}
    assert [found[i][3] for i in (2, 3, 4, 6, 8)] == ["block", "block", "block", "allow", "allow"]
    assert {row[3] for row in found.values()} == {"allow", "block"}


def test_shared_lines_stay_in_the_last_document(spark, folder):
    texts = texts_of(spark, folder)
    holders = defaultdict(set)

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    found = {row.doc_id: tuple(row)[1:] for row in queries.documents_without_shared_lines(spark, folder).collect()}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(key(line)) < 40 or len(holders[key(line)]) < 5 or doc == max(holders[key(line)])]
        assert found[doc] == (len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest())
    assert len(found) == len(texts) and sum(row[1] for row in found.values()) > 100


def test_personal_data_is_counted_and_digested(spark, folder):
    shapes = {"email": r"jo@example\.org", "ip": r"10\.0\.0\.7(?!7)", "card": r"4111 1111 1111 1111", "phone": r"\+1 \(383\) 555-6083"}
    texts = texts_of(spark, folder)
    found = queries.personal_data(spark, folder).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = sorted((m.start(), kind, m.end()) for kind, shape in shapes.items() for m in re.finditer(shape, texts[row.doc_id] or ""))
        assert [row[f"n_{kind}"] for kind in shapes] == [sum(span[1] == kind for span in spans) for kind in shapes]
        listed = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        assert row.base_sha256 == sha256(listed.encode()).hexdigest() and set(listed.split(",")) <= set(row.spans.split(","))


@pytest.mark.parametrize("job", [queries.document_toxicity, queries.document_quality])
def test_scores_of_held_out_documents(spark, folder, job):
    found = {row.doc_id: row for row in job(spark, folder).collect()}
    texts = texts_of(spark, folder)
    assert set(found) == set(texts) and all(0 <= row.score <= 1 for row in found.values())
    assert all(row.held_out == (crc32(str(doc).encode()) % 5 == 0) for doc, row in found.items())
    told = [row.predicted == ("nastyword" in texts[doc]) for doc, row in found.items() if row.held_out and doc < 200
            and re.search("nastyword|river", texts[doc])]
    assert len(told) > 20 and sum(told) > 0.9 * len(told)
