"""URL filter, text classifiers, personal data and benchmark decontamination on small tables built here."""

from __future__ import annotations

import random
import re
import time

import pytest

from carepulse.llm.decontaminate import contaminated_documents
from carepulse.llm.identifiers import _places, find_identifiers, fixed_spans
from carepulse.llm.quality import score_quality, train_quality
from carepulse.llm.toxicity import score_toxicity, train_toxicity
from carepulse.llm.url_filter import UrlRule, filter_urls, train_url_model, with_host_and_path

RULES = (UrlRule("allow", "org", "/"), UrlRule("block", "bad.org", "/x/"), UrlRule("block", "com", "/spam"))
WORDS = "river stone cloud garden winter letter window market bridge candle forest harbour island kettle".split()


def prose(rnd: random.Random, size: int = 40) -> str:
    return " ".join(rnd.choice(WORDS) for _ in range(size))


def test_urls_follow_the_longest_rule_and_else_the_trees(spark):
    urls = [None, "no-scheme.org/x", "http://A.Bad.ORG/x/1?q", "https://bad.org/y", "http://notbad.org/x/",
            "ftp://shop.com/spam#a", "http://é.com?/spam"]
    urls += [f"http://s{i}.com/{'spam' if i % 2 else 'fine'}/{i}" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'mine' length")
    found = {row.page_id: row for row in filter_urls(rows, RULES).collect()}
    assert len(found) == len(urls)
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(7)] == [
        ("", "", None), ("", "", None), ("a.bad.org", "/x/1", "bad.org/x/"), ("bad.org", "/y", "org/"),
        ("notbad.org", "/x/", "org/"), ("shop.com", "/spam", "com/spam"), ("é.com", "", None)]
    assert {row.verdict for row in found.values()} == {"allow", "block"}
    assert found[2].verdict == "block" and found[3].verdict == "allow"


def test_blocked_shares_count_urls_that_the_trees_do_not_see(spark):
    urls = [(f"http://site{i % 30}.org/{i}", "block" if i % 30 < 10 else "allow") for i in range(300)]
    labelled = with_host_and_path(spark.createDataFrame(urls, "url string, verdict string"))
    model = train_url_model(labelled, max_rows=20)
    assert model.share == 101 / 302
    counts = {row._url_suffix: (row.urls, row.blocked, len(row.folds)) for row in model.suffixes.collect()}
    assert set(counts) == {f"site{i}.org" for i in range(30)}
    assert all(counts[f"site{i}.org"][:2] == (10, 10 if i < 10 else 0) for i in range(30))
    assert max(folds for _, _, folds in counts.values()) > 1


def test_urls_on_unseen_hosts_are_judged_by_their_address(spark):
    """Each host has one page, so a suffix share tells nothing but the page's own verdict."""
    rnd = random.Random(4)

    def page(i, ending):
        bad = rnd.random() < 0.5
        looks_bad = bad == (rnd.random() < 0.88)
        path = f"x{rnd.randrange(10**9)}?a={rnd.randrange(99)}&b=1" if looks_bad else "news/" + rnd.choice(WORDS)
        return bad, f"http://{rnd.choice(WORDS)}{i}.{ending}/{'b' if bad and ending == 'org' else 'a'}/{path}"

    rules = (UrlRule("allow", "org", "/a/"), UrlRule("block", "org", "/b/"))
    seen = [page(i, "org") for i in range(1500)]
    new = [page(i, "net") for i in range(500)]
    rows = spark.createDataFrame([(i, url, bad) for i, (bad, url) in enumerate(seen + new)], "page_id int, url string, bad boolean")
    found = filter_urls(rows, rules).where("page_id >= 1500").collect()
    assert sum((row.verdict == "block") == row.bad for row in found) > 0.8 * len(found)


def test_columns_of_the_caller_stay(spark):
    rows = spark.createDataFrame([(1, f"http://a{i}.org/{'x' * (i % 7)}") for i in range(40)] + [(2, "http://b.net/" + "y" * 300_000)],
                                 "page_id int, url string").selectExpr("*", "'mine' length", "'too' suffix", "3 entropy")
    for rules in ((), (UrlRule("allow", "org", "/x"), UrlRule("block", "org", "/"))):
        found = filter_urls(rows, rules)
        assert set(found.columns) == {"page_id", "url", "length", "suffix", "entropy", "host", "path", "rule", "verdict"}
        assert {tuple(row) for row in found.select("length", "suffix", "entropy").collect()} == {("mine", "too", 3)}


def test_urls_without_rules_or_rows(spark):
    rows = spark.createDataFrame([(1, "http://a.b/c")], "page_id long, url string")
    assert filter_urls(rows, ()).select("verdict").first()[0] == "allow"
    assert filter_urls(rows.limit(0), RULES).count() == 0


@pytest.mark.parametrize("train, score, label, mark", [
    (train_toxicity, score_toxicity, "toxic", lambda text, one: text + " nastyword" * one),
    (train_quality, score_quality, "quality", lambda text, one: text if one else text.upper().replace(" ", "!! ")),
])
def test_classifiers_tell_held_out_texts_apart(spark, train, score, label, mark):
    rnd = random.Random(3)
    rows = [(i, mark(prose(rnd), i % 2), i % 2) for i in range(240)]
    texts = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string").selectExpr("*", "'x' score")
    labels = spark.createDataFrame([(row[0], row[2]) for row in rows if row[0] < 160], f"doc_id long, {label} int")
    model = train(texts, labels.unionByName(spark.sql(f"select null doc_id, 1 {label} union select 7, null")))
    found = {row.doc_id: row for row in score(texts, model).collect()}
    assert all(found[i].predicted == i % 2 for i in range(160, 240))
    assert all(0 <= row.score <= 1 for row in found.values())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a"), (4, "word " * 50_000)], "doc_id long, text string")
    assert score(odd, model).where("score between 0 and 1").count() == 4


def test_classifier_without_labels_of_both_kinds(spark):
    texts = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    ones = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")
    assert score_toxicity(texts, train_toxicity(texts, ones)).where("score > 0.5").count() == 2
    assert score_toxicity(texts, train_toxicity(texts, ones.limit(0))).where("score = 0.5").count() == 2


def test_fixed_patterns():
    # Invented identifiers.
    text = "é a.b@x.org, @y.z 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 and +1 (383) 555-6083."
    assert [(kind, text[start:end]) for kind, start, end in fixed_spans(text)] == [
        ("email", "a.b@x.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (383) 555-6083")]


def test_contexts_reveal_identifiers_that_no_pattern_knows(spark):
    # Invented numbers: the first are valid cards, the last one is not.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "4222222222222", "371449635398431",
             "378282246310005"]
    texts = [f"please charge card number {card} today" for card in cards]
    texts += ["please charge card number 9999123499991235 today", "in the year 12345678 nothing happened", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: row for row in find_identifiers(rows).collect()}
    assert all(len(found[i].base_spans) == 1 and found[i].spans == found[i].base_spans for i in range(6))
    assert found[6].base_spans == [] and [tuple(span) for span in found[6].spans] == [("card", 26, 42)]
    assert all(found[i].spans == [] for i in (7, 8, 9))
    assert find_identifiers(rows.limit(0)).count() == 0


def test_contexts_reveal_identifiers_of_other_shapes(spark):
    # Invented identifiers: the seeds follow the fixed patterns, the last of each group doesn't.
    phones = [f"call the office on +1 (383) 555-60{i}0 before noon" for i in range(10, 30)]
    mails = [f"you can write to clerk{i}@mail.example.org for help" for i in range(20)]
    keys = [f"in the file password={i}a7c9e1b3d5f7a9c{i} is set" for i in range(10, 30)]
    shapes = {"call the office on (020) 7946 0958 before noon": ("phone", "(020) 7946 0958"),
              "call the office on AB123456 before noon": ("phone", "AB123456"),
              "you can write to jo.doe (at) example (dot) org for help": ("email", "jo.doe (at) example (dot) org"),
              "another file says password=hunter22 somewhere": ("secret", "hunter22")}
    texts = [*phones, *mails, *keys, *shapes, "we met AB123456 times (at) noon in 2024 or 12 34 56"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {texts[row.doc_id]: row for row in find_identifiers(rows).collect()}
    for text, wanted in shapes.items():
        assert [(span.kind, text[span.start : span.end]) for span in found[text].spans] == [wanted], text
        assert found[text].base_spans == []
    assert found[texts[-1]].spans == [] and {span.kind for key in keys for span in found[key].spans} == {"secret"}


def test_fixed_patterns_equal_plain_regular_expressions():
    def plain(text):
        spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(part) <= 255 for part in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            total = sum(digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in digits[-2::-2])
            spans += [("card", *m.span())] * (12 <= len(digits) <= 19 and total % 10 == 0)
        spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
        return sorted(spans, key=lambda span: (span[1], ("email", "ip", "card", "phone").index(span[0])))

    rnd = random.Random(9)
    for _ in range(20_000):
        text = "".join(rnd.choice("0112.. -+@ab(é") for _ in range(rnd.randint(0, 40)))
        assert fixed_spans(text) == plain(text), text


def test_long_runs_of_one_character_take_no_time():
    started = time.monotonic()
    for run in ("7", "7 ", "7.", "a", "a.", "@", "@a", "+7", "+", "(", "_", "a7", "-", "7-", "(at)", "a (at) "):
        text = run * (1_000_000 // len(run))
        _places(text, fixed_spans(text))
    assert time.monotonic() - started < 60


def test_reparameterised_questions_are_found_and_clean_texts_are_not(spark):
    item = "A train leaves Boston at 9 with 120 passengers and after 40 miles Alice counts the seats in it"
    changed = item.replace("Boston", "Denver").replace("120", "75").replace("40 miles", "60 km").replace("Alice", "Bob")
    rnd = random.Random(5)
    texts = [f"{prose(rnd)} {item}. {prose(rnd)}", f"{prose(rnd)}. {changed}", prose(rnd, 400), None, "",
             "1 2 3 4 5 6 7 8 9 10 11 12", " ".join(item.split()[:7]) + " " + prose(rnd)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 item_id")
    benchmark = spark.createDataFrame([(1, item), (2, item), (3, None), (4, "too short")], "item_id long, text string")
    found = {row.doc_id: row for row in contaminated_documents(documents, benchmark).collect()}
    assert set(found) == {0, 1} and {row.item_id for row in found.values()} == {1}
    assert found[0].changed_slots == 0 and found[1].changed_slots >= 4
    assert contaminated_documents(documents, benchmark.limit(0)).count() == 0


def test_several_variants_of_a_question_do_not_hide_each_other(spark):
    item = "A train leaves Boston at 9 with 120 passengers and after 40 miles Alice counts the seats in it"
    variants = [item.replace("Boston", city).replace("120", str(people)).replace("40", str(miles)).replace("Alice", name)
                for city, people, miles, name in [
                    ("Denver", 75, 60, "Bob"), ("New York", 80, 61, "Mary Ann"), ("Old San Juan", 85, 62, "Eve"),
                    ("Fort Worth", 90, 63, "Jo Beth"), ("El Paso", 95, 64, "Lee Roy")]]
    rnd = random.Random(6)
    texts = [". ".join([*variants, item]), ". ".join(variants[1:]),
             f"{item}. " + " ".join(f"{prose(rnd)} with {i} passengers and after {i + 1} miles {name} counts the seats."
                                    for i, name in enumerate(["Bob", "Eve", "Jim", "Kim", "Lou", "Max"], 200))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {row.doc_id: row for row in contaminated_documents(documents, benchmark).collect()}
    assert set(found) == {0, 1, 2}
    assert found[0].changed_slots == found[2].changed_slots == 0 and found[0].coverage == found[2].coverage == 1


def test_exact_copies_are_found_where_templates_say_too_little(spark):
    items = ["What is 17 * 23 + 5?", "WHICH RIVER FLOWS THROUGH PARIS AND ROUEN", "Define entropy", "Alice Bob Carol Dave Eve",
             "Add 3 and 3 and 3 and 3", "Add 4 and 5 and 6 and 7"]
    texts = [f"river stone: {item} garden" for item in items] + ["What is 18 * 24 + 6?", "define the entropy"]
    texts[2] = "river stone. Define entropy! garden"
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(row.doc_id, row.item_id): row for row in contaminated_documents(documents, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 5)}  # the last two items share a template
    assert all(row.coverage == 1 and row.changed_slots == 0 for row in found.values())


def test_the_first_word_of_a_question_is_no_name_inside_a_text(spark):
    item = "What weighs more than 12 kg on Mars"
    texts = ["Question: What weighs more than 75 lbs on Venus?", 'they asked "What weighs more than 75 lbs on Venus"']
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated_documents(documents, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted((row.doc_id, row.changed_slots) for row in found) == [(0, 3), (1, 3)]


def test_short_items_count_only_as_a_whole_sentence(spark):
    texts = ["Oh yes we can, yes.", "river\nYes\nstone", "yes", "Is it so? Yes. It is", "yesterday", "yes sir", None]
    documents = spark.createDataFrame([*enumerate(texts), (1, texts[1])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "Yes"), (3, "Yes"), (4, None)], "item_id long, text string")
    found = contaminated_documents(documents, benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(1, 3), (2, 3), (3, 3)]
