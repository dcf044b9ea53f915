"""Registry pages: body shapes, stop rules, record target and flattening (records made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st

from carepulse.plans import audits, bronze
from carepulse.sources.registry import cut_pages, explode_records, flatten_records


def _rec(cnes, uf=35, **extra):
    r = {"codigo_cnes": cnes, "codigo_uf": uf, "nome_fantasia": f"HOSPITAL {cnes}", "codigo_municipio": 355030}
    r.update(extra)
    return r


def _pages(spark, crawl_pages, wrap=True):
    rows = []
    for crawl, pages in crawl_pages.items():
        for no, records in enumerate(pages):
            body = json.dumps({"estabelecimentos": records} if wrap else records, ensure_ascii=False)
            rows.append((crawl, no, dt.datetime(2024, 3, 1, 10) + dt.timedelta(seconds=no), body))
    return spark.createDataFrame(rows, "crawl_id string, page_no int, fetched_at timestamp, body string")


def _kept(df, **kw):
    return [(r.crawl_id, r.page_no) for r in cut_pages(df, **kw).orderBy("crawl_id", "page_no").collect()]


def test_empty_page_stops_before(spark):
    df = _pages(spark, {"a": [[_rec(1), _rec(2)], [], [_rec(3)]]})
    assert _kept(df, state_code=35) == [("a", 0)]


def test_repeated_page_with_reordered_keys_stops_before(spark):
    first = _rec(1)
    reordered = dict(reversed(list(first.items())))
    df = _pages(spark, {"a": [[first, _rec(2)], [reordered, _rec(9)], [_rec(3)]]})
    assert _kept(df, state_code=35) == [("a", 0)]


def test_escaped_and_raw_accents_compare_equal(spark):
    raw = '[{"codigo_cnes": 1, "codigo_uf": 35, "nome_fantasia": "SÃO JOÃO"}]'
    escaped = '[{"nome_fantasia": "S\\u00c3O JO\\u00c3O", "codigo_uf": 35, "codigo_cnes": 1}]'
    rows = [("a", 0, dt.datetime(2024, 1, 1), raw), ("a", 1, dt.datetime(2024, 1, 2), escaped)]
    df = spark.createDataFrame(rows, "crawl_id string, page_no int, fetched_at timestamp, body string")
    assert _kept(df, state_code=35) == [("a", 0)]


def test_target_is_a_threshold_not_a_limit(spark):
    pages = [[_rec(10 * p + 1), _rec(10 * p + 2)] for p in range(3)]
    df = _pages(spark, {"a": pages})
    kept = cut_pages(df, state_code=35, target=3)
    assert [r.page_no for r in kept.orderBy("page_no").collect()] == [0, 1]
    assert sum(r.registros_uf for r in kept.collect()) == 4


def test_page_limit(spark):
    pages = [[_rec(p)] for p in range(101)]
    df = _pages(spark, {"a": pages})
    assert len(_kept(df, state_code=35, target=10_000)) == 100


def test_text_state_code_does_not_match(spark):
    df = _pages(spark, {"a": [[_rec(1, uf="35"), _rec(2, uf=35), _rec(3, uf=33), {"codigo_cnes": 4}]]})
    row = cut_pages(df, state_code=35).first()
    assert (row.registros, row.registros_uf) == (4, 1)


def test_bare_array_bodies_and_runs_are_independent(spark):
    df = _pages(spark, {"a": [[_rec(1)], [_rec(2)]], "b": [[], [_rec(3)]]}, wrap=False)
    assert _kept(df, state_code=35) == [("a", 0), ("a", 1)]


def test_flatten_keeps_lists_and_dots_nested_objects(spark):
    rec = _rec(7, tipo_unidade={"codigo": 5, "descricao": "HOSPITAL GERAL"}, servicos=["UTI", "URGENCIA"])
    rec["codigo_uf"] = "35"
    df = _pages(spark, {"a": [[rec]]})
    flat = flatten_records(explode_records(cut_pages(df, state_code=None, target=None))).first()
    assert flat["tipo_unidade.codigo"] == 5
    assert flat["tipo_unidade.descricao"] == "HOSPITAL GERAL"
    assert flat["servicos"] == ["UTI", "URGENCIA"]
    assert flat["codigo_uf"] == 35
    assert flat["bairro_estabelecimento"] is None


def test_bronze_registry_keeps_only_the_state(spark):
    df = _pages(spark, {"a": [[_rec(1), _rec(2, uf=31), _rec(3, uf="35")]]})
    got = sorted(r.codigo_cnes for r in bronze.bronze_facility_registry(df).collect())
    assert got == [1]


def test_latest_registry_prefers_latest_fetch_then_last_occurrence(spark):
    rows = [
        ("old", 0, dt.datetime(2024, 1, 1), json.dumps([_rec(1, nome_fantasia="A"), _rec(2, nome_fantasia="B")])),
        ("new", 0, dt.datetime(2024, 6, 1), json.dumps([_rec(1, nome_fantasia="A2"), _rec(1, nome_fantasia="A3")])),
        ("new", 1, dt.datetime(2024, 6, 1, 0, 1), json.dumps([])),
        ("new", 2, dt.datetime(2024, 6, 1, 0, 2), json.dumps([_rec(2, nome_fantasia="IGNORED")])),
    ]
    df = spark.createDataFrame(rows, "crawl_id string, page_no int, fetched_at timestamp, body string")
    got = {r.cnes: r.nome_fantasia for r in audits.latest_facility_registry(df).collect()}
    assert got == {1: "A3", 2: "B"}


def _python_cutoff(crawls, state_code=35, target=300, max_pages=100):
    """The stop rules written out in plain Python, for comparison."""
    kept = []
    for crawl, pages in crawls.items():
        previous_first, matched = None, 0
        for no, records in enumerate(pages[:max_pages]):
            if not records:
                break
            first = json.dumps(records[0], sort_keys=True)
            if first == previous_first:
                break
            previous_first = first
            n_uf = sum(
                1 for r in records
                if isinstance(r.get("codigo_uf"), (int, float)) and not isinstance(r.get("codigo_uf"), bool)
                and r["codigo_uf"] == state_code
            )
            kept.append((crawl, no, len(records), n_uf))
            matched += n_uf
            if matched >= target:
                break
    return sorted(kept)


_record = st.builds(
    lambda cnes, uf: {"codigo_cnes": cnes, "codigo_uf": uf, "nome_fantasia": f"H{cnes}"},
    st.integers(1, 30),
    st.sampled_from([35, 35, 33, "35", None]),
)
_page = st.lists(_record, min_size=0, max_size=4)


@st.composite
def _crawls(draw):
    crawls = {}
    for c in range(draw(st.integers(1, 3))):
        pages = []
        for _ in range(draw(st.integers(1, 6))):
            if pages and pages[-1] and draw(st.booleans()) and draw(st.booleans()):
                # The source repeats the previous page with the first record's keys reordered.
                repeat = [dict(reversed(list(pages[-1][0].items()))), *pages[-1][1:]]
                pages.append(repeat)
            else:
                pages.append(draw(_page))
        crawls[f"c{c}"] = pages
    return crawls


@settings(max_examples=6, deadline=None)
@given(_crawls(), st.integers(1, 6))
def test_cutoff_matches_plain_rules(spark, crawls, target):
    df = _pages(spark, crawls)
    got = sorted(
        (r.crawl_id, r.page_no, r.registros, r.registros_uf) for r in cut_pages(df, state_code=35, target=target).collect()
    )
    assert got == _python_cutoff(crawls, target=target)
