"""Occupancy, relief, forecasts, regions, surges and facility records against plain versions, on made-up claims."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carepulse.operators.correlation import pairwise_correlations
from carepulse.operators.encoding import fold_of, mean_encoding
from carepulse.operators.nearest import nearest
from carepulse.plans import arrivals, case_mix, facilities, forecast, occupancy, regions, relief, surges

CLEAN = (
    "cnes int, municipio_residencia int, municipio_estabelecimento int, data_internacao date, data_saida date, "
    "dias_permanencia int, valor_total double, idade int, sexo string, diagnostico_principal string, "
    "ano_competencia string, mes_competencia string, N_AIH string, CAR_INT string, MORTE string, UTI_MES_TO string"
)


def clean(spark, rows):
    """Clean admissions from dictionaries; what a row does not name is NULL."""
    names = [field.split()[0] for field in CLEAN.split(", ")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], CLEAN)


def day(text):
    return dt.date.fromisoformat(text)


def test_patient_days_equal_a_count_of_every_day(spark):
    rnd = random.Random(1)
    stays = []
    for _ in range(400):
        start = day("2023-12-01") + dt.timedelta(rnd.randrange(420))
        stays.append({"cnes": rnd.choice([1, 1, 1, 2, 3, None]), "data_internacao": start,
                      "data_saida": start + dt.timedelta(rnd.choice([-3, 0, 1, 2, 9, 75]))})
    stays += [{"cnes": 1, "data_internacao": day("0024-02-01"), "data_saida": day("9024-02-01")},
              {"cnes": 1, "data_internacao": day("2024-02-01")}, {"cnes": 1, "data_saida": day("2024-02-01")}]
    beds = [("0000001", 202401, 10), ("1 ", 202401, 12), ("0000001", 202402, None), ("1", 202412, 0), ("2", 202402, 1),
            ("x", 202402, 1), ("4", 202402, 7)]
    found = {(row.cnes, row.comp): row for row in occupancy.monthly_bed_occupancy(
        clean(spark, stays), spark.createDataFrame(beds, "CNES string, COMP long, LEITOS_EXISTENTES long")).collect()}
    assert set(found) == {(1, 202401), (1, 202402), (1, 202412), (2, 202402), (4, 202402)}
    for (cnes, comp), row in found.items():
        month = [day("2024-01-01") + dt.timedelta(i) for i in range(366)]
        month = [one for one in month if one.month == comp % 100]
        present = [sum(stay["cnes"] == cnes and None not in (stay.get("data_internacao"), stay.get("data_saida"))
                       and stay["data_internacao"] <= one < stay["data_saida"] for stay in stays) for one in month]
        assert (row.pacientes_dia, row.maior_censo) == (sum(present), max(present)), (cnes, comp)
    assert found[1, 202401].taxa_ocupacao == found[1, 202401].pacientes_dia / (12 * 31)
    assert found[1, 202402].taxa_ocupacao is None and found[1, 202412].taxa_ocupacao is None
    assert found[4, 202402].taxa_ocupacao == 0


def distance(a, b):
    north, east = math.radians(b[0] - a[0]), math.radians(b[1] - a[1])
    half = math.sin(north / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(east / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


@pytest.mark.parametrize("spread", ["globe", "one city", "far apart"])
def test_nearest_equals_comparing_all_places(spark, spread):
    rnd = random.Random(2)

    def place():
        if spread == "one city":
            return -23.5 + rnd.random() / 10, -46.6 + rnd.random() / 10
        return rnd.choice([rnd.uniform(-90, 90), 89.9, -90.0]), rnd.choice([rnd.uniform(-180, 180), 179.99, -179.99])

    origins = [(i, *place()) for i in range(60)] + [(60, None, 1.0)]
    targets = [(i, *place()) for i in range(50)] + [(70, 1.0, None)]
    if spread == "far apart":
        origins, targets = [(1, 0.0, 0.0), (2, 10.0, 0.0)], [(8, 0.0, 180.0), (7, 0.0, 180.0)]
    schema = "id int, latitude double, longitude double"
    found = nearest(spark.createDataFrame(origins, schema), spark.createDataFrame(targets, schema)).collect()
    wanted = {i: min((distance((a, b), (c, d)), j) for j, c, d in targets if d is not None) for i, a, b in origins if a is not None}
    assert {row.id for row in found} == set(wanted) and len(found) == len(wanted)
    for row in found:
        assert row.distance_km == pytest.approx(wanted[row.id][0], abs=1e-6)
        assert row.target_id == wanted[row.id][1] or spread == "globe"
    assert nearest(spark.createDataFrame(origins, schema), spark.createDataFrame([], schema)).count() == 0


def test_relief_goes_to_the_nearest_hospital_below_the_whole(spark):
    pressure = spark.createDataFrame(
        [(1, 100, 10.0), (2, 10, 10.0), (3, 10, 10.0), (4, 1, 10.0), (5, 50, 0.0), (6, 50, None), (7, 90, 10.0)],
        "cnes int, total_internacoes long, leitos_existentes_media double")
    registry = spark.createDataFrame(
        [(1, -23.0, -46.0, 1), (2, -23.5, -46.0, 1), (3, -23.1, -46.0, 0), (4, -24.0, -46.0, 1), (5, -23.0, -46.0, 1),
         (7, None, -46.0, 1)], "cnes long, latitude double, longitude double, possui_hospitalar long")
    rows = relief.nearest_relief_facility(pressure, registry).collect()
    assert [(row.cnes, row.pressao, row.cnes_destino, row.pressao_destino) for row in rows] == [(1, 10.0, 2, 1.0)]
    assert rows[0].distancia_km == pytest.approx(distance((-23.0, -46.0), (-23.5, -46.0)))
    alone = relief.nearest_relief_facility(pressure, registry.withColumn("possui_hospitalar", F.lit(0))).collect()
    assert [tuple(row) for row in alone] == [(1, 10.0, None, None, None)]


@pytest.mark.parametrize("beds", [10, 7])
def test_transfers_equal_going_through_all_pairs(spark, beds):
    rnd = random.Random(beds)
    places = {i: (rnd.choice([-23.0, -23.1, -23.5, -30.0, 60.0]), rnd.choice([-46.0, -46.2, 170.0])) for i in range(40)}
    load = {i: (rnd.choice([0, 3, 40, 90, 200]), rnd.randint(1, beds)) for i in places}
    pressure = spark.createDataFrame([(i, a, float(b)) for i, (a, b) in load.items()],
                                     "cnes int, total_internacoes long, leitos_existentes_media double")
    registry = spark.createDataFrame([(i, *place, int(i % 5 > 0)) for i, place in places.items()],
                                     "cnes long, latitude double, longitude double, possui_hospitalar long")
    total, supply = (sum(one[side] for one in load.values()) for side in (0, 1))
    send = {i: (a * supply - total * b) // supply for i, (a, b) in load.items() if a * supply > total * b}
    room = {i: (total * b - a * supply) // supply for i, (a, b) in load.items() if a * supply < total * b and i % 5}
    wanted = {}
    # Equal coordinates give equal distances, whichever way they are computed.
    for km, a, b in sorted((round(distance(places[a], places[b]), 6), a, b) for a in send for b in room):
        if moved := min(send[a], room[b]):
            wanted[a, b] = (moved, pytest.approx(km, abs=1e-5))
            send[a], room[b] = send[a] - moved, room[b] - moved
    found = relief.patient_transfer_plan(pressure, registry).collect()
    assert {(row.cnes_origem, row.cnes_destino): (row.internacoes, row.distancia_km) for row in found} == wanted
    assert relief.patient_transfer_plan(pressure.limit(0), registry).count() == 0


def test_transfers_in_a_crowded_place_look_at_few_pairs(spark, monkeypatch):
    # 1,200 facilities made up within 10 km of each other; half of them have too many patients, half too few.
    rnd = random.Random(5)
    pressure = spark.createDataFrame([(i, 30 if i % 2 else 10, 10.0) for i in range(1200)],
                                     "cnes int, total_internacoes long, leitos_existentes_media double")
    registry = spark.createDataFrame([(i, rnd.uniform(-23.05, -23.0), rnd.uniform(-46.05, -46.0), 1) for i in range(1200)],
                                     "cnes long, latitude double, longitude double, possui_hospitalar long")
    search, compared = relief.pairs_within, []

    def counted(*args):
        pairs = search(*args)
        compared.append(pairs.count())
        return pairs

    monkeypatch.setattr(relief, "pairs_within", counted)
    assert relief.patient_transfer_plan(pressure, registry).agg({"internacoes": "sum"}).first()[0] == 6000
    assert sum(compared) < 600 * 600 / 2


def arrivals_of(rnd, size, outcome):
    rows = []
    for i in range(size):
        diagnosis = f"{rnd.choice('ABCDEF')}{rnd.randrange(100, 130)}"
        rows.append({
            "N_AIH": str(i), "diagnostico_principal": diagnosis, "cnes": rnd.choice([1, 2, 3, None]), "idade": rnd.randrange(90),
            "sexo": "Feminino", "municipio_residencia": rnd.randrange(50), "municipio_estabelecimento": 1,
            "ano_competencia": "2024", "mes_competencia": rnd.choice(["02", " 6", "12"]), **outcome(diagnosis)})
    rows.append(rows[0] | {"N_AIH": "new", "diagnostico_principal": "never seen", "mes_competencia": "12", "cnes": 99})
    rows.append(rows[0] | {"N_AIH": "empty", "diagnostico_principal": None, "mes_competencia": "12", "idade": None})
    return rows


def test_stays_are_predicted_from_the_diagnosis_without_seeing_them(spark):
    rows = arrivals_of(random.Random(3), 3000, lambda code: {"dias_permanencia": ord(code[0]) % 7 + int(code[1:]) % 11})
    found = {row.N_AIH: row for row in arrivals.predicted_stay(clean(spark, rows)).collect()}
    new = [row for row in rows if row["mes_competencia"] == "12"]
    assert set(found) == {row["N_AIH"] for row in new}
    earlier = [row["dias_permanencia"] for row in rows if row["mes_competencia"] != "12"]
    mean = sum(earlier) / len(earlier)
    errors = sum((row.previsao - row.dias_permanencia) ** 2 for row in found.values())
    assert errors < 0.3 * sum((row.dias_permanencia - mean) ** 2 for row in found.values())
    assert all(row.previsao >= 0 for row in found.values())
    changed = [row | {"dias_permanencia": 5} if row["mes_competencia"] == "12" else row for row in rows]
    again = {row.N_AIH: row.previsao for row in arrivals.predicted_stay(clean(spark, changed)).collect()}
    assert all(again[key] == pytest.approx(row.previsao, abs=1e-9) for key, row in found.items())
    first = clean(spark, new[:3])
    assert {row.previsao for row in arrivals.predicted_stay(first).collect()} == {0.0}


def test_risk_follows_the_diagnosis(spark):
    rows = arrivals_of(random.Random(4), 3000, lambda code: {
        "dias_permanencia": 1, "MORTE": "1" if code[0] in "AB" else None, "UTI_MES_TO": "2" if code[0] == "C" else "x"})
    found = arrivals.triage_risk(clean(spark, rows)).collect()
    share = sum(row.grave for row in found) / len(found)
    assert 0.3 < share < 0.7 and all(0 <= row.risco <= 1 for row in found)
    assert sum((row.risco - row.grave) ** 2 for row in found) < 0.3 * sum((share - row.grave) ** 2 for row in found)
    calm = clean(spark, [row | {"MORTE": "0", "UTI_MES_TO": None} for row in rows[:50]])
    assert {row.risco for row in arrivals.triage_risk(calm).collect()} == {0.0}


def test_training_rows_do_not_see_their_own_outcome(spark):
    rows = spark.createDataFrame([(str(i), f"only {i}", float(i)) for i in range(40)], "k string, c string, y double")
    encoding = mean_encoding(rows, ["c"], "y", fold_of("k"))
    assert {row.c_media for row in encoding.encode(rows, fold_of("k")).collect()} == {19.5}
    assert encoding.encode(rows).where("k = '39'").first().c_media == pytest.approx((39 + 20 * 19.5) / 21)


def monthly(counts, year="2024"):
    """One admission per counted one of {(cnes, month): count}."""
    return [{"cnes": cnes, "ano_competencia": year, "mes_competencia": f"{month:02d}"}
            for (cnes, month), count in counts.items() for _ in range(count)]


def test_forecasts_follow_clear_growth_and_else_the_mean(spark):
    # August is missing from the source.
    months = [month for month in range(1, 13) if month != 8]
    grown = {(cnes, month): round(size * 1.15**month) for cnes, size in ((1, 20), (2, 60)) for month in months}
    found = {row.cnes: row for row in forecast.admission_forecast(clean(spark, monthly(grown))).collect()}
    for cnes in (1, 2):
        assert found[cnes].total_internacoes == grown[cnes, 12]
        assert found[cnes].previsao == pytest.approx(grown[cnes, 12], rel=0.05)
    rnd = random.Random(5)
    steady = {(cnes, month): rnd.randint(20, 40) for cnes in range(3) for month in months if (cnes, month) != (2, 12)}
    rows = {row.cnes: row for row in forecast.admission_forecast(
        clean(spark, monthly(steady) + [{"cnes": 9, "mes_competencia": "12", "ano_competencia": "2024"}, {"cnes": 1}])).collect()}
    assert set(rows) == {0, 1, 2} and rows[2].total_internacoes == 0
    assert rows[1].previsao == pytest.approx(sum(steady[1, month] for month in months[:-1]) / 10)
    assert forecast.admission_forecast(clean(spark, monthly({(1, 12): 3}))).count() == 0


def test_regions_meet_in_loops(spark):
    rnd = random.Random(6)
    for size in (1, 2, 7, 40):
        goes = {i: rnd.randrange(size) for i in range(size)}

        def centre(i):
            for _ in range(size):
                i = goes[i]
            loop = {i}
            while goes[i] not in loop:
                i = goes[i]
                loop.add(i)
            return min(loop)

        found = regions.meeting_points(spark.createDataFrame(list(goes.items()), "municipio int, destino int")).collect()
        assert {row.municipio: row.polo for row in found} == {i: centre(i) for i in goes} and len(found) == size


def test_regions_count_beds_and_admissions_once(spark):
    flows = [(1, 2), (1, 2), (1, 3), (2, 2), (3, 999999), (4, 5), (5, 4), (None, 6), (7, 8), (7, 7)]
    rows = clean(spark, [{"municipio_residencia": a, "municipio_estabelecimento": b} for a, b in flows])
    volume = spark.createDataFrame([(2, 3), (3, 1), (4, 1), (5, 1)], "municipio_codigo int, total_internacoes long")
    beds = spark.createDataFrame([(2, 4.0), (5, 0.0)], "municipio_codigo int, leitos_existentes_total double")
    found = {row[0]: tuple(row)[1:] for row in regions.care_regions(rows, volume, beds).collect()}
    assert found == {1: (2, 3, 4.0, 0.75), 2: (2, 3, 4.0, 0.75), 3: (3, 1, None, None), 4: (4, 2, 0.0, None),
                     5: (4, 2, 0.0, None), 6: (6, 0, None, None), 7: (7, 0, None, None), 8: (8, 0, None, None)}


def test_surges_equal_a_plain_count(spark):
    rnd = random.Random(7)
    cases = []
    for _ in range(2500):
        when = day("2023-11-01") + dt.timedelta(int(rnd.triangular(0, 430, 200)))
        cases.append({"municipio_residencia": rnd.choice([1, 2, None]), "diagnostico_principal": rnd.choice(["A901", "A90x", "B20", "", None]),
                      "data_internacao": rnd.choice([when, when, when, day("2024-06-05"), None])})
    found = {(row.municipio_residencia, row.categoria, row.semana): tuple(row)[3:]
             for row in surges.diagnosis_surges(clean(spark, cases)).collect()}
    weeks = Counter()
    for case in cases:
        if case["municipio_residencia"] and case["diagnostico_principal"] and case["data_internacao"]:
            when = case["data_internacao"]
            weeks[case["municipio_residencia"], case["diagnostico_principal"][:3], when - dt.timedelta(when.weekday())] += 1
    wanted = {}
    for (town, kind, week), count in weeks.items():
        before = [weeks.get((town, kind, week - dt.timedelta(7 * i)), 0) for i in range(1, 9)]
        mean = sum(before) / 8
        spread = math.sqrt(sum((one - mean) ** 2 for one in before) / 8)
        if week.year == 2024 and count >= 5 and count > mean + 3 * spread:
            wanted[town, kind, week] = (count, mean, pytest.approx(spread))
    assert found == wanted and len(wanted) > 2


def test_expected_days_and_deaths_add_up(spark):
    rnd = random.Random(8)
    rows = [{"cnes": rnd.choice([1, 2, 3, None]), "diagnostico_principal": rnd.choice(["A901", "A909", "B2", "", None]),
             "sexo": rnd.choice(["Feminino", "Masculino"]), "idade": rnd.choice([None, 9, 10, 19]), "dias_permanencia": rnd.randrange(9),
             "MORTE": rnd.choice(["1", "0", None])} for _ in range(500)]
    groups = defaultdict(list)
    rows_of = [row for row in rows if row["cnes"]]
    for row in rows_of:
        row["kind"] = ((row["diagnostico_principal"] or "")[:3] if row["diagnostico_principal"] is not None else None,
                       row["sexo"], row["idade"] // 10 if row["idade"] is not None else None)
        groups[row["kind"]].append(row)
    found = {row.cnes: row for row in case_mix.case_mix_benchmark(clean(spark, rows)).collect()}
    for cnes in (1, 2, 3):
        own = [row for row in rows_of if row["cnes"] == cnes]
        days = sum(sum(r["dias_permanencia"] for r in groups[row["kind"]]) / len(groups[row["kind"]]) for row in own)
        deaths = sum(sum(r["MORTE"] == "1" for r in groups[row["kind"]]) / len(groups[row["kind"]]) for row in own)
        row = found[cnes]
        assert (row.internacoes, row.dias) == (len(own), sum(r["dias_permanencia"] for r in own))
        assert (row.dias_esperados, row.obitos_esperados) == (pytest.approx(days), pytest.approx(deaths))
        assert row.indice_permanencia == pytest.approx(row.dias / days)
    assert sum(row.dias_esperados for row in found.values()) == pytest.approx(sum(r["dias_permanencia"] for r in rows_of))


def test_names_follow_the_majority_and_keep_their_accents(spark):
    rows = clean(spark, [{"cnes": cnes, "municipio_estabelecimento": town}
                         for cnes, town in [(1, 10), (1, 10), (1, 20), (2, 10), (3, 20), (4, 30), (5, 40), (5, None)]])
    beds = [("1", "SÃO JOÃO"), ("01", " são joao "), ("1", "SÃO JOÃO"), ("2", "SAO JOAO"), ("2", "OUTRO"), ("2", "OUTRO"),
            ("3", "AÇU"), ("3", "ACU"), ("3", "Zeta"), ("3", "ZETA"), ("4", " "), ("4", None), ("9", "X")]
    volume = spark.createDataFrame([(10,), (20,), (30,), (40,)], "municipio_codigo int")
    found = facilities.municipality_names(volume, rows, spark.createDataFrame(beds, "CNES string, MUNICIPIO string"))
    assert dict(map(tuple, found.collect())) == {10: "SÃO JOÃO", 20: "Zeta", 30: None, 40: None}


def test_every_facility_has_one_record_whichever_source_knows_it(spark):
    registry = spark.createDataFrame(
        [(1, 35, " Clínica ", 10, 1), (2, 35, " ", None, 0), (3, 33, "RIO", 5, 1)],
        "cnes long, codigo_uf long, nome_fantasia string, municipio_codigo long, possui_hospitalar long").selectExpr(
        "*", "'B' bairro", "1.0D latitude", "2.0D longitude", "1L possui_centro_cirurgico")
    capacity = spark.createDataFrame([(2, "CASA", 5.0), (4, None, 7.0), (None, "?", 1.0)],
                                     "cnes int, nome_estabelecimento string, leitos_existentes_media double").selectExpr(
        "*", "'M' municipio_nome", "1.0D leitos_sus_media", "0.0D uti_existentes_media")
    rows = clean(spark, [{"cnes": 2, "municipio_estabelecimento": 20}, {"cnes": 5, "municipio_estabelecimento": None}])
    volume = spark.createDataFrame([(2, 1), (5, 1)], "cnes int, total_internacoes long")
    found = facilities.facility_directory(registry, capacity, volume, rows, 35).select(
        "cnes", "nome", "municipio_codigo", "municipio_nome", "bairro", "leitos_existentes_media", "total_internacoes")
    assert sorted(map(tuple, found.collect())) == [
        (1, "Clínica", 10, None, "B", None, 0), (2, "CASA", 20, "M", "B", 5.0, 1), (4, None, None, "M", None, 7.0, 0),
        (5, None, None, None, None, None, 1)]


def test_correlations_use_the_rows_that_a_pair_shares(spark):
    rows = [(1.0, 2.0, 7), (2.0, 4.5, 7), (3.0, None, 7), (None, 1.0, 7), (4.0, 7.0, 7)]
    df = spark.createDataFrame(rows, "a double, b double, c int")
    found = {(row.a, row.b): (row.rows, row.correlation) for row in pairwise_correlations(df, ["a", "b", "c"]).collect()}
    x, y = [1, 2, 4], [2, 4.5, 7]
    mean = lambda values: sum(values) / len(values)
    cov = lambda u, v: mean([(i - mean(u)) * (j - mean(v)) for i, j in zip(u, v)])
    assert found == {("a", "b"): (3, pytest.approx(cov(x, y) / math.sqrt(cov(x, x) * cov(y, y)))), ("a", "c"): (4, None), ("b", "c"): (4, None)}
    assert {row.correlation for row in pairwise_correlations(df.limit(0), ["a", "b"]).collect()} == {None}
