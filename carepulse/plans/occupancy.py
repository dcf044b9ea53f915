"""Real bed occupancy, from the days on which patients were present."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.parsing import parse_int
from carepulse.functions.rounding import safe_ratio
from carepulse.plans.audits import current_admissions_sql
from carepulse.plans.sql_fragments import sql_int


def patient_census(admissions: DataFrame) -> DataFrame:
    """(cnes, inicio, fim, pacientes): how many patients each facility held, from ``inicio`` up to before ``fim``.

    Each stay counts as one patient more on its first day and one less on the day of discharge.  The changes are added
    up by facility and day before anything is sorted, so a facility with a third of all admissions sends one row for
    each day.  Stays without both dates, or discharged on the day of admission, fill no bed.
    """
    stays = admissions.filter(F.col("cnes").isNotNull() & (F.col("data_saida") > F.col("data_internacao")))
    changes = F.array(
        F.struct(F.col("data_internacao").alias("dia"), F.lit(1).alias("mudanca")),
        F.struct(F.col("data_saida").alias("dia"), F.lit(-1).alias("mudanca")),
    )
    daily = (
        stays.select("cnes", F.inline(changes))
        .groupBy("cnes", "dia").agg(F.sum("mudanca").alias("mudanca"))
        .filter(F.col("mudanca") != 0)
    )
    days = Window.partitionBy("cnes").orderBy("dia")
    return daily.select(
        "cnes", F.col("dia").alias("inicio"), F.lead("dia").over(days).alias("fim"),
        F.sum("mudanca").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("pacientes"),
    ).filter(F.col("pacientes") > 0)


def monthly_bed_occupancy(admissions: DataFrame, beds: DataFrame) -> DataFrame:
    """Patient days, highest daily census and occupancy rate of each facility and month in the bed reports.

    ``beds`` holds the bed rows of the wanted state and periods.  Beds are the largest count reported for the month.  A
    stay across months counts in each for its days there.  The rate is NULL without known beds and may exceed one.
    """
    supply = (
        beds.groupBy(parse_int("CNES").alias("cnes"), F.col("COMP").alias("comp"))
        .agg(F.max("LEITOS_EXISTENTES").alias("leitos_existentes"))
        .filter(F.col("cnes").isNotNull())
    )
    month = F.to_date(F.concat(F.col("comp").cast("string"), F.lit("01")), "yyyyMMdd")
    supply = supply.withColumn("_dias", F.dayofmonth(F.last_day(month)))
    # Months outside the reports are cut off first, so that no stay with a mistyped year spreads over centuries.
    first, last = (F.col(name) for name in ("_primeiro", "_ultimo"))
    limits = supply.groupBy("cnes").agg(F.min(month).alias("_primeiro"), F.last_day(F.max(month)).alias("_ultimo"))
    census = patient_census(admissions).join(limits, "cnes").select(
        "cnes", "pacientes", F.greatest("inicio", first).alias("inicio"), F.least("fim", F.date_add(last, 1)).alias("fim"),
    ).filter(F.col("inicio") < F.col("fim"))
    months = F.sequence(F.trunc("inicio", "month"), F.trunc(F.date_sub("fim", 1), "month"), F.expr("interval 1 month"))
    present = F.datediff(F.least("fim", F.add_months("_mes", 1)), F.greatest("inicio", "_mes"))
    monthly = (
        census.withColumn("_mes", F.explode(months))
        .groupBy("cnes", F.date_format("_mes", "yyyyMM").cast("long").alias("comp"))
        .agg(F.sum(F.col("pacientes") * present).alias("pacientes_dia"), F.max("pacientes").alias("maior_censo"))
    )
    days = F.coalesce("pacientes_dia", F.lit(0)).cast("long")
    return supply.join(monthly, ["cnes", "comp"], "left").select(
        "cnes", "comp", "leitos_existentes", days.alias("pacientes_dia"),
        F.coalesce("maior_censo", F.lit(0)).cast("long").alias("maior_censo"),
        safe_ratio(days, F.col("leitos_existentes") * F.col("_dias")).alias("taxa_ocupacao"),
    )


MONTHLY_BED_OCCUPANCY_SQL = f"""
WITH beds AS (
  SELECT {sql_int('CNES')} AS cnes, COMP AS comp, MAX(LEITOS_EXISTENTES) AS leitos_existentes,
         CAST(strptime(CAST(COMP AS VARCHAR) || '01', '%Y%m%d') AS DATE) AS mes
  FROM bed_reports WHERE UF = 'SP' AND COMP BETWEEN 202401 AND 202412 AND {sql_int('CNES')} IS NOT NULL
  GROUP BY 1, 2, 4
), stays AS (
  SELECT cnes, data_internacao AS de, data_saida AS ate FROM ({current_admissions_sql()})
  WHERE data_saida > data_internacao AND data_saida > DATE '2024-01-01' AND data_internacao < DATE '2025-01-01'
), days AS (
  SELECT CAST(DATE '2024-01-01' + CAST(i AS INTEGER) AS DATE) AS dia FROM generate_series(0, 365) g(i)
), census AS (
  SELECT cnes, dia, COUNT(*) AS pacientes FROM stays JOIN days ON dia >= de AND dia < ate GROUP BY 1, 2
), monthly AS (
  SELECT cnes, CAST(date_trunc('month', dia) AS DATE) AS mes, SUM(pacientes) AS total, MAX(pacientes) AS maior
  FROM census GROUP BY 1, 2
)
SELECT b.cnes, b.comp, b.leitos_existentes, CAST(COALESCE(total, 0) AS BIGINT) AS pacientes_dia,
       CAST(COALESCE(maior, 0) AS BIGINT) AS maior_censo,
       COALESCE(total, 0)::DOUBLE / NULLIF(leitos_existentes * day(last_day(b.mes)), 0) AS taxa_ocupacao
FROM beds b LEFT JOIN monthly m ON b.cnes = m.cnes AND b.mes = m.mes
"""
