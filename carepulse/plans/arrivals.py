"""Predictions for patients on arrival, learned from earlier reporting months.

Only what is known when a patient arrives is used: age, sex, main diagnosis, residence, facility, treating municipality
and the character of the admission.  Categories with thousands of values enter as the mean outcome of their earlier
patients (see :mod:`carepulse.operators.encoding`), on top of which one linear model is fitted in a single pass.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.parsing import parse_double, trimmed
from carepulse.operators.encoding import MeanEncoding, fold_of, mean_encoding

CATEGORIES = (
    "diagnostico_principal", "categoria_diagnostico", "municipio_residencia", "cnes", "municipio_estabelecimento",
    "CAR_INT", "sexo", "faixa_etaria",
)
KEY = "N_AIH"


def reporting_period(admissions: DataFrame) -> Column:
    """Reporting month as YYYYMM, with padding and blanks ignored; NULL when unreadable."""
    year, month = (trimmed(name).try_cast("int") for name in ("ano_competencia", "mes_competencia"))
    return year * 100 + month


def _known_on_arrival(admissions: DataFrame, outcome: Column) -> DataFrame:
    return admissions.select(
        KEY, "municipio_residencia", "cnes", "municipio_estabelecimento", "CAR_INT", "sexo", "diagnostico_principal",
        F.substring("diagnostico_principal", 1, 3).alias("categoria_diagnostico"),
        F.floor(F.col("idade") / 5).alias("faixa_etaria"), outcome.cast("double").alias("resultado"),
        reporting_period(admissions).alias("periodo"))


def _split(admissions: DataFrame, outcome: Column, period: int) -> tuple[DataFrame, DataFrame, MeanEncoding]:
    """Training rows and rows to predict, both encoded, and the encoding."""
    rows = _known_on_arrival(admissions, outcome)
    # Read by the encoding, the fit and the predictions, so the claims are deduplicated once.
    rows = rows.filter((F.col("periodo") <= period) & F.col("resultado").isNotNull()).checkpoint()
    earlier = rows.filter(F.col("periodo") < period)
    encoding = mean_encoding(earlier, CATEGORIES, "resultado", fold_of(KEY))
    inputs = VectorAssembler(inputCols=[f"{name}_media" for name in CATEGORIES], outputCol="entradas")
    return (
        inputs.transform(encoding.encode(earlier, fold_of(KEY))),
        inputs.transform(encoding.encode(rows.filter(F.col("periodo") == period))),
        encoding,
    )


def predicted_stay(admissions: DataFrame, period: int = 202412) -> DataFrame:
    """Predicted days of stay of each claim reported in ``period``, learned from the claims reported before.

    ``admissions`` are clean current claims that carry N_AIH and CAR_INT.  Without earlier claims the prediction is 0.
    Eager: the model is fitted when this is called.
    """
    earlier, new, encoding = _split(admissions, F.col("dias_permanencia"), period)
    forecast = F.lit(encoding.mean)
    if not earlier.isEmpty():
        model = LinearRegression(featuresCol="entradas", labelCol="resultado", predictionCol="_previsao",
                                 regParam=1e-3, solver="normal").fit(earlier)
        new, forecast = model.transform(new), F.col("_previsao")
    return new.select(KEY, F.col("resultado").cast("int").alias("dias_permanencia"),
                      F.greatest(forecast, F.lit(0.0)).alias("previsao"))


def triage_risk(admissions: DataFrame, period: int = 202412) -> DataFrame:
    """Probability that each patient reported in ``period`` dies or needs intensive care, learned from those before.

    ``admissions`` are clean current claims that carry N_AIH, CAR_INT, MORTE and UTI_MES_TO.  Without earlier claims
    of both outcomes, everyone gets the share of grave ones.  Eager: the model is fitted when this is called.
    """
    grave = F.coalesce(F.col("MORTE") == "1", F.lit(False)) | F.coalesce(parse_double("UTI_MES_TO") > 0, F.lit(False))
    earlier, new, encoding = _split(admissions, grave, period)
    risk = F.lit(encoding.mean)
    if 0 < encoding.mean < 1:
        model = LogisticRegression(featuresCol="entradas", labelCol="resultado", regParam=1e-5, maxIter=50).fit(earlier)
        margin = sum((F.lit(float(weight)) * F.col(f"{name}_media")
                      for name, weight in zip(CATEGORIES, model.coefficients)), F.lit(float(model.intercept)))
        risk = 1 / (1 + F.exp(-margin))
    return new.select(KEY, (F.col("resultado") == 1).alias("grave"), risk.alias("risco"))
