"""Regions of municipalities whose residents are treated in the same places."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.rounding import safe_ratio
from carepulse.operators.latest import latest_per_key

UNKNOWN = 999999  # code given for an unknown municipality


def where_residents_go(admissions: DataFrame) -> DataFrame:
    """(municipio, destino): the municipality that treats most of another's residents.

    Ties go to the municipality itself, else to the lowest code.  One whose residents were never admitted, or nobody
    knows where, points to itself.
    """
    def known(column: str):
        return F.when(F.col(column) != UNKNOWN, F.col(column))

    flows = (
        admissions.select(known("municipio_residencia").alias("municipio"), known("municipio_estabelecimento").alias("destino"))
        .groupBy("municipio", "destino").agg(F.count(F.lit(1)).alias("_n"))
    )
    # Both ends of a flow are municipalities, and each has an empty flow to itself.
    ends = flows.select(F.explode(F.array("municipio", "destino")).alias("municipio")).filter(F.col("municipio").isNotNull())
    alone = ends.distinct().select("municipio", F.col("municipio").alias("destino"), F.lit(0).cast("long").alias("_n"))
    order = [F.desc("_n"), F.desc(F.col("municipio") == F.col("destino")), F.asc("destino")]
    return latest_per_key(flows.dropna().unionByName(alone), ["municipio"], order).drop("_n")


def meeting_points(pointers: DataFrame) -> DataFrame:
    """(municipio, polo): the lowest code in the loop that the pointers (municipio, destino) lead to.

    Each round doubles how far a municipality looks ahead, so that a chain of n takes about log n joins.  Once everyone
    looks past all others, they stand inside a loop and have seen the whole of it from there.  Eager.
    """
    # After a round of 2^k steps: `destino` is where they lead and `menor` the lowest code passed on the way.
    ahead = pointers.select("municipio", "destino", F.col("destino").alias("menor")).checkpoint()
    rounds = max(ahead.count(), 1).bit_length()
    for _ in range(rounds):
        there = ahead.select(
            F.col("municipio").alias("destino"), F.col("destino").alias("_destino"), F.col("menor").alias("_menor"))
        ahead = ahead.join(there, "destino").select(
            "municipio", F.col("_destino").alias("destino"), F.least("menor", "_menor").alias("menor")).checkpoint()
    loops = ahead.select(F.col("municipio").alias("destino"), F.col("menor").alias("polo"))
    return ahead.select("municipio", "destino").join(loops, "destino").select("municipio", "polo")


def care_regions(admissions: DataFrame, volume: DataFrame, capacity: DataFrame) -> DataFrame:
    """Each municipality with its region's centre, admissions, beds and admissions per bed.

    Beds are NULL where no municipality of the region has known ones.  Eager: follows the pointers when called.
    """
    members = meeting_points(where_residents_go(admissions)).select(
        F.col("municipio").alias("municipio_codigo"), F.col("polo").alias("polo_codigo"))
    regions = (
        members.join(volume.select("municipio_codigo", "total_internacoes"), "municipio_codigo", "left")
        .join(capacity.select("municipio_codigo", "leitos_existentes_total"), "municipio_codigo", "left")
        .groupBy("polo_codigo")
        .agg(F.coalesce(F.sum("total_internacoes"), F.lit(0)).alias("internacoes_regiao"),
             F.sum("leitos_existentes_total").alias("leitos_regiao"))
    )
    return members.join(regions, "polo_codigo").select(
        "municipio_codigo", "polo_codigo", "internacoes_regiao", "leitos_regiao",
        safe_ratio(F.col("internacoes_regiao"), F.col("leitos_regiao")).alias("internacoes_por_leito_regiao"))
