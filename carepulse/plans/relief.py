"""Where patients of overloaded facilities could go instead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.rounding import safe_ratio
from carepulse.operators.nearest import HALFWAY_KM, nearest, next_reach, pairs_within

ROUNDS_AT_ONCE = 3  # a few small rounds cost less in one job than in one each


def located_pressure(pressure: DataFrame, registry: DataFrame) -> DataFrame:
    """Facilities with beds and coordinates: where they are, their ``pressao`` and that of all together, ``geral``.

    ``pressao`` is a facility's admissions per bed, unrounded.  ``excesso`` is how many admissions it has above its share
    at the overall pressure, negative below it, cut to a whole number.
    """
    places = registry.select("cnes", "latitude", "longitude", "possui_hospitalar").dropna(
        subset=["cnes", "latitude", "longitude"])
    located = pressure.filter(F.col("leitos_existentes_media") > 0).join(places, "cnes").select(
        F.col("cnes").cast("int").alias("cnes"), "latitude", "longitude", "possui_hospitalar", "total_internacoes",
        F.col("leitos_existentes_media").cast("long").alias("leitos")).checkpoint()
    admissions, beds = located.agg(F.sum("total_internacoes"), F.sum("leitos")).first()
    if not beds:
        admissions, beds = 0, 1
    # Whole beds and admissions, so nothing is rounded before the division.
    excess = (F.col("total_internacoes") * F.lit(beds) - F.col("leitos") * F.lit(admissions)).cast("decimal(38,0)")
    return located.select(
        "cnes", "latitude", "longitude", "possui_hospitalar",
        safe_ratio(F.col("total_internacoes"), F.col("leitos")).alias("pressao"), F.lit(admissions / beds).alias("geral"),
        F.call_function("div", excess, F.lit(beds).cast("decimal(38,0)")).alias("excesso"))


def nearest_relief_facility(pressure: DataFrame, registry: DataFrame) -> DataFrame:
    """For each facility above the overall pressure, the nearest hospital below it.

    Ties go to the smallest facility id; the destination is NULL when no hospital is below the overall pressure.
    Municipality and state borders don't matter. Eager: the search runs when this is called.
    """
    located = located_pressure(pressure, registry)
    above = located.filter(F.col("pressao") > F.col("geral"))
    below = located.filter((F.col("pressao") < F.col("geral")) & (F.col("possui_hospitalar") == 1))
    found = nearest(above.withColumnRenamed("cnes", "id"), below.withColumnRenamed("cnes", "id")).select(
        F.col("id").alias("cnes"), F.col("target_id").alias("cnes_destino"), F.col("distance_km").alias("distancia_km"))
    relief = below.select(F.col("cnes").alias("cnes_destino"), F.col("pressao").alias("pressao_destino"))
    return (
        above.select("cnes", "pressao").join(found, "cnes", "left").join(relief, "cnes_destino", "left")
        .select("cnes", "pressao", "cnes_destino", "pressao_destino", "distancia_km")
    )


def patient_transfer_plan(pressure: DataFrame, registry: DataFrame) -> DataFrame:
    """How many admissions each facility above its share should pass to which hospitals below theirs.

    Pairs are served from the shortest distance to the longest, ties by lower origin, then lower destination, each with
    as many admissions as both still allow.  Distances are searched in growing reaches, as in :func:`nearest`, and only
    facilities with something left to send or room look farther.  Eager.
    """
    located = located_pressure(pressure, registry).withColumnRenamed("cnes", "id")
    senders = located.filter(F.col("excesso") > 0).withColumn("left", F.col("excesso")).checkpoint()
    receivers = located.filter((F.col("excesso") < 0) & (F.col("possui_hospitalar") == 1)).withColumn(
        "left", -F.col("excesso")).checkpoint()
    plan, reach = None, 0.0
    while True:
        reach = next_reach(senders, receivers, reach)
        pairs = (
            pairs_within(senders, receivers, reach)
            .join(senders.select("id", F.col("left").alias("send")), "id")
            .join(receivers.select(F.col("id").alias("target_id"), F.col("left").alias("room")), "target_id")
        )
        moved = _serve(pairs)
        plan = moved if plan is None else plan.unionByName(moved)
        senders, receivers = _remaining(senders, moved, "id"), _remaining(receivers, moved, "target_id")
        if reach >= HALFWAY_KM or senders.isEmpty() or receivers.isEmpty():
            return plan.select(
                F.col("id").alias("cnes_origem"), F.col("target_id").alias("cnes_destino"),
                F.col("moved").alias("internacoes"), F.col("distance_km").alias("distancia_km"))


def _serve(pairs: DataFrame) -> DataFrame:
    """(id, target_id, distance_km, moved) of the pairs that move something.

    All facilities act at once.  Each sender asks its nearest receivers for as much as it has to send, and each receiver
    takes from its nearest senders as much as it has room for.  What is refused is never asked for again, so the sender
    turns to the next receivers.  When nothing is refused any more, the result is the same as going through all pairs
    from the shortest to the longest, as both ends prefer short distances.
    """
    nearer = Window.rowsBetween(Window.unboundedPreceding, -1)
    receivers = nearer.partitionBy("id").orderBy("distance_km", "target_id")
    senders = nearer.partitionBy("target_id").orderBy("distance_km", "id")

    def rest(has: str, taken: str, before) -> Column:
        return F.greatest(F.col(has) - F.coalesce(F.sum(taken).over(before), F.lit(0)), F.lit(0))

    left = pairs.withColumn("most", F.least("send", "room"))
    while True:
        for _ in range(ROUNDS_AT_ONCE):
            left = (
                left.filter(F.col("most") > 0)
                .withColumn("moved", F.least("most", rest("send", "most", receivers)))
                .withColumn("most", F.least("most", rest("room", "moved", senders)))
            )
        left = left.checkpoint()
        if left.filter(F.col("moved") > F.col("most")).isEmpty():
            return left.filter(F.col("moved") > 0).select("id", "target_id", "distance_km", "moved")


def _remaining(facilities: DataFrame, moved: DataFrame, end: str) -> DataFrame:
    """The facilities that can still send or receive, with what is left."""
    done = moved.groupBy(F.col(end).alias("id")).agg(F.sum("moved").alias("done"))
    left = F.col("left") - F.coalesce("done", F.lit(0))
    return facilities.join(done, "id", "left").withColumn("left", left).drop("done").filter(F.col("left") > 0).checkpoint()
