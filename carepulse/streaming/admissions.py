"""Structured Streaming jobs over landed admission claim files.

Each job reads the landing folder as a file stream with a declared schema,
keeps its progress and state in a checkpoint, and stops when every file that
had landed is processed (``availableNow``), so it can run on a schedule and be
restarted at any point: Spark replays from the checkpoint without losing or
repeating rows.

Aggregating jobs keep additive partial sums in the streaming state and
publish the whole (small) aggregate after every micro-batch with an atomic
table replacement; the published indicators are derived from those sums
with the same code as the batch jobs.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.config import DEFAULT_SLICE, Slice
from carepulse.functions.rounding import round_half_away, safe_ratio
from carepulse.operators.latest import latest_of_many
from carepulse.plans import bronze, gold, silver
from carepulse.plans.audits import claim_version_order
from carepulse.sources.admissions import ADMISSION_FIELDS, CLAIM_COLUMNS, CLAIM_SCHEMA
from carepulse.sources.tables import replace_table


def claim_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed claim files as a stream, oldest files first."""
    reader = spark.readStream.schema(CLAIM_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table the stream wrote, or an empty one with its schema when nothing has landed yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


_CHANGES_SCHEMA = T.StructType(
    [*CLAIM_SCHEMA.fields, T.StructField("progresso", T.StringType()), T.StructField("lote", T.LongType())])


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_bronze_admissions(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    slice_: Slice = DEFAULT_SLICE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the bronze slice of every landed claim to ``table_path``; returns the table.

    Late claims (landing months after their reporting month) are kept: the
    slice is on reporting fields, not on landing time.  The Parquet sink
    records committed files in its own log, so readers never see a batch
    twice or half.
    """
    rows = _bronze_rows(spark, landing_dir, slice_, files_per_batch)
    _await(_bronze_writer(rows, table_path, checkpoint_dir).trigger(availableNow=True).start())
    return _read_stored(spark, table_path, rows.schema)


def _bronze_rows(spark: SparkSession, landing_dir: str, slice_: Slice, files_per_batch: int | None) -> DataFrame:
    return claim_stream(spark, landing_dir, files_per_batch).filter(slice_.admission_filter()).select(
        *ADMISSION_FIELDS, "source_file", "loaded_at"
    )


def _bronze_writer(rows: DataFrame, table_path: str, checkpoint_dir: str):
    return rows.writeStream.format("parquet").option("path", table_path).option("checkpointLocation", checkpoint_dir)


def start_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    slice_: Slice = DEFAULT_SLICE,
    every: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Run the bronze ingest as a service: a micro-batch every ``every``; returns the running query.

    Same output and checkpoint as :func:`stream_bronze_admissions`, so the two
    can take turns on one table.
    """
    rows = _bronze_rows(spark, landing_dir, slice_, files_per_batch)
    return _bronze_writer(rows, table_path, checkpoint_dir).trigger(processingTime=every).start()


def _publish_snapshots(aggregate: DataFrame, snapshot_path: str, checkpoint_dir: str) -> None:
    """Run a streaming aggregate, replacing ``snapshot_path`` with its full result after each batch."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, snapshot_path)

    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _await(query)


def _clean_stream(spark: SparkSession, landing_dir: str, slice_: Slice, files_per_batch: int | None) -> DataFrame:
    claims = claim_stream(spark, landing_dir, files_per_batch)
    return silver.silver_admissions(bronze.bronze_admissions(claims, slice_))


def monthly_sums(admissions: DataFrame) -> DataFrame:
    """Additive per-month sums from which the seasonality indicator is derived."""
    return admissions.groupBy("mes_competencia").agg(
        F.count(F.lit(1)).alias("internacoes"),
        F.sum("dias_permanencia").alias("soma_permanencia"),
        F.count("dias_permanencia").alias("n_permanencia"),
        F.sum("valor_total").alias("soma_valor"),
        F.count("valor_total").alias("n_valor"),
    )


def seasonality_from_sums(sums: DataFrame) -> DataFrame:
    """The monthly seasonality indicator from :func:`monthly_sums`."""
    return sums.select(
        "mes_competencia",
        F.col("internacoes").alias("total_internacoes"),
        round_half_away(safe_ratio(F.col("soma_permanencia"), F.col("n_permanencia")), 1).alias(
            "permanencia_media_dias"
        ),
        round_half_away(safe_ratio(F.col("soma_valor"), F.col("n_valor")), 2).alias("valor_medio_aih"),
        F.col("soma_valor").alias("valor_total_periodo"),
    ).orderBy("mes_competencia")


def stream_monthly_seasonality(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    slice_: Slice = DEFAULT_SLICE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep per-month sums current as files land; return the seasonality indicator."""
    sums = monthly_sums(_clean_stream(spark, landing_dir, slice_, files_per_batch))
    path = f"{state_dir.rstrip('/')}/somas_mensais"
    _publish_snapshots(sums, path, checkpoint_dir)
    return seasonality_from_sums(_read_stored(spark, path, sums.schema))


def _rollup_snapshot(
    spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str, slice_: Slice, files_per_batch
) -> DataFrame:
    rollup = gold.municipal_facility_rollup(_clean_stream(spark, landing_dir, slice_, files_per_batch))
    path = f"{state_dir.rstrip('/')}/municipio_estabelecimento"
    _publish_snapshots(rollup, path, checkpoint_dir)
    return _read_stored(spark, path, rollup.schema)


def stream_municipal_volume(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    slice_: Slice = DEFAULT_SLICE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the (municipality, facility) rollup current; return municipal volume.

    Distinct facility counts stay exact: the state holds one row per pair,
    and a municipality's facilities are its pairs with a facility id.
    """
    snapshot = _rollup_snapshot(spark, landing_dir, state_dir, checkpoint_dir, slice_, files_per_batch)
    return gold.volume_from_rollup(snapshot)


def stream_pressure_indicator(
    spark: SparkSession,
    landing_dir: str,
    capacity: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    slice_: Slice = DEFAULT_SLICE,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The admissions-per-bed indicator kept current as files land, against stored capacity.

    The crosswalk grows with the stream: it is read off the same rollup.
    """
    snapshot = _rollup_snapshot(spark, landing_dir, state_dir, checkpoint_dir, slice_, files_per_batch)
    municipal_capacity = gold.gold_municipal_capacity(capacity, gold.crosswalk_from_rollup(snapshot))
    return gold.gold_pressure_indicator(gold.volume_from_rollup(snapshot), municipal_capacity)


def stream_claim_dedup(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the current version of every claim number as files land.

    Each micro-batch writes the best version of each of its claims to a partition
    of its own in a change table, which a repeated batch overwrites; the stream
    itself keeps no state. The current table is the best version of each claim over
    all changes, so the order of arrival never matters, and neither does a new
    checkpoint that starts over on an existing table: it has partitions of its own.
    """
    path = table_path.rstrip("/")
    _await(_dedup_writer(spark, landing_dir, path, checkpoint_dir, files_per_batch).trigger(availableNow=True).start())
    return current_claims(spark, path)


def _dedup_writer(spark: SparkSession, landing_dir: str, path: str, checkpoint_dir: str, files_per_batch):
    claims = claim_stream(spark, landing_dir, files_per_batch).filter(F.col("N_AIH").isNotNull())

    run = sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:16]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        best = latest_of_many(batch, ["N_AIH"], claim_version_order()).select(*CLAIM_COLUMNS)
        best.write.mode("overwrite").parquet(f"{path}/progresso={run}/lote={batch_id}")

    return claims.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)


def start_claim_dedup_stream(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    every: str = "1 minute",
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Run the claim dedup as a service; read the current claims with :func:`current_claims`."""
    writer = _dedup_writer(spark, landing_dir, table_path.rstrip("/"), checkpoint_dir, files_per_batch)
    return writer.trigger(processingTime=every).start()


def current_claims(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest change of every claim in a change table written by :func:`stream_claim_dedup`."""
    changes = _read_stored(spark, table_path.rstrip("/"), _CHANGES_SCHEMA)
    return latest_of_many(changes.select(*CLAIM_COLUMNS), ["N_AIH"], claim_version_order())
