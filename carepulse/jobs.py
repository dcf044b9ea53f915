"""Ready-made jobs: each reads the landed sources under ``source_dir`` and returns a DataFrame.

``source_dir`` holds ``admission_claims``, ``bed_reports`` and
``registry_pages`` (see :class:`carepulse.sources.LandedSources`).  Each job
is lazy unless its docstring says otherwise: it returns the plan and leaves
the action to the caller.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_SLICE, TWO_YEAR_SLICE, Slice
from carepulse.operators.correlation import pairwise_correlations
from carepulse.plans import (
    arrivals,
    audits,
    bronze,
    case_mix,
    explore,
    facilities,
    forecast,
    gold,
    indicators,
    layers,
    models,
    occupancy,
    regions,
    relief,
    silver,
    surges,
)
from carepulse.session import work_dir
from carepulse.sources.admissions import ADMISSION_FIELDS, CLAIM_COLUMNS, ROW_ID_COLUMNS, read_admission_files
from carepulse.sources.landed import LandedSources
from carepulse.sources.tables import (
    TableStore,
    attach_sql_tables,
    publish_sql_names,
    register_sql_table,
    upsert_latest,
)
from carepulse.streaming.incremental import DEFAULT_CUTOFFS, load_bronze_incrementally

log = logging.getLogger(__name__)


def _sources(spark: SparkSession, source_dir: str) -> LandedSources:
    return LandedSources(spark, source_dir)


def _silver(spark: SparkSession, source_dir: str, slice_=DEFAULT_SLICE) -> DataFrame:
    claims = _sources(spark, source_dir).admission_claims()
    return silver.silver_admissions(bronze.bronze_admissions(claims, slice_))


def _silver_with_row_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean admissions carrying each row's landed file and row index."""
    claims = _sources(spark, source_dir).admission_claims(row_ids=True)
    return silver.silver_admissions(bronze.bronze_admissions(claims, DEFAULT_SLICE, carry=ROW_ID_COLUMNS))


def _capacity(spark: SparkSession, source_dir: str, slice_=DEFAULT_SLICE) -> DataFrame:
    beds = _sources(spark, source_dir).bed_reports()
    return silver.silver_facility_capacity(bronze.bronze_beds(beds, slice_))


def _stored(spark: SparkSession, layer: str, name: str, df: DataFrame, base: str | None) -> DataFrame:
    """Replace a layer table under ``base`` (a fresh shared folder by default), log its rows and return it."""
    store = TableStore(spark, base or work_dir(spark, "layers"))
    log.info("%s/%s: %d rows written", layer, name, store.write(df, layer, name))
    return store.read(layer, name)


def _registry(spark: SparkSession, source_dir: str, slice_: Slice) -> DataFrame:
    return bronze.bronze_facility_registry(_sources(spark, source_dir).registry_pages(), slice_)


def _crosswalk(spark: SparkSession, source_dir: str, slice_: Slice = DEFAULT_SLICE) -> DataFrame:
    return silver.silver_crosswalk(_silver(spark, source_dir, slice_))


# The jobs of this and the next two sections write their layer's table and return it as stored: eager.

# --- bronze -----------------------------------------------------------------


def bronze_admissions(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    """The slice of the admission claims; warns about requested months the source lacks."""
    claims = _sources(spark, source_dir).admission_claims()
    bronze.warn_missing_months(claims, slice_)
    return _stored(spark, "bronze", "bronze_admissions", bronze.bronze_admissions(claims, slice_), base)


def bronze_beds(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    beds = bronze.bronze_beds(_sources(spark, source_dir).bed_reports(), slice_)
    return _stored(spark, "bronze", "bronze_beds", beds, base)


def missing_months_report(spark: SparkSession, source_dir: str, slice_: Slice = DEFAULT_SLICE) -> DataFrame:
    """Requested months absent from the source; fails when the state and year have no rows. Eager."""
    return bronze.missing_months(_sources(spark, source_dir).admission_claims(), slice_)


def registry_page_cutoff(spark: SparkSession, source_dir: str) -> DataFrame:
    return bronze.registry_page_cutoff(_sources(spark, source_dir).registry_pages(), DEFAULT_SLICE)


def bronze_facility_registry(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    return _stored(spark, "bronze", "bronze_facility_registry", _registry(spark, source_dir, slice_), base)


# --- silver -----------------------------------------------------------------


def silver_admissions(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    return _stored(spark, "silver", "silver_admissions", _silver(spark, source_dir, slice_), base)


def admissions_from_mixed_files(
    spark: SparkSession, landing_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Clean admissions from a folder of claim files whose columns differ in type, order and presence.

    The bronze table is stored with all fields as text, whatever types the files had, and silver is read from it.
    """
    claims = read_admission_files(spark, landing_dir, harmonize_types=True)
    base = base or work_dir(spark, "layers")
    stored = _stored(spark, "bronze", "bronze_admissions", bronze.bronze_admissions(claims, slice_), base)
    return _stored(spark, "silver", "silver_admissions", silver.silver_admissions(stored), base)


def admission_rejects(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    """The bronze rows that cleaning drops, quarantined beside silver with the reason."""
    claims = _sources(spark, source_dir).admission_claims()
    rejects = silver.admission_rejects(bronze.bronze_admissions(claims, slice_))
    return _stored(spark, "silver", "admission_rejects", rejects, base)


def silver_facility_capacity(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    return _stored(spark, "silver", "silver_facility_capacity", _capacity(spark, source_dir, slice_), base)


def silver_facilities(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    facilities = silver.silver_facilities(_registry(spark, source_dir, slice_))
    return _stored(spark, "silver", "silver_facilities", facilities, base)


def silver_crosswalk(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    return _stored(spark, "silver", "silver_crosswalk", _crosswalk(spark, source_dir, slice_), base)


# --- gold -------------------------------------------------------------------


def gold_monthly_seasonality(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    seasonality = gold.gold_monthly_seasonality(_silver(spark, source_dir, slice_))
    return _stored(spark, "gold", "gold_monthly_seasonality", seasonality, base).orderBy("mes_competencia")


def gold_municipal_volume(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    volume = gold.gold_municipal_volume(_silver(spark, source_dir, slice_))
    return _stored(spark, "gold", "gold_municipal_volume", volume, base)


def gold_municipal_capacity(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    rollup = gold.municipal_facility_rollup(_silver(spark, source_dir, slice_))
    capacity = gold.gold_municipal_capacity(
        _capacity(spark, source_dir, slice_), gold.crosswalk_from_rollup(rollup))
    return _stored(spark, "gold", "gold_municipal_capacity", capacity, base)


def gold_pressure_indicator(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    """The central indicator: admissions per existing bed per treating municipality."""
    stored = _stored(spark, "gold", "gold_pressure_indicator", _indicator(spark, source_dir, slice_), base)
    return stored.orderBy(F.desc_nulls_last("internacoes_por_leito"), "municipio_codigo")


def _indicator(spark: SparkSession, source_dir: str, slice_: Slice = DEFAULT_SLICE) -> DataFrame:
    return gold.pressure_indicator_from_silver(
        _silver(spark, source_dir, slice_), _capacity(spark, source_dir, slice_))


def _facility_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.facility_volume(_silver(spark, source_dir))


# --- indicators ---------------------------------------------------------------


def seasonality_by_competence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonality over two full years, each (year, month) apart."""
    return indicators.seasonality_by_competence(_silver(spark, source_dir, TWO_YEAR_SLICE))


def monthly_municipal_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.monthly_municipal_volume(_silver(spark, source_dir))


def facility_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return _facility_volume(spark, source_dir)


def facility_pressure(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.facility_pressure(_facility_volume(spark, source_dir), _capacity(spark, source_dir))


def pressure_by_public_beds(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.pressure_by_public_beds(_indicator(spark, source_dir))


def residence_treatment_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.residence_treatment_flows(_silver(spark, source_dir))


def out_of_municipality_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.out_of_municipality_share(_silver(spark, source_dir))


def diagnosis_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.diagnosis_by_month(_silver(spark, source_dir))


def top_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.top_diagnoses(_silver(spark, source_dir))


def top_facilities_by_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.top_facilities_by_volume(_facility_volume(spark, source_dir), _capacity(spark, source_dir))


def top_pressure_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.top_pressure_municipalities(_indicator(spark, source_dir))


def municipalities_without_beds(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.municipalities_without_beds(_indicator(spark, source_dir))


def long_stay_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.long_stay_by_municipality(_silver(spark, source_dir))


def admissions_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.admissions_by_sex(_silver(spark, source_dir))


def approx_distinct_facilities_by_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.approx_distinct_facilities_by_municipality(_silver(spark, source_dir))


def _silver_with(spark: SparkSession, source_dir: str, fields: tuple[str, ...]) -> DataFrame:
    """Clean admissions carrying further source fields of the claims."""
    claims = _sources(spark, source_dir).admission_claims()
    return silver.silver_admissions(bronze.bronze_admissions(claims, DEFAULT_SLICE, carry=fields))


def intensive_care_pressure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Intensive-care days per intensive-care bed per treating municipality."""
    return indicators.intensive_care_pressure(_silver_with(spark, source_dir, ("UTI_MES_TO",)), _capacity(spark, source_dir))


def in_hospital_mortality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of clean admissions ending in death per treating municipality."""
    return indicators.in_hospital_mortality(_silver_with(spark, source_dir, ("MORTE",)))


def mortality_by_diagnosis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of clean admissions ending in death per main diagnosis."""
    return indicators.mortality_by_diagnosis(_silver_with(spark, source_dir, ("MORTE",)))


def _current_admissions(spark: SparkSession, source_dir: str, fields: tuple[str, ...] = ()) -> DataFrame:
    """Clean admissions of the state in any month, each claim once in its current version, with further fields."""
    claims = audits.dedup_corrected_claims(_sources(spark, source_dir).admission_claims())
    own = claims.filter(F.col("UF_ZI").startswith(DEFAULT_SLICE.state_code))
    return silver.silver_admissions(own.select(*ADMISSION_FIELDS, *fields))


#: All reporting months of the year whose beds are compared with patients.
BED_YEAR = Slice(months=tuple(range(1, 13)))


def monthly_bed_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patient days, highest census and occupancy rate per facility and month."""
    beds = _sources(spark, source_dir).bed_reports().filter(BED_YEAR.bed_filter())
    return occupancy.monthly_bed_occupancy(_current_admissions(spark, source_dir), beds)


def nearest_relief_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest hospital with less pressure than the whole, for each facility with more. Eager."""
    registry = audits.latest_facility_registry(_sources(spark, source_dir).registry_pages())
    return relief.nearest_relief_facility(facility_pressure(spark, source_dir), registry)


def patient_transfer_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions that overloaded facilities should pass to nearby hospitals with room. Eager."""
    registry = audits.latest_facility_registry(_sources(spark, source_dir).registry_pages())
    return relief.patient_transfer_plan(facility_pressure(spark, source_dir), registry)


def municipality_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """The name of every treating municipality, for rankings and charts."""
    admissions = _silver(spark, source_dir)
    beds = bronze.bronze_beds(_sources(spark, source_dir).bed_reports(), DEFAULT_SLICE)
    return facilities.municipality_names(gold.gold_municipal_volume(admissions), admissions, beds)


def facility_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per facility from the registry, the bed file and the admissions together."""
    admissions = _silver(spark, source_dir)
    return facilities.facility_directory(
        audits.latest_facility_registry(_sources(spark, source_dir).registry_pages()), _capacity(spark, source_dir),
        indicators.facility_volume(admissions), admissions, int(DEFAULT_SLICE.state_code))


def care_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities grouped by where their residents are treated, with the pressure on each region's beds. Eager."""
    rollup = gold.municipal_facility_rollup(_silver(spark, source_dir))
    capacity = gold.gold_municipal_capacity(_capacity(spark, source_dir), gold.crosswalk_from_rollup(rollup))
    return regions.care_regions(_silver(spark, source_dir), gold.volume_from_rollup(rollup), capacity)


def diagnosis_surges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks in which a diagnosis surged among a municipality's residents."""
    return surges.diagnosis_surges(_current_admissions(spark, source_dir))


def case_mix_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stays and deaths per facility beside those expected for its patients."""
    return case_mix.case_mix_benchmark(_current_admissions(spark, source_dir, ("MORTE",)))


def seasonality_chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.seasonality_chart_series(gold.gold_monthly_seasonality(_silver(spark, source_dir)))


def monthly_bed_supply(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.monthly_bed_supply(_sources(spark, source_dir).bed_reports(), DEFAULT_SLICE.state)


# --- distributions and samples ----------------------------------------------


def stay_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.stay_summary(_silver(spark, source_dir))


def stay_summary_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.stay_summary_exact(_silver(spark, source_dir))


def claim_value_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return explore.claim_value_summary(_silver(spark, source_dir))


def stay_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eager: the capped stays are reduced to value counts here; binning is lazy."""
    return explore.stay_histogram(_silver(spark, source_dir))


def stay_histogram_sampled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eager: draws the 50,000-row sample here."""
    return explore.stay_histogram_sampled(_silver_with_row_ids(spark, source_dir), row_id_cols=ROW_ID_COLUMNS)


def sample_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eager: 50,000 clean admissions, the same for the same landed files on any cluster."""
    return explore.sample_admissions(_silver_with_row_ids(spark, source_dir), row_id_cols=ROW_ID_COLUMNS)


# --- audits -----------------------------------------------------------------


def raw_coverage_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.raw_coverage_by_state_month(_sources(spark, source_dir).admission_claims())


def duplicate_admission_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.duplicate_admission_rows(_sources(spark, source_dir).admission_claims())


def dedup_corrected_claims(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert every landed claim into the current-claims table at ``table_path``; returns it.

    Eager.  Without ``table_path`` a fresh shared folder is used.  The
    claims and the stored table are ranked together by the version order,
    so one window (one shuffle of the claims) does the merge.
    """
    path = table_path or f"{work_dir(spark, 'claims')}/current_claims"
    claims = _sources(spark, source_dir).admission_claims()
    # One window over stored and incoming rows together: the only shuffle of the claims.
    incoming = claims.filter(F.col("N_AIH").isNotNull()).select(*CLAIM_COLUMNS)
    upsert_latest(spark, path, incoming, ["N_AIH"], audits.claim_version_order())
    return spark.read.parquet(path)


def stay_date_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.stay_date_mismatches(_silver(spark, source_dir))


def facilities_in_several_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.facilities_in_several_municipalities(
        _crosswalk(spark, source_dir), _capacity(spark, source_dir)
    )


def beds_without_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.beds_without_admissions(_capacity(spark, source_dir), _crosswalk(spark, source_dir))


def bed_report_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.bed_report_gaps(
        bronze.bronze_beds(_sources(spark, source_dir).bed_reports(), DEFAULT_SLICE), DEFAULT_SLICE.periods)


def latest_facility_registry(spark: SparkSession, source_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert the latest record of every facility into the registry table at ``table_path``; returns it.

    Eager.  Without ``table_path`` a fresh shared folder is used.
    """
    path = table_path or f"{work_dir(spark, 'registry')}/current_registry"
    versions = audits.registry_record_versions(_sources(spark, source_dir).registry_pages())
    # Stored rows keep their fetch position, so one window ranks old and new versions alike.
    upsert_latest(spark, path, versions, ["cnes"], audits.registry_version_order())
    return spark.read.parquet(path).select(*audits.REGISTRY_COLUMNS)


# --- models -----------------------------------------------------------------


def model_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.model_base(_indicator(spark, source_dir))


CORRELATED = ("total_internacoes", "permanencia_media_dias", "estabelecimentos_distintos", "leitos_existentes_total",
              "leitos_sus_total", "internacoes_por_leito")


def indicator_correlations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of every two indicators over the municipalities with known beds, from unrounded values."""
    indicator = gold.pressure_indicator_from_silver(
        _silver(spark, source_dir), _capacity(spark, source_dir), rounded=False)
    return pairwise_correlations(models.model_base(indicator), CORRELATED).toDF(
        "variavel_a", "variavel_b", "municipios", "correlacao")


def predicted_stay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of stay predicted on arrival for the latest reporting month. Eager: fits the model."""
    return arrivals.predicted_stay(_current_admissions(spark, source_dir, ("N_AIH", "CAR_INT")))


def triage_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk on arrival of death or intensive care for the latest reporting month. Eager: fits the model."""
    return arrivals.triage_risk(_current_admissions(spark, source_dir, ("N_AIH", "CAR_INT", "MORTE", "UTI_MES_TO")))


def admission_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admissions per facility forecast for the latest reporting month. Eager."""
    return forecast.admission_forecast(_current_admissions(spark, source_dir))


def _stored_model_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model base written once to the shared checkpoint folder.

    The models read it many times (statistics, every k-means start, the split,
    the forest); the checkpoint cuts the lineage back to the claims scan, so
    it is neither recomputed nor lost with an executor.
    """
    return model_base(spark, source_dir).checkpoint(eager=True)


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eager: computes the feature means and deviations here."""
    return models.standardize_features(_stored_model_base(spark, source_dir))


def municipal_pressure_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles by k-means; also exports the table as CSV with a header under the shared folder.

    Eager: the ten k-means starts run when this is called.
    """
    profiles = models.municipal_pressure_profiles(_stored_model_base(spark, source_dir))
    profiles.write.mode("errorifexists").option("header", "true").csv(
        f"{work_dir(spark, 'gold')}/municipios_com_cluster"
    )
    return profiles


def cluster_profile_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eager: fits the profiles (same seeds, same assignment as municipal_pressure_profiles)."""
    base = _stored_model_base(spark, source_dir)
    return models.cluster_profile_summary(models.municipal_pressure_profiles(base))


def train_test_split_municipalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eager: counts the model base and stores the test set."""
    return models.train_test_split(_stored_model_base(spark, source_dir))


def _forest(spark: SparkSession, source_dir: str) -> models.VolumeForest:
    base = _stored_model_base(spark, source_dir)
    return models.fit_volume_forest(base, models.train_test_split(base))


def volume_drivers_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eager: fits the forest when called."""
    return _forest(spark, source_dir).predictions


def volume_drivers_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eager: fits the forest when called (same fit as volume_drivers_predictions)."""
    return models.volume_drivers_scores(_forest(spark, source_dir).predictions)


def volume_feature_importances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eager: fits the forest when called."""
    return models.volume_feature_importances(_forest(spark, source_dir))


# --- stored layers ------------------------------------------------------------


def run_all_layers(
    spark: SparkSession, source_dir: str, base: str | None = None, slice_: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Write all eleven layer tables under ``base`` (a fresh shared folder by default).

    Eager: returns the (camada, tabela, linhas) report after the run.
    """
    store = TableStore(spark, base or work_dir(spark, "layers"))
    return layers.run_layers(spark, store, _sources(spark, source_dir), slice_=slice_)


def rerun_layers_after_stop(
    spark: SparkSession, source_dir: str, base: str | None = None, rerun=("silver", "gold")
) -> DataFrame:
    """Rebuild ``rerun`` layers from the stored bronze tables under ``base``.

    Without ``base`` a fresh base is first filled by a full run, standing in
    for the stopped run whose bronze tables are reused.
    """
    if base is None:
        base = work_dir(spark, "layers")
        layers.run_layers(spark, TableStore(spark, base), _sources(spark, source_dir), layers=("bronze",))
    return layers.run_layers(spark, TableStore(spark, base), None, layers=rerun)


def gold_sql_table(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    """Register the stored gold indicator as the SQL table ``indicador_capacidade_municipio``."""
    store = TableStore(spark, base or work_dir(spark, "layers"))
    if not store.exists("gold", "gold_pressure_indicator"):
        layers.run_layers(spark, store, _sources(spark, source_dir))
    return register_sql_table(spark, layers.GOLD_TABLE_NAME, store.path("gold", "gold_pressure_indicator"))


def top_volume_municipalities(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    """The five municipalities with most admissions, asked in SQL of the registered gold table."""
    gold_sql_table(spark, source_dir, base)
    return spark.sql(layers.TOP_VOLUME_SQL)


def layers_for_chosen_slices(
    spark: SparkSession, source_dir: str, slices: Sequence[Slice] | None = None, base: str | None = None
) -> DataFrame:
    """All layers of each slice, stored apart, and their pressure indicators together. Eager.

    Without ``slices``: all of 2024 for every state with claims in it.
    """
    sources = _sources(spark, source_dir)
    if slices is None:
        slices = layers.slices_of_year(sources.admission_claims())
    return layers.run_slices(spark, base or work_dir(spark, "slices"), sources, slices)


def gold_tables_across_sessions(spark: SparkSession, source_dir: str, base: str | None = None) -> DataFrame:
    """Publish the gold tables under lasting SQL names; returns their row counts as a new session sees them. Eager."""
    store = TableStore(spark, base or work_dir(spark, "layers"))
    if not store.exists("gold", "gold_pressure_indicator"):
        layers.run_layers(spark, store, _sources(spark, source_dir))
    publish_sql_names(store, "gold", layers.GOLD_SQL_NAMES)
    later = spark.newSession()
    counts = [f"SELECT '{name}' AS tabela, COUNT(*) AS linhas FROM {name}" for name in attach_sql_tables(later, store.base)]
    return later.sql(" UNION ALL ".join(counts))


# --- incremental loading ------------------------------------------------------


def incremental_bronze_admissions(
    spark: SparkSession, source_dir: str, table_path: str | None = None, cutoffs=DEFAULT_CUTOFFS
) -> DataFrame:
    """Load the bronze slice batch by batch (split by landing time) into ``table_path``.

    Eager: appends and records every batch not yet committed, then returns
    the committed table.  Without ``table_path`` a fresh shared folder is used.
    """
    claims = _sources(spark, source_dir).admission_claims()
    path = table_path or f"{work_dir(spark, 'incremental')}/bronze_admissions"
    return load_bronze_incrementally(claims, path, DEFAULT_SLICE, cutoffs)
