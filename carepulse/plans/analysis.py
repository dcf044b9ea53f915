"""The analysis run over stored layers: chart data, pressure profiles and the volume forest.

Reads the stored silver and gold tables of a :class:`TableStore`, fits each
model once and stores every output under ``<base>/analysis``, including the
profile table exported as CSV with a header.  Returns (camada, tabela,
linhas) for each table written, like the layer runs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from carepulse.plans import explore, indicators, models
from carepulse.sources.tables import TableStore, replace_table

log = logging.getLogger(__name__)

LAYER = "analysis"

# Tables written by an analysis run, in order.
ANALYSIS_TABLES: tuple[str, ...] = (
    "seasonality_chart_series",
    "top_pressure_municipalities",
    "stay_summary",
    "stay_histogram_sampled",
    "model_base",
    "municipal_pressure_profiles",
    "cluster_profile_summary",
    "train_test_split_municipalities",
    "volume_drivers_predictions",
    "volume_drivers_scores",
    "volume_feature_importances",
)


def run_analysis(spark: SparkSession, store: TableStore) -> DataFrame:
    """Compute and store the charts' data and both models from the stored layers."""
    admissions = store.read("silver", "silver_admissions")
    indicator = store.read("gold", "gold_pressure_indicator")
    written: list[tuple[str, str, int]] = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        rows = store.write(df, LAYER, name)
        log.info("%s/%s: %d rows written", LAYER, name, rows)
        written.append((LAYER, name, rows))
        return store.read(LAYER, name)

    keep("seasonality_chart_series", indicators.seasonality_chart_series(store.read("gold", "gold_monthly_seasonality")))
    keep("top_pressure_municipalities", indicators.top_pressure_municipalities(indicator))
    keep("stay_summary", explore.stay_summary(admissions))
    keep("stay_histogram_sampled", explore.stay_histogram_sampled(admissions))
    base = keep("model_base", models.model_base(indicator))
    profiles = keep("municipal_pressure_profiles", models.municipal_pressure_profiles(base))
    replace_table(profiles, store.path(LAYER, "municipios_com_cluster.csv"), fmt="csv", options={"header": "true"})
    keep("cluster_profile_summary", models.cluster_profile_summary(profiles))
    split = keep("train_test_split_municipalities", models.train_test_split(base))
    forest = models.fit_volume_forest(base, split)
    predictions = keep("volume_drivers_predictions", forest.predictions)
    keep("volume_drivers_scores", models.volume_drivers_scores(predictions))
    keep("volume_feature_importances", models.volume_feature_importances(forest))
    return spark.createDataFrame(written, "camada string, tabela string, linhas bigint")
