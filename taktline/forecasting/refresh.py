"""End-to-end job that ingests newly staged log files and refreshes the stored forecasts."""

from pyspark.sql import DataFrame

from taktline.forecasting.store import ForecastStore
from taktline.ingest.load import load_new_log_files
from taktline.reports.series import SERIES_KEY, WHOLE_PLANT
from taktline.sources.warehouse import Warehouse


def load_and_retrain(warehouse: Warehouse, staging_dir: str) -> DataFrame:
    """Load new log files, retrain all four topics on the updated log and append one run to each result table.

    Returns the new runs, with each model's training size in ``n_points``. Rerunning after an interruption does not
    load any file twice.
    """
    load_new_log_files(warehouse, staging_dir)
    store = ForecastStore(warehouse.spark, warehouse.folder.path)
    store.train(warehouse.plant())
    runs = store.record(store.forecast()).fillna(WHOLE_PLANT, "series_id")
    return runs.join(
        store.models.read().select(*SERIES_KEY, "n_points"), SERIES_KEY
    ).orderBy(*SERIES_KEY, "ts")
