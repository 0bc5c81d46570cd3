"""Readers for externally supplied models, and a store in which jobs persist models by name."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilocast.operators.networks.model import Network
from kilocast.operators.selection import latest
from kilocast.sources.catalog import validate_name
from kilocast.sources.folders import Folder
from kilocast.sources.stored import StoredTable
from kilocast.sources.tables import SAVED_LINEAR_MODELS, SAVED_NETWORKS

SAVE_ORDER = ("saved_at", "model_id")


class ModelStore:
    """Named models under one location. Saves overwrite atomically, so an interruption never leaves a partial model.

    Per-series models and their reports are stored as tables. A shared network is a single small JSON document.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = f"{location}/models"

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return the backing table for ``name``, for partial updates."""
        return StoredTable(self._spark, self._folder(name).location, key=key)

    def save(self, name: str, models_df: DataFrame) -> DataFrame:
        """Overwrite all models saved under ``name`` and return them as read back from storage."""
        return self.table(name).replace(models_df).read()

    def load(self, name: str) -> DataFrame:
        """Load the models saved under ``name``."""
        return StoredTable.open(self._spark, self._folder(name).location).read()

    def save_network(self, name: str, network: Network) -> None:
        """Save a new version of the named network, with its weights, momentum and history in one atomic write."""
        folder = self._folder(name)
        version = max(folder.numbers("save="), default=0) + 1
        folder.write_text(f"save={version}", json.dumps(network.to_document()))

    def load_network(self, name: str) -> Network | None:
        """Load the latest version of the named network, if any. Its ``network_id`` is the version number."""
        folder = self._folder(name)
        version = max(folder.numbers("save="), default=None)
        if version is None:
            return None
        return Network.from_document(
            {**json.loads(folder.read_text(f"save={version}")), "network_id": version}
        )

    def _folder(self, name: str) -> Folder:
        return Folder(self._spark, f"{self._location}/{validate_name(name)}")


def read_linear_models(spark: SparkSession, source: str) -> DataFrame:
    """Read each zone's most recently saved linear model, breaking ties by highest ``model_id``."""
    return latest(SAVED_LINEAR_MODELS.read(spark, source), ["zone_id"], SAVE_ORDER)


def get_max_linear_window(spark: SparkSession, source: str) -> int:
    """Return the largest window size required by any zone's latest linear model."""
    return (
        read_linear_models(spark, source).agg(F.max(F.size("weights"))).first()[0] or 1
    )


def find_network(
    spark: SparkSession, source: str, name: str, store: str | None = None
) -> Network | None:
    """Load the latest network named ``name`` from the job output folder ``store`` or, if unset, the input table.

    At most one row is collected to the driver; its size depends on the architecture, not on data volume.
    """
    if store:
        return ModelStore(spark, store).load_network(name)
    versions_df = SAVED_NETWORKS.read(spark, source).filter(F.col("model_name") == name)
    latest_row = versions_df.orderBy(F.desc("saved_at"), F.desc("network_id")).first()
    return (
        Network.from_document(latest_row.asDict(recursive=True)) if latest_row else None
    )
