"""A Parquet model store shared by training and serving jobs, with one row per released model."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, unix_micros

from pulsegrid.functions.inference import Classifier
from pulsegrid.sources.storage import exists, list_names, get_modification_time, staged
from pulsegrid.sources.tables import SCHEMAS, create_local_dataframe, table_path

# Maximum models held in memory and sent to tasks at once: about 3 MB of heartbeat models.
PAGE_SIZE = 256

ARRAY_COLUMNS = ("weights", "bias", "hidden_weights", "hidden_bias")

_SCHEMA = (
    f"{SCHEMAS['saved_models']}, "
    "method string, reg_param double, elastic_net double, step_size double, max_iter int"
)


def serialize_classifier(classifier: Classifier) -> dict[str, list]:
    """Convert the classifier's arrays to lists, keyed by the names in `ARRAY_COLUMNS`."""
    return {name: getattr(classifier, name).tolist() for name in ARRAY_COLUMNS}


@dataclass(frozen=True)
class SavedModel:
    """A classifier with its id and its release time in microseconds since the epoch."""

    model_id: int
    saved_at_us: int
    classifier: Classifier


@dataclass(frozen=True)
class ModelStore:
    """Loads and publishes models at `path`. A higher `model_id` means a newer model."""

    spark: SparkSession
    path: str
    page_size: int = PAGE_SIZE

    @classmethod
    def in_warehouse(cls, spark: SparkSession, data_dir: str) -> "ModelStore":
        """Return a store backed by the warehouse's `saved_models` table."""
        return cls(spark, table_path(data_dir, "saved_models"))

    def table(self) -> DataFrame:
        """Read the store's current contents. Training settings are null if they were not recorded.

        Like the other read methods, this raises `FileNotFoundError` if the path does not exist.
        """
        return self.spark.read.schema(_SCHEMA).parquet(
            self._found(), recursiveFileLookup=True
        )

    def has_model(self) -> bool:
        """Return whether any model has been published. Safe to call before the store exists."""
        return exists(self.spark, self.path) and not self.table().isEmpty()

    def revision(self) -> tuple[list[str], int]:
        """Return a version token that changes with every release, using only file metadata."""
        return list_names(self.spark, self.path), get_modification_time(
            self.spark, self._found()
        )

    def get(self, model_id: int) -> SavedModel:
        """Return the model with the given id, or raise `LookupError`."""
        for model in self._load(col("model_id") == model_id, ["model_id"], 1):
            return model
        raise LookupError(f"There is no model {model_id} in {self.path}")

    def newest(self, family: str | None = None) -> SavedModel | None:
        """Return the newest model, optionally filtered by family, or None if there is no match."""
        condition = lit(True) if family is None else col("family") == family
        return next(iter(self._load(condition, ["model_id"], 1)), None)

    def latest(self, limit: int) -> list[SavedModel]:
        """Return up to `limit` models, newest first."""
        return self._load(lit(True), ["model_id"], limit)

    def pages(self) -> Iterator[list[SavedModel]]:
        """Yield all models, newest first, in pages of at most `page_size`."""
        condition = lit(True)
        while page := self._load(condition, ["model_id"], self.page_size):
            yield page
            if len(page) < self.page_size:
                return
            condition = col("model_id") < page[-1].model_id

    def released_before(self, cutoff_us: int | None) -> list[SavedModel]:
        """Return one page of models released before the optional cutoff, latest release first."""
        condition = (
            lit(True) if cutoff_us is None else unix_micros("saved_at") < cutoff_us
        )
        return self._load(condition, ["saved_at", "model_id"], self.page_size)

    def publish(
        self,
        classifier: Classifier,
        settings: Mapping[str, object],
        model_id: int | None = None,
    ) -> int:
        """Publish a model with its training settings and return its id, by default the next one.

        The write is atomic. If two jobs publish the same id concurrently, one of them raises
        `FileExistsError`.
        """
        if model_id is None:
            model_id = self.newest().model_id + 1 if self.has_model() else 1
        row = {
            **settings,
            **serialize_classifier(classifier),
            "model_id": model_id,
            "family": classifier.family,
            "saved_at": datetime.now(timezone.utc),
        }
        with staged(self.spark, f"{self.path}/model-{model_id}") as staging_path:
            create_local_dataframe(self.spark, [row], _SCHEMA).write.parquet(
                staging_path
            )
        return model_id

    def _found(self) -> str:
        if not exists(self.spark, self.path):
            raise FileNotFoundError(f"There is no model store at {self.path}")
        return self.path

    def _load(
        self, condition: Column, sort_desc_cols: list[str], limit: int
    ) -> list[SavedModel]:
        models_df = (
            self.table()
            .filter(condition)
            .orderBy(*map(desc, sort_desc_cols))
            .limit(limit)
        )
        rows = models_df.select(
            "model_id", unix_micros("saved_at"), "family", *ARRAY_COLUMNS
        ).collect()
        return [
            SavedModel(
                model_id, saved_at_us, Classifier(family, *map(np.array, arrays))
            )
            for model_id, saved_at_us, family, *arrays in rows
        ]


class ReleaseCache:
    """Caches the latest releases for a streaming job, reloading only when the store changes."""

    def __init__(self, store: ModelStore):
        self.page_size = store.page_size
        self._store = store
        self._revision = None
        self._latest = []

    def released_before(self, cutoff_us: int | None) -> list[SavedModel]:
        """Like `ModelStore.released_before`, but cache the latest page.

        Other pages are needed only for lines older than every model on that page.
        """
        if cutoff_us is not None:
            return self._store.released_before(cutoff_us)
        if (revision := self._store.revision()) != self._revision:
            self._revision, self._latest = revision, self._store.released_before(None)
        return self._latest
