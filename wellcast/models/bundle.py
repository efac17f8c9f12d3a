"""The training artifact used for scoring: a model, its prediction intervals and its lineage."""

import math
import uuid
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession

from wellcast.errors import BundleError
from wellcast.functions.intervals import interval_radius
from wellcast.functions.literals import create_literal_df, complex_literal
from wellcast.models.forecaster import Forecaster
from wellcast.operators.answers import with_served_predictions
from wellcast.operators.registry import BUNDLE_VERSION, REQUIRED_FIELDS
from wellcast.schema import (
    PREDICTION_COLUMNS,
    INTERVAL_TYPE,
    MODEL_FEATURES,
    RESIDUAL_QUANTILES_TYPE,
    TABLE_SCHEMAS,
)
from wellcast.sources.documents import PublishedDocument


@dataclass(frozen=True)
class Bundle:
    """A forecaster packaged with the metadata needed for serving and prediction lineage.

    Legacy bundles have ``residual_quantiles`` instead of ``prediction_interval``, and the
    oldest are standalone models with neither.
    """

    forecaster: Forecaster
    metadata: dict[str, Any] = field(default_factory=dict)
    prediction_interval: dict[str, Any] | None = None
    residual_quantiles: dict[str, float] | None = None

    def radius(self) -> Column:
        """Return the prediction interval radius for each row's ``prod_pet_lag1``."""
        return interval_radius(complex_literal(self.prediction_interval, INTERVAL_TYPE))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the prediction columns ``produccion_predicha``, ``inferior`` and ``superior``."""
        predictions_df = with_served_predictions(
            self.forecaster.predict(df),
            complex_literal(self.prediction_interval, INTERVAL_TYPE),
            complex_literal(self.residual_quantiles, RESIDUAL_QUANTILES_TYPE),
        )
        return predictions_df.select(*df.columns, *PREDICTION_COLUMNS)

    def can_predict(self, spark: SparkSession) -> bool:
        """Check that the model returns a finite prediction when every feature is imputed."""
        null_row_df = create_literal_df(spark, [{}], TABLE_SCHEMAS["score_rows"])
        return math.isfinite(self.forecaster.predict(null_row_df).first().predicha)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish this bundle at ``path``. The previous one is served until the write completes."""
        model_folder = f"model-{uuid.uuid4().hex[:12]}"
        self.forecaster.save(spark, f"{path}/{model_folder}")
        manifest = {
            "artifact_schema_version": BUNDLE_VERSION,
            "model_path": model_folder,
            "features": self.forecaster.encoder.features,
            "metadata": self.metadata,
            "prediction_interval": self.prediction_interval,
            "residual_quantiles": self.residual_quantiles,
        }
        get_manifest(spark, path).publish(manifest)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "Bundle":
        """Load the current bundle, a specific ``version``, or a standalone model from ``path``.

        Raises ``BundleError`` unless the bundle is complete, has a supported schema version, and
        uses the ten features available at scoring time.
        """
        if not cls.is_stored(spark, path):
            raise BundleError(f"There is no bundle at {path}; train a model first.")
        manifest = get_manifest(spark, path).read(version)
        if manifest is None:
            return cls(_load_model(spark, path))
        if missing := [
            name for name, key in REQUIRED_FIELDS.items() if manifest.get(key) is None
        ]:
            raise BundleError(f"The bundle at {path} lacks: {', '.join(missing)}")
        if (schema_version := manifest["artifact_schema_version"]) != BUNDLE_VERSION:
            raise BundleError(
                f"The bundle at {path} has version {schema_version}, not {BUNDLE_VERSION}."
            )
        forecaster = _load_model(spark, f"{path}/{manifest['model_path']}")
        if manifest["features"] != forecaster.encoder.features:
            raise BundleError(
                f"The bundle at {path} lists other features than its model takes."
            )
        return cls(
            forecaster,
            manifest["metadata"],
            manifest.get("prediction_interval"),
            manifest.get("residual_quantiles"),
        )

    @staticmethod
    def is_stored(spark: SparkSession, path: str) -> bool:
        """Check whether a bundle or standalone model exists at ``path``, without validating it."""
        return get_manifest(spark, path).version() > 0 or Forecaster.is_stored(
            spark, path
        )


def get_manifest(spark: SparkSession, path: str) -> PublishedDocument:
    """Return the bundle manifest at ``path``, which exposes lineage without loading the model."""
    return PublishedDocument(spark, f"{path}/manifest")


def promote_bundle(spark: SparkSession, path: str, source_dir: str) -> None:
    """Promote the bundle in ``path/source_dir`` to current at ``path`` without copying its model."""
    manifest = get_manifest(spark, f"{path}/{source_dir}").read()
    manifest["model_path"] = f"{source_dir}/{manifest['model_path']}"
    if get_manifest(spark, path).read() != manifest:
        get_manifest(spark, path).publish(manifest)


def _load_model(spark: SparkSession, path: str) -> Forecaster:
    try:
        forecaster = Forecaster.load(spark, path)
    except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
        raise BundleError(f"The model at {path} cannot be loaded.") from error
    if (features := forecaster.encoder.features) != MODEL_FEATURES:
        raise BundleError(
            f"The model at {path} takes other features than scoring has: {features}"
        )
    return forecaster
