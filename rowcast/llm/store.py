"""Save and load fitted models for reuse across runs and corpora.

A model is stored as a Parquet table plus a metadata record with its type and settings. Each save writes a new version
before its metadata record, so readers never see a partially written model. Old versions are retained.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from rowcast.llm.language import LanguageModel
from rowcast.llm.neighbours import Quantizer
from rowcast.llm.toxicity import ToxicityModel
from rowcast.llm.url_filter import UrlModel
from rowcast.session import create_local_df, generate_unique_name
from rowcast.sources import files

Model = UrlModel | LanguageModel | ToxicityModel | Quantizer


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save ``model`` as the latest version under ``path``."""
    model_df, settings = _serialize_model(spark, model)
    version = generate_unique_name("version")
    model_df.write.parquet(f"{path}/{version}")
    files.write_metadata_record(
        spark,
        path,
        {"kind": type(model).__name__, "version": version, "settings": settings},
    )


def load_model(spark: SparkSession, path: str, model_class: type[Model]) -> Model:
    """Load the latest model saved under ``path``, which must be of type ``model_class``."""
    metadata = files.read_latest_metadata(spark, path) or {}
    if metadata.get("kind") != model_class.__name__:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    model_df = spark.read.parquet(f"{path}/{metadata['version']}")
    settings = metadata["settings"]
    if model_class is ToxicityModel:
        return ToxicityModel(dict(model_df.collect()), **settings)
    if model_class is Quantizer:
        return Quantizer(*map(np.array, model_df.first()))
    return model_class(model_df, **settings)


def _serialize_model(spark: SparkSession, model: Model) -> tuple[DataFrame, dict]:
    match model:
        case UrlModel(ngrams_df, order, slope, midpoint):
            return ngrams_df, {"order": order, "slope": slope, "midpoint": midpoint}
        case ToxicityModel(lexicon, weights, bias):
            lexicon_df = create_local_df(
                spark, lexicon.items(), "key string, strength double"
            )
            return lexicon_df, {"weights": dict(weights), "bias": bias}
        case Quantizer(rotation, centroids):
            matrices = [(rotation.tolist(), centroids.tolist())]
            return (
                create_local_df(
                    spark,
                    matrices,
                    "rotation array<array<double>>, centroids array<array<double>>",
                ),
                {},
            )
        case LanguageModel(counts_df, order, languages):
            return counts_df, {"order": order, "languages": languages}
    raise TypeError(f"a {type(model).__name__} cannot be saved")
