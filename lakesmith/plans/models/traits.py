"""Linear models over categorical features, fitted on one row per feature combination.

These models cannot distinguish rows with identical features, so the training data is aggregated
in one pass and the optimizer iterates over the combinations, weighted by row count. Feature
hashing lets every value contribute without collecting a vocabulary.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, explode, lit

# Hash each value several times so that values remain distinguishable after a single collision.
HASHES_PER_VALUE = 3
# Keep most hash buckets empty so that unseen values rarely affect predictions.
FEATURES_PER_HASH = 32

LABEL_COLUMN = "label"
WEIGHT_COLUMN = "weight"


def fit(
    training_data: DataFrame, feature_columns: Sequence[str], estimator: Estimator
) -> PipelineModel | None:
    """Fit `estimator` on `feature_columns`, `label` and `weight`. Return None for empty input."""
    tokenized = _with_feature_tokens(training_data, feature_columns)
    token_count = tokenized.select(explode("tokens")).distinct().count()
    if not token_count:
        return None
    encoder = HashingTF(
        numFeatures=token_count * FEATURES_PER_HASH,
        inputCol="tokens",
        outputCol="features",
    )
    return PipelineModel([encoder, estimator.fit(encoder.transform(tokenized))])


def score(
    model: PipelineModel, df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Add the model's output columns to `df`. Scoring does not require a shuffle."""
    return model.transform(_with_feature_tokens(df, feature_columns))


def _with_feature_tokens(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Encode each feature as one `name/n=value` token per hash n, omitting `=value` for nulls."""
    tokens = [
        concat_ws("=", lit(f"{name}/{hash_index}"), col(name).cast("string"))
        for name in feature_columns
        for hash_index in range(HASHES_PER_VALUE)
    ]
    return df.withColumn("tokens", array(*tokens))
