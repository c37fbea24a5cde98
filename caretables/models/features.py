"""Feature engineering shared by the encounter models."""

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ages above this come from placeholder birth dates.
_MAX_PLAUSIBLE_AGE = 110

_CATEGORY_HASH_BUCKETS = 512


def build_age_features() -> dict[str, Column]:
    """Return the age in decades and a missing-value indicator. Unknown or implausible ages are flagged and set to 0."""
    age = F.when(F.col("age_years").between(0, _MAX_PLAUSIBLE_AGE), F.col("age_years"))
    return {
        "age_decades": F.coalesce(age / 10, F.lit(0.0)),
        "age_unknown": age.isNull().cast("double"),
    }


def with_feature_vector(
    df: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[str]
) -> DataFrame:
    """Add a ``features`` vector. Hashing the categorical columns keeps the model size fixed and handles unseen values."""
    hasher = FeatureHasher(
        numFeatures=_CATEGORY_HASH_BUCKETS,
        inputCols=list(categorical_cols),
        outputCol="_categories",
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "_categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df)).drop("_categories")
