"""Feature hashing for categorical columns."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed number of coefficients per model, regardless of the cardinality of the data.
NUM_HASHED_FEATURES = 2**16


def hash_categories(df: DataFrame, *categories: tuple[Column | str, ...]) -> DataFrame:
    """Add a ``features`` vector that encodes each tuple of columns as one categorical feature.

    Hashing needs no vocabulary, and values not seen during training have no effect.
    """
    category_cols = {
        f"_category_{i}": F.concat_ws("\0", *cols) for i, cols in enumerate(categories)
    }
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=list(category_cols),
        outputCol="features",
    )
    return hasher.transform(df.withColumns(category_cols)).drop(*category_cols)
