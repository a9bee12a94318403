"""Logistic regression wrapper and feature helpers shared by the supervised models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, expr

from notespan.functions.sql import array, let, literal

# Hold out every fifth id so that models can be evaluated on unseen rows.
HOLDOUT_MODULUS = 5

NUM_HASHED_FEATURES = 1 << 13


def is_held_out(id_col: str) -> str:
    """Build a predicate that selects the holdout set by id."""
    return f"{id_col} % {HOLDOUT_MODULUS} = 0"


def word_tokens(text: str) -> str:
    """Tokenize text into lowercase unigrams and bigrams, replacing each number with ``0``."""
    normalized = f"regexp_replace(lower(coalesce({text}, '')), '[0-9]+', '0')"
    bigrams = "transform(words, (word, i) -> concat_ws(' ', word, get(words, i + 1)))"
    words = rf"regexp_extract_all({normalized}, r'\p{{L}}+|0', 0)"
    return let("words", words, f"concat(words, {bigrams})")


def with_hashed_tokens(df: DataFrame) -> DataFrame:
    """Replace the ``tokens`` array with ``features``, a vector of `NUM_HASHED_FEATURES` bits."""
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    return hasher.transform(df).drop("tokens")


class Classifier:
    """A logistic regression fitted on the ``features`` and ``truth`` columns.

    Args:
        classes: Valid values of ``truth``. Rows with any other value are ignored.
        width: Feature vector dimension.
        penalty: L2 regularization strength.
    """

    def __init__(
        self,
        train_df: DataFrame,
        classes: Sequence[str | bool] = (False, True),
        width: int = NUM_HASHED_FEATURES,
        penalty: float = 0.003,
        max_iter: int = 20,
    ) -> None:
        self._classes = array(
            literal(c) if isinstance(c, str) else str(c) for c in classes
        )
        labelled = train_df.selectExpr(
            "features", f"array_position({self._classes}, truth) - 1 AS label"
        ).where("label >= 0")
        # One all-zero example per class is a prior that keeps rare and unseen classes trainable.
        prior = train_df.sparkSession.range(0, len(classes), numPartitions=1).select(
            array_to_vector(expr(f"array_repeat(0D, {width})")), "id"
        )
        estimator = LogisticRegression(
            regParam=penalty, maxIter=max_iter, tol=1e-4, standardization=False
        )
        self._model = estimator.fit(labelled.union(prior))
        # Clear the training summary: it references the session, which is not always serializable.
        self._model._java_obj.setSummary(
            train_df.sparkSession._jvm.scala.Option.empty()
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column with the most likely class."""
        predicted_class = expr(f"{self._classes}[int(prediction)] AS predicted")
        prediction_only_params = {
            self._model.rawPredictionCol: "",
            self._model.probabilityCol: "",
        }
        return self._model.transform(df, prediction_only_params).select(
            *df.columns, predicted_class
        )

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column with the predicted probability of the last class."""
        probability = element_at(vector_to_array(col("probability")), -1).alias(
            "probability"
        )
        return self._model.transform(df).select(*df.columns, probability)
