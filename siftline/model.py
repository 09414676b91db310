"""A text classifier using logistic regression on hashed TF-IDF features."""

from dataclasses import dataclass, replace

import numpy as np

from siftline.errors import InvalidInput

# Models are shipped to every task as dense vectors; this limit caps their size at 32 MiB.
MAX_FEATURES = 1 << 22

# Model fields that have one element per hash bucket.
ARRAYS = ("bucket", "doc_freq", "idf", "coef")


@dataclass(frozen=True)
class Recipe:
    """Feature extraction settings and training hyperparameters.

    With ``collapse_whitespace``, consecutive whitespace is a single delimiter; otherwise each whitespace
    character is one, which yields empty tokens. ``penalty`` is the L2 regularization strength.
    """

    num_features: int = 1 << 14
    max_iter: int = 50
    collapse_whitespace: bool = True
    penalty: float = 0.0

    def __post_init__(self):
        if not 0 < self.num_features <= MAX_FEATURES:
            raise InvalidInput(
                f"num_features must be from 1 to {MAX_FEATURES}, got {self.num_features}"
            )


STANDARD = Recipe()
WIDE = Recipe(num_features=1 << 18, max_iter=100, collapse_whitespace=False)


def inverse_document_frequency(doc_freq: np.ndarray, num_docs: int) -> np.ndarray:
    return np.log((num_docs + 1.0) / (doc_freq + 1.0))


@dataclass(frozen=True, eq=False)
class Model:
    """A fitted classifier. The arrays have one element per hash bucket seen in training."""

    recipe: Recipe
    num_docs: int
    intercept: float
    bucket: np.ndarray
    doc_freq: np.ndarray
    idf: np.ndarray
    coef: np.ndarray

    @classmethod
    def from_dense(
        cls,
        recipe: Recipe,
        num_docs: int,
        doc_freq: np.ndarray,
        coef: np.ndarray,
        intercept: float,
    ) -> "Model":
        """Build a model from dense arrays indexed by bucket."""
        buckets = np.flatnonzero(doc_freq)
        idf = inverse_document_frequency(doc_freq[buckets], num_docs)
        return cls(
            recipe,
            int(num_docs),
            float(intercept),
            buckets,
            doc_freq[buckets],
            idf,
            coef[buckets],
        )

    @classmethod
    def untrained(cls, recipe: Recipe) -> "Model":
        """Return an untrained model that predicts a probability of 0.5 for every text."""
        return cls.from_dense(recipe, 0, np.zeros(0, np.int64), np.zeros(0), 0.0)

    def dense(self, values: np.ndarray | float) -> np.ndarray:
        """Expand per-bucket values to a dense array, with 0 for buckets not seen in training."""
        dense_values = np.zeros(self.recipe.num_features, np.result_type(values))
        dense_values[self.bucket] = values
        return dense_values

    def weights(self) -> np.ndarray:
        """Return each bucket's per-token contribution to the log-odds of spam."""
        return self.dense(self.idf * self.coef)

    def with_weights(self, weights: np.ndarray, intercept: float) -> "Model":
        """Return a copy with the given intercept and coefficients ``weights / idf``, or 0 where the IDF is 0."""
        coef = np.divide(
            weights[self.bucket],
            self.idf,
            out=np.zeros_like(self.idf),
            where=self.idf > 0,
        )
        return replace(self, coef=coef, intercept=float(intercept))

    def with_recipe(self, **changes) -> "Model":
        return replace(self, recipe=replace(self.recipe, **changes))
