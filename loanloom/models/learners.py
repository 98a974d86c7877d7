"""Model families, defined as hyperparameter sets with methods for fitting and evaluation."""

from abc import ABC, abstractmethod
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.models.fit_input import checked_once
from loanloom.models.folded import FoldSplit
from loanloom.models.forest_depths import holds_depth, probabilities_by_depth
from loanloom.operators.folds import FOLD, SEARCH_SEED
from loanloom.operators.roc import roc_auc
from loanloom.sources.schemas import TARGET

# Fallback AUC for a single-class fold, which gives no evidence either way.
CHANCE_AUC = 0.5


def auc_or_chance(auc: float | None) -> float:
    return CHANCE_AUC if auc is None else auc


def with_probability(
    model: ProbabilisticClassificationModel,
    df: DataFrame,
    output_column: str = "probability",
) -> DataFrame:
    """Add the model's predicted probability of class 1."""
    probability = vector_to_array(col(model.getProbabilityCol()))[1].alias(
        output_column
    )
    return model.transform(df).select(df["*"], probability)


class Learner(ABC):
    """Base learner. Subclasses are frozen dataclasses, so ``repr`` identifies a configuration."""

    @abstractmethod
    def estimator(self) -> ProbabilisticClassifier:
        """Build the MLlib estimator with these hyperparameters."""

    def fit(self, train_df: DataFrame) -> ProbabilisticClassificationModel:
        estimator = (
            self.estimator().setLabelCol(TARGET).setRawPredictionCol("raw_prediction")
        )
        with checked_once(
            train_df, linear=isinstance(estimator, LogisticRegression)
        ) as get_input:
            return estimator.fit(get_input())

    @property
    def kin(self) -> Hashable:
        """Grouping key shared by learners that can be evaluated from a single fit."""
        return self

    def held_out_auc(self, split: FoldSplit) -> float:
        """Fit on the training rows and return the exact AUC on the held-out rows."""
        aucs = split.shared_aucs or {self: None}
        if aucs[self] is None:
            aucs.update(
                self._judge(
                    split, [learner for learner, auc in aucs.items() if auc is None]
                )
            )
        return aucs[self]

    def _judge(
        self, split: FoldSplit, pending: Sequence["Learner"]
    ) -> dict["Learner", float]:
        """Fit once and return AUCs for this learner and any in ``pending`` that share the fit."""
        scored_df = with_probability(self.fit(split.training), split.held_out)
        (result,) = roc_auc(scored_df, "probability", TARGET, [FOLD]).collect()
        return {self: auc_or_chance(result.auc)}


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees with a small, fixed number of boosting rounds."""

    max_depth: int = 5
    max_bins: int = 32
    n_trees: int = 10
    seed: int = SEARCH_SEED

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
        )


@dataclass(frozen=True)
class RandomForest(Learner):
    """Independent trees trained on bootstrap samples, with their predictions averaged."""

    max_depth: int = 5
    max_bins: int = 32
    n_trees: int = 10
    seed: int = SEARCH_SEED

    def estimator(self) -> RandomForestClassifier:
        return RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            seed=self.seed,
        )

    @property
    def kin(self) -> Hashable:
        return replace(self, max_depth=0)

    def _judge(
        self, split: FoldSplit, pending: Sequence[Learner]
    ) -> dict[Learner, float]:
        forest = self.fit(split.training)
        learners_by_depth = {
            learner.max_depth: learner
            for learner in pending
            if learner.max_depth <= self.max_depth
            and holds_depth(forest, learner.max_depth)
        }
        scored_df = probabilities_by_depth(
            forest, split.held_out, list(learners_by_depth)
        )
        results = roc_auc(scored_df, "probability", TARGET, ["depth"]).collect()
        return {
            learners_by_depth[result.depth]: auc_or_chance(result.auc)
            for result in results
        }


@dataclass(frozen=True)
class ElasticNetLogistic(Learner):
    """Minimises the mean logistic loss plus ``l1 * sum(|w|) + l2 / 2 * sum(w ** 2)``.

    The weights ``w`` apply to features scaled to a standard deviation of ``spread`` on the
    training rows, or to unscaled features if ``spread`` is None.
    """

    l1: float
    l2: float
    spread: float | None = 1.0
    max_iterations: int = 100
    tolerance: float = 1e-6

    def estimator(self) -> LogisticRegression:
        # MLlib standardizes to unit variance. A larger scale means smaller weights and penalties.
        scale = self.spread or 1.0
        l1, l2 = self.l1 / scale, self.l2 / scale**2
        return LogisticRegression(
            family="binomial",
            regParam=l1 + l2,
            elasticNetParam=l1 / (l1 + l2) if l1 else 0.0,
            standardization=self.spread is not None,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
