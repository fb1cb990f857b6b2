"""Training on text columns as unordered categorical features, with category dictionaries saved alongside the trees."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.columns import double_array, quoted
from panelkit.learning.alike_rows import fit_on_grouped_rows, score_deduplicated
from panelkit.learning.learners import RandomForest, Tree
from panelkit.learning.matrix import MISSING_SENTINEL, FEATURES_COL, FeatureMatrix
from panelkit.learning.model_tables import load_table, save_model
from panelkit.learning.tree_table import TreeTable
from panelkit.operators.cells import column_name, get_text_columns, unpivot_text
from panelkit.operators.joins import look_up
from panelkit.operators.ordering import with_position
from panelkit.runtime import MAX_BROADCAST_ROWS, materialize
from panelkit.sources import files
from panelkit.sources.workspace import Workspace

# MLlib needs one histogram bin per category and uses the same bin count for every numeric feature.
MOST_UNORDERED_CATEGORIES = 256


@dataclass(frozen=True, eq=False)
class CategoryDictionary:
    """Maps each training ``value`` of a text ``feature``, including null, to a ``code`` and tracks cardinalities.

    Codes start at 0 and are ordered by mean target. A tree may send any subset of them left. High-cardinality features
    use ordinal splits on the code instead, which find the same optimal subset at the root (Breiman et al., 1984).
    """

    codes: DataFrame
    sizes: dict[str, int]

    @classmethod
    def of(
        cls, rows: DataFrame, text_cols: Sequence[str], target: Column
    ) -> CategoryDictionary:
        """Build the dictionary for the given text columns."""
        long_df = unpivot_text(
            rows.withColumn("_target", target.cast("double")), text_cols, ["_target"]
        )
        means_df = long_df.groupBy("column_no", "value").agg(
            F.avg("_target").cast("float").alias("mean")
        )
        ranked_df = with_position(means_df, ["mean", "value"], ["column_no"])
        code = (F.col("position") - 1).alias("code")
        codes_df = materialize(
            ranked_df.select(column_name(text_cols).alias("feature"), "value", code)
        )
        return cls(
            codes_df,
            dict.fromkeys(text_cols, 0)
            | dict(codes_df.groupBy("feature").count().collect()),
        )

    @property
    def unordered(self) -> dict[str, int]:
        """Cardinalities of the features that use categorical (subset) splits."""
        return {
            name: size
            for name, size in self.sizes.items()
            if 1 < size <= MOST_UNORDERED_CATEGORIES
        }

    def encode(self, rows: DataFrame, features: Sequence[str]) -> FeatureMatrix:
        """Add the feature vector and ``unseen``, the number of non-null categories not seen in training.

        Unseen categories are encoded as missing values. The vector metadata tells MLlib which features are categorical.
        """
        encoded_df = rows
        input_cols = dict(zip(features, features))
        unseen_count = F.lit(0)
        for i, name in enumerate(self.sizes):
            input_cols[name] = f"_code_{i}"
            encoded_df = self._with_code(encoded_df, name).withColumnRenamed(
                "_code", input_cols[name]
            )
            unseen_count += (
                F.isnotnull(quoted(name)) & F.isnull(input_cols[name])
            ).cast("int")
        nominal = [
            {"idx": features.index(name), "num_vals": size}
            for name, size in self.unordered.items()
        ]
        metadata = (
            {"ml_attr": {"num_attrs": len(features), "attrs": {"nominal": nominal}}}
            if nominal
            else {}
        )
        vector = array_to_vector(
            double_array(list(input_cols.values()), MISSING_SENTINEL)
        ).alias(FEATURES_COL, metadata=metadata)
        return FeatureMatrix(
            encoded_df.select(
                *map(quoted, rows.columns), unseen_count.alias("unseen"), vector
            ),
            features,
        )

    def _with_code(self, rows: DataFrame, name: str) -> DataFrame:
        # Wrap the join key in an array to make the join null-safe.
        lookup_df = self.codes.where(F.col("feature") == name).selectExpr(
            "array(value) AS _value", "code AS _code"
        )
        keyed_df = rows.withColumn("_value", F.array(quoted(name)))
        if self.sizes[name] <= MAX_BROADCAST_ROWS:
            return keyed_df.join(F.broadcast(lookup_df), "_value", "left").drop(
                "_value"
            )
        return look_up(
            materialize(keyed_df),
            lookup_df,
            "_value",
            F.struct(*map(quoted, rows.columns)),
        ).drop("_value")


@dataclass(frozen=True, eq=False)
class MixedTypeModel:
    """A tree model over text and numeric features, with the dictionary that encodes the text features."""

    dictionary: CategoryDictionary
    trees: TreeTable

    @classmethod
    def fit(
        cls,
        learner: RandomForest | Tree,
        rows: DataFrame,
        features: Sequence[str],
        target: Column,
        keys: Sequence[str],
        seed: int = 0,
    ) -> MixedTypeModel:
        """Fit on the rows with a non-null ``target``. ``keys`` are the columns that identify a row."""
        rows = rows.where(target.isNotNull())
        dictionary = CategoryDictionary.of(
            rows, get_text_columns(rows, features), target
        )
        learner = replace(
            learner, bins=max([learner.bins, *dictionary.unordered.values()])
        )
        with dictionary.encode(rows, features).cached(keys) as matrix:
            return cls(dictionary, fit_on_grouped_rows(learner, matrix, target, seed))

    def scores(self, rows: DataFrame) -> DataFrame:
        """Add ``unseen`` and ``prob``. At categorical splits, unseen categories go to the larger child."""
        return score_deduplicated(
            self.trees, self.dictionary.encode(rows, self.trees.names)
        )

    def save(self, workspace: Workspace) -> None:
        """Save the dictionary and the trees."""
        workspace.save_settings("categories.json", self.dictionary.sizes)
        workspace.save("categories", self.dictionary.codes)
        save_model(workspace, self.trees)

    @classmethod
    def load(cls, workspace: Workspace) -> MixedTypeModel:
        """Load a model written by ``save``."""
        sizes = json.loads(
            files.read_text(workspace.spark, workspace.path("categories.json"))
        )
        return cls(
            CategoryDictionary(
                workspace.spark.read.parquet(workspace.path("categories")), sizes
            ),
            load_table(workspace),
        )
