"""Preprocess the feature matrix into model input. All statistics are fitted on training data only.

Spark ML's built-in stages do not quite fit: ``Imputer`` approximates the median, ``StandardScaler``
uses the sample standard deviation, and ``StringIndexer`` collects all levels in one process.
Statistics are therefore computed with DataFrame jobs, and category levels stay in a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.ml.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wardcast.operators.joins import SkewedKeys
from wardcast.operators.ordered import count_before, with_window_measures
from wardcast.operators.profiles import ColumnProfile, profile_columns
from wardcast.session import run_concurrently, create_small_dataframe
from wardcast.sources.folders import Location
from wardcast.sources.scratch import materialize

MAX_BROADCAST_LEVEL_BYTES = 16 << 20

_LEVELS_SCHEMA = "feature string, category string, hot_index int"
# Estimated broadcast overhead per level, excluding the category string.
_ROW_BYTES = 64


@dataclass(frozen=True)
class NumericFeature:
    """Imputation and scaling parameters for a numeric column."""

    name: str
    median: float
    mean: float
    deviation: float

    @classmethod
    def from_profile(cls, name: str, profile: ColumnProfile) -> NumericFeature:
        """Derive the post-imputation mean and standard deviation from non-null statistics."""
        if profile.smallest == profile.largest:
            constant = profile.smallest or 0.0
            return cls(name, median=constant, mean=constant, deviation=1.0)
        null_rate = profile.missing / (profile.present + profile.missing)
        offset = profile.median - profile.mean
        variance = (1 - null_rate) * (profile.variance + null_rate * offset * offset)
        return cls(
            name, profile.median, profile.mean + null_rate * offset, math.sqrt(variance)
        )

    def filled(self) -> Column:
        return F.coalesce(_finite_or_null(self.name), F.lit(self.median))

    def scaled(self) -> Column:
        return (self.filled() - self.mean) / self.deviation


def fit_numbers(
    train: DataFrame, names: Sequence[str] = NUMERIC_FEATURES
) -> list[NumericFeature]:
    """Fit the median, mean and population standard deviation of each numeric feature.

    All-null columns are imputed with 0, and constant columns are centred but not scaled.
    """
    profiles = profile_columns(
        train.select(*[_finite_or_null(n).alias(n) for n in names])
    )
    return [
        NumericFeature.from_profile(name, profile) for name, profile in profiles.items()
    ]


@dataclass(frozen=True)
class CategoricalFeature:
    """A categorical column's imputation value, level count and estimated broadcast size."""

    name: str
    mode: str | None = None
    level_count: int = 0
    level_bytes: int = 0

    def filled(self) -> Column:
        return F.coalesce(self.name, F.lit(self.mode))

    def nominal_level(self) -> Column:
        """Return the ``OneHotEncoder`` index. Unseen values map to an extra level that it drops."""
        metadata = {"ml_attr": {"type": "nominal", "num_vals": self.level_count + 1}}
        level = F.coalesce(f"{self.name}_index", F.lit(self.level_count))
        return level.alias(f"{self.name}_level", metadata=metadata)


@dataclass(frozen=True)
class Categories:
    """Fitted categorical features. ``levels`` indexes each feature's values in code point order."""

    features: list[CategoricalFeature]
    levels: DataFrame

    @classmethod
    def fit(cls, train: DataFrame) -> Categories:
        """Fit levels and modes in one pass over ``train``. Mode ties go to the smallest value."""
        counts = materialize(
            train.unpivot([], list(CATEGORICAL_FEATURES), "feature", "category")
            .filter(F.isnotnull("category"))
            .groupBy("feature", "category")
            .count(),
            "category-counts",
        )
        summaries = counts.groupBy(F.col("feature").alias("name")).agg(
            F.min_by("category", F.struct(-F.col("count"), "category")).alias("mode"),
            F.count("*").alias("level_count"),
            F.sum(F.octet_length("category") + _ROW_BYTES).alias("level_bytes"),
        )
        fitted = {
            row.name: CategoricalFeature(**row.asDict()) for row in summaries.collect()
        }
        features = [
            fitted.get(name, CategoricalFeature(name)) for name in CATEGORICAL_FEATURES
        ]
        indexed = with_window_measures(
            counts,
            ["feature"],
            ["category"],
            largest_group=max(feature.level_count for feature in features),
            hot_index=count_before(),
        )
        levels = indexed.select("feature", "category", F.col("hot_index").cast("int"))
        return cls(features, materialize(levels, "levels"))

    def one_hot_rows(self, df: DataFrame) -> DataFrame:
        """Return one row per encounter and feature with its one-hot index (null if unseen)."""
        feature_structs = [
            F.struct(
                F.lit(feature.name).alias("feature"),
                feature.filled().alias("category"),
                F.col(f"{feature.name}_index").alias("hot_index"),
                F.lit(feature.level_count).alias("level_count"),
            )
            for feature in self.features
        ]
        return self.with_hot_indexes(df).select(
            "encounter_id", F.inline(F.array(*feature_structs))
        )

    def with_hot_indexes(self, df: DataFrame) -> DataFrame:
        """Add each feature's one-hot index as ``<feature>_index`` (null for unseen values).

        Category values are heavily skewed, so a feature's levels are broadcast if they are known
        to be small. Otherwise the skewed join keys are salted.
        """
        indexed = df
        for feature in self.features:
            levels = self.levels.filter(F.col("feature") == feature.name).select(
                F.col("category").alias("_level"),
                F.col("hot_index").alias(f"{feature.name}_index"),
            )
            indexed = indexed.withColumn("_level", feature.filled())
            if feature.level_bytes <= MAX_BROADCAST_LEVEL_BYTES:
                indexed = indexed.join(F.broadcast(levels), "_level", "left")
            else:
                skewed_keys = SkewedKeys.find(
                    df.withColumn("_level", feature.filled()), "_level"
                )
                indexed = skewed_keys.join(
                    indexed, levels, "_level", "left", ["encounter_id"]
                )
        return indexed.drop("_level")


@dataclass(frozen=True)
class Preprocessor:
    """Builds the feature vector: scaled numeric features, then one-hot encoded categoricals."""

    numbers: list[NumericFeature]
    categories: Categories

    @classmethod
    def fit(
        cls, train: DataFrame, numeric_cols: Sequence[str] = NUMERIC_FEATURES
    ) -> Preprocessor:
        jobs = [
            partial(fit_numbers, train, numeric_cols),
            partial(Categories.fit, train),
        ]
        return cls(*run_concurrently(train.sparkSession, jobs))

    @classmethod
    def load(cls, folder: Location) -> Preprocessor:
        params = (folder / "features.json").read_json()
        levels = folder.spark.read.schema(_LEVELS_SCHEMA).parquet(
            (folder / "levels").path
        )
        numeric = [NumericFeature(**feature) for feature in params["numeric"]]
        categorical = [
            CategoricalFeature(**feature) for feature in params["categorical"]
        ]
        return cls(numeric, Categories(categorical, levels))

    def save(self, folder: Location) -> None:
        self.categories.levels.write.parquet((folder / "levels").path)
        (folder / "features.json").create_json(
            {
                "numeric": [asdict(feature) for feature in self.numbers],
                "categorical": [
                    asdict(feature) for feature in self.categories.features
                ],
            }
        )

    @property
    def positions(self) -> dict[str, range]:
        """The vector positions that each feature occupies."""
        widths = {feature.name: 1 for feature in self.numbers}
        widths |= {
            feature.name: feature.level_count for feature in self.categories.features
        }
        positions, start = {}, 0
        for name, width in widths.items():
            positions[name] = range(start, start + width)
            start += width
        return positions

    def slots(self) -> DataFrame:
        """Map each vector ``position`` to its ``feature`` and, if one-hot encoded, ``category``."""
        levels = self.categories.levels
        offsets = [(name, span.start) for name, span in self.positions.items() if span]
        return (
            create_small_dataframe(
                levels.sparkSession, offsets, "feature string, start int"
            )
            .join(levels, "feature", "left")
            .withColumn("position", F.col("start") + F.coalesce("hot_index", F.lit(0)))
            .select("position", "feature", "category")
        )

    def with_vector_parts(self, df: DataFrame) -> DataFrame:
        """Add the vector components ``numeric_values``, ``hot_positions`` and ``vector_size``."""
        positions = self.positions
        one_hot = [
            F.col(f"{name}_index") + positions[name].start
            for name in CATEGORICAL_FEATURES
        ]
        return self.categories.with_hot_indexes(df).select(
            *df.columns,
            F.array(*[feature.scaled() for feature in self.numbers]).alias(
                "numeric_values"
            ),
            F.array_compact(F.array(*one_hot)).alias("hot_positions"),
            F.lit(sum(map(len, positions.values()))).alias("vector_size"),
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column expected by Spark ML estimators."""
        scaled = {
            f"{feature.name}_scaled": feature.scaled() for feature in self.numbers
        }
        levels = {
            f"{feature.name}_level": feature.nominal_level()
            for feature in self.categories.features
            if feature.level_count
        }
        one_hot_cols = [f"{name}_slots" for name in levels]
        prepared = self.categories.with_hot_indexes(df).withColumns(scaled)
        prepared = prepared.select("*", *levels.values())
        encoder = OneHotEncoder(
            inputCols=list(levels), outputCols=one_hot_cols, dropLast=True
        )
        assembler = VectorAssembler(
            inputCols=[*scaled, *one_hot_cols], outputCol="features"
        )
        encoded = encoder.fit(prepared).transform(prepared)
        return assembler.transform(encoded).select(*df.columns, "features")


def _finite_or_null(name: str) -> Column:
    """Cast to double, treating non-finite values (e.g. a reading entered as ``1e999``) as null."""
    return F.expr(f"case when abs({name}) < double('infinity') then double({name}) end")
