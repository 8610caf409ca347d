"""Z-score standardisation, which puts recency, frequency and monetary value on a common scale."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import explode_records
from tillroll.operators.customers import MEASURES, compute_rfm
from tillroll.sources.scratch import materialize

SCALED_MEASURES = tuple(f"{name}_scaled" for name in MEASURES)


def compute_feature_statistics(
    df: DataFrame, features: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute each feature's non-null count (``customers``), ``mean`` and sample ``std_dev``.

    NaN is treated as null so that one bad price cannot invalidate every customer's z-score.
    """

    def build_stats_struct(name: str) -> Column:
        value = F.nanvl(F.col(name).cast("double"), F.lit(None))
        # Rounding error from merging partial means can give a constant feature nonzero variance.
        is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
        return F.struct(
            F.count(value).alias("customers"),
            F.avg(value).alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.stddev_samp(value)).alias("std_dev"),
        )

    wide_df = df.agg(*(build_stats_struct(name).alias(name) for name in features))
    long_df = wide_df.select(
        explode_records(
            {"feature": name, "statistics": F.col(name)} for name in features
        )
    )
    return long_df.select("feature", "statistics.*")


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation used to standardise each feature."""

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    @classmethod
    def from_statistics(cls, statistics: DataFrame) -> "Scaling":
        """Build from the small output of ``compute_feature_statistics``, fresh or persisted."""
        rows = statistics.collect()
        return cls(
            {r.feature: r.mean for r in rows}, {r.feature: r.std_dev for r in rows}
        )

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = MEASURES) -> "Scaling":
        """Fit a scaling that gives each feature of ``df`` zero mean and unit variance."""
        return cls.from_statistics(compute_feature_statistics(df, features))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_scaled``: null for null input, and 0 if the fit found no variance."""
        features = sorted(self.means, key=df.columns.index)
        return df.withColumns(
            {f"{name}_scaled": self._score(name) for name in features}
        )

    def _score(self, name: str) -> Column:
        if self.deviations[name]:
            return (F.col(name) - float(self.means[name])) / float(
                self.deviations[name]
            )
        return F.when(F.col(name).isNotNull(), 0.0)


def scaled_customers(silver: DataFrame) -> DataFrame:
    """Build the gold customer table, with RFM measures and their z-scores as flat columns."""
    rfm = materialize(compute_rfm(silver))
    return Scaling.fit(rfm).apply(rfm)
