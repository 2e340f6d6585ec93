"""The shared front of every job: landing tables to cleaned results and the feature table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from paddock.operators import cleaning, features, splits
from paddock.plans import feature_store
from paddock.sources import landing
from paddock.session import ensure_checkpoint_dir
from paddock.sources.tables import Tables


class RaceData:
    """Lazily built frames of one landing folder; each property is a lazy DataFrame plan.

    Frames named in `reuse` are checkpointed to the shared checkpoint folder the first time
    they are used, so a job that reads them from several branches computes them once and a
    lost executor does not recompute their lineage. With `stored`, the cleaned results and
    the feature tables are read from a folder written by `paddock.plans.runs` instead of
    being rebuilt from the landing tables, which is how reports should run at scale.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        reuse: frozenset[str] | set[str] = frozenset(),
        stored: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.reuse = frozenset(reuse)
        self.tables = Tables(spark, root)
        self.stored = stored

    def _stored(self, name: str, columns: tuple[str, ...]) -> DataFrame | None:
        """A table written by `paddock.plans.runs` under `stored`, if one was given."""
        if self.stored is None:
            return None
        table = self.spark.read.parquet(f"{self.stored}/{name}")
        if "version" in table.columns:  # kept up to date by `paddock.plans.feature_store`
            table = feature_store.latest_version(table)
        return table.select(*columns)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if name not in self.reuse:
            return df
        ensure_checkpoint_dir(self.spark)
        return df.checkpoint(eager=True)

    @cached_property
    def raw_results(self) -> DataFrame:
        t = self.tables
        return landing.collect_results(t.race_results, t.event_schedule, t.session_loads)

    @cached_property
    def qualifying(self) -> DataFrame:
        return self._keep(landing.collect_qualifying(self.tables.session_laps, self.tables.session_loads), "qualifying")

    @cached_property
    def weather(self) -> DataFrame:
        return self._keep(landing.collect_weather(self.tables.weather_samples, self.tables.session_loads), "weather")

    @cached_property
    def cleaned(self) -> DataFrame:
        stored = self._stored("cleaned_results", cleaning.CLEAN_COLUMNS)
        if stored is not None:
            return stored
        return self._keep(cleaning.clean_results(self.raw_results), "cleaned")

    @cached_property
    def features(self) -> DataFrame:
        stored = self._stored("features", features.FEATURE_COLUMNS)
        if stored is not None:
            return stored
        return self._keep(features.feature_table(self.cleaned, self.qualifying, self.weather), "features")

    @cached_property
    def strict_features(self) -> DataFrame:
        stored = self._stored("strict_features", features.FEATURE_COLUMNS)
        if stored is not None:
            return stored
        return self._keep(features.strict_feature_table(self.cleaned, self.qualifying, self.weather), "strict_features")

    @cached_property
    def extended(self) -> DataFrame:
        return features.extended_features(self.features)

    @cached_property
    def strict_extended(self) -> DataFrame:
        return features.strict_extended_features(self.features)

    @cached_property
    def training(self) -> DataFrame:
        return self._keep(splits.training_frame(self.features), "training")

    @cached_property
    def twelve(self) -> DataFrame:
        return self._keep(splits.twelve_feature_frame(self.training, self.extended), "twelve")
