"""Access to the input tables in a data directory and the derived DataFrames shared by many jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.bias import DEFAULT_PENALTY, BiasModel, fit_bias_model
from halfstar.models.factors import FactorModel, fit_factor_model
from halfstar.operators.features import build_catalogue, enrich_ratings
from halfstar.operators.lookup import Lookup
from halfstar.operators.splits import Split, three_way_split
from halfstar.sources.files import compute_listing_fingerprint
from halfstar.sources.published import OutputFolder, PublishedTable
from halfstar.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

# Source tables used to fit the additive bias model.
MODEL_TABLES = ("ratings", "movies", "year_overrides")
SUBSETS = ("all", "development", "train")


@dataclass(frozen=True)
class Inputs:
    """Input tables for a job, with an optional cache of splits and models in the output folder ``store_dir``.

    Splits and models are expensive to compute, so jobs can share them. Each records a fingerprint of its source files
    in its ``inputs`` metadata and is reused only while that fingerprint matches. On a cache miss the job computes its
    own, and persists it only if ``may_publish`` is set.
    """

    spark: SparkSession
    data_dir: str
    store_dir: str | None = None
    may_publish: bool = False

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def feed(self) -> DataFrame:
        """The raw rating feed. It has the same keys as :attr:`events` and can be counted without a shuffle."""
        return self.table("rating_feed")

    @cached_property
    def events(self) -> DataFrame:
        """The deduplicated rating feed. Redelivered events are identical once ``received_ts`` is dropped."""
        return self.feed.drop("received_ts").distinct()

    @cached_property
    def catalogue(self) -> DataFrame:
        """The movies with release year overrides applied."""
        return build_catalogue(self.movies, self.table("year_overrides"))

    @cached_property
    def ages(self) -> DataFrame:
        return self.catalogue.select("item_id", "item_age")

    @cached_property
    def titles(self) -> Lookup:
        return Lookup(self.movies.select("item_id", "title"), "item_id")

    @cached_property
    def descriptions(self) -> Lookup:
        """A lookup of the movie attributes required by :func:`~halfstar.operators.features.enrich_ratings`."""
        return self.item_lookup("title", "genres", "release_year")

    @cached_property
    def prepared(self) -> DataFrame:
        """The rating history enriched with titles, genres and year features."""
        return enrich_ratings(self.ratings, self.descriptions)

    def item_lookup(self, *columns: str) -> Lookup:
        """Return a lookup of the given catalogue columns, for joining to ratings on ``item_id``."""
        return Lookup.of(self.catalogue.select("item_id", *columns), "item_id")

    def split(self, *extra_cols: str) -> Split:
        """Return a train/test/validation split of the history with at least the ids, rating and ``extra_cols``.

        Reuses an up-to-date stored split regardless of its seed; otherwise computes the default split.
        """
        if table := self._stored("split", "ratings"):
            return Split.from_labels(table.read())
        if not (self.store_dir and self.may_publish):
            return three_way_split(
                self.ratings.select(
                    "rating_id", "user_id", "item_id", "rating", *extra_cols
                )
            )
        input_fingerprint = self.fingerprint("ratings")
        labelled_df = three_way_split(self.ratings).rows
        return Split.from_labels(
            self._store.table("split").replace(
                labelled_df, ["split"], inputs=input_fingerprint
            )
        )

    def subset(self, name: str, *extra_cols: str) -> DataFrame:
        """Return the full history ('all'), or its 'development' or 'train' set to avoid leaking held-out rows."""
        if name not in SUBSETS:
            raise ValueError(f"subset must be one of {SUBSETS}, not {name!r}")
        return self.ratings if name == "all" else getattr(self.split(*extra_cols), name)

    def fit_history(self, penalty: float = DEFAULT_PENALTY) -> BiasModel:
        """Fit the item, user and age bias model on the full history."""
        return fit_bias_model(self.ratings, self.ages, penalty=penalty)

    def model(self) -> BiasModel:
        """Load the latest stored ``model``, or fit one on the full history, reusing the penalty of any stale model."""
        return self._shared_model("model", MODEL_TABLES, self.fit_history)

    def factor_model(self) -> FactorModel:
        """Load the latest stored ``factor_model``, or fit one on the full history."""

        def fit(penalty: float) -> BiasModel:
            return fit_factor_model(self.ratings, penalty=penalty).bias

        return FactorModel(self._shared_model("factor_model", ("ratings",), fit))

    def fingerprint(self, *table_names: str) -> str:
        """Return a fingerprint that changes whenever any file in the given tables changes."""
        return compute_listing_fingerprint(
            self.spark, *(table_path(self.data_dir, name) for name in table_names)
        )

    @property
    def _store(self) -> OutputFolder:
        return OutputFolder(self.spark, self.store_dir)

    def _stored(self, name: str, *source_tables: str) -> PublishedTable | None:
        """Return the stored table, or None if it is missing or its source tables have changed."""
        if not (self.store_dir and (table := self._store.table(name)).exists()):
            return None
        if table.note("inputs") != self.fingerprint(*source_tables):
            logger.warning(
                "%s is not used, because it was made from other input files", table.path
            )
            return None
        return table

    def _shared_model(
        self,
        name: str,
        source_tables: tuple[str, ...],
        fit: Callable[[float], BiasModel],
    ) -> BiasModel:
        if stored_table := self._stored(name, *source_tables):
            return BiasModel.load(stored_table)
        if not self.store_dir:
            return fit(DEFAULT_PENALTY)
        table = self._store.table(name)
        input_fingerprint = self.fingerprint(*source_tables)
        model = fit(table.note("penalty", DEFAULT_PENALTY))
        return (
            model.save(table, inputs=input_fingerprint) if self.may_publish else model
        )
