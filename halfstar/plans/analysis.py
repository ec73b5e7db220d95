"""End-to-end analysis pipeline, from zip exports to a validated model."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.models.bias import DEFAULT_PENALTY, BiasModel, fit_bias_model
from halfstar.models.metrics import compare_nested_models, compute_validation_metrics
from halfstar.models.tuning import sweep_penalty
from halfstar.operators.features import (
    PREPARED_COLUMNS,
    audit_release_years,
    build_catalogue,
    enrich_ratings,
)
from halfstar.operators.lookup import Lookup
from halfstar.operators.profile import find_incomplete_rows
from halfstar.operators.quality import profile_splits
from halfstar.operators.relational import union_with_label
from halfstar.operators.splits import Split, three_way_split
from halfstar.plans.screening import screen_ages, screen_years
from halfstar.runtime import run_concurrently
from halfstar.sources.archives import (
    ArchiveLayout,
    UnpackedArchives,
    read_archives,
    unpack_archives,
)
from halfstar.sources.files import compute_listing_fingerprint
from halfstar.sources.published import OutputFolder
from halfstar.sources.tables import read_overrides

# The exports are a separate dataset from the input tables, so prefix their split and model to avoid name collisions.
TABLE_PREFIX = "archive_"


def analyse_archive_folder(
    spark: SparkSession,
    folder: str,
    overrides_path: str,
    output_dir: str | None = None,
    penalty: float = DEFAULT_PENALTY,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Load one zip export or a folder of them, check, split and screen the ratings, and tune and validate the model.

    Publishes the tables of :func:`screen_archive_folder`, plus ``year_audit``, ``data_checks``, ``model_comparison``,
    ``tuning_curve``, ``model`` and ``validation``. Returns the single-row ``validation`` table.
    """
    pipeline = _ArchivePipeline(spark, folder, overrides_path, output_dir, layout)
    split, ages_df = pipeline.split, pipeline.ages

    def compare_models() -> DataFrame:
        return compare_nested_models(
            fit_bias_model(split.train, ages_df, penalty=0), split.test
        )

    def run_data_checks() -> DataFrame:
        subsets = (split.development, split.validation)
        return profile_splits(
            split, *(find_incomplete_rows(df, PREPARED_COLUMNS) for df in subsets)
        )

    validation_df, *_ = run_concurrently(
        spark,
        [
            partial(pipeline.validate, penalty),
            pipeline.screen,
            partial(
                pipeline.stage,
                "tuning_curve",
                lambda: sweep_penalty(split.train, split.test, ages_df),
            ),
            partial(pipeline.stage, "model_comparison", compare_models),
            partial(pipeline.stage, "data_checks", run_data_checks),
            partial(
                pipeline.stage,
                "year_audit",
                lambda: audit_release_years(split.rows, pipeline.catalogue),
            ),
        ],
    )
    return validation_df


def screen_archive_folder(
    spark: SparkSession,
    folder: str,
    overrides_path: str,
    output_dir: str | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Load one zip export or a folder of them, split the ratings, and screen rating year and movie age as predictors.

    Corrupt files are listed in ``unreadable_archives``. All other tables are prefixed with ``archive_``: ``rejects``,
    ``catalogue``, ``prepared``, ``split``, the curves, regression and histograms of the two screening jobs, and the
    result, ``screening``. Stages are tagged with a fingerprint of the input files, so a rerun skips completed stages.
    """
    return _ArchivePipeline(spark, folder, overrides_path, output_dir, layout).screen()


class _ArchivePipeline:
    """Resumable pipeline that loads and splits the exports on construction and exposes the downstream stages."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: str,
        output_dir: str | None,
        layout: ArchiveLayout,
    ):
        self.output = OutputFolder(spark, output_dir, TABLE_PREFIX)
        self.run = f"{compute_listing_fingerprint(spark, folder, overrides)} {layout}"

        @cache
        def get_archives() -> UnpackedArchives:
            return unpack_archives(read_archives(spark, folder, layout), layout)

        def prepare_ratings() -> DataFrame:
            ratings_df = get_archives().ratings.withColumn(
                "rating_id", F.concat_ws("-", "archive_id", "line_no")
            )
            item_lookup = Lookup(
                self.catalogue.select("item_id", "title", "genres", "release_year"),
                "item_id",
            )
            return enrich_ratings(ratings_df.drop("archive_id", "line_no"), item_lookup)

        overrides_df = read_overrides(spark, overrides)
        self.catalogue = self.stage(
            "catalogue", lambda: build_catalogue(get_archives().movies, overrides_df)
        )
        self.ages = self.catalogue.select("item_id", "item_age")
        unreadable_table = OutputFolder(spark, self.output.path).table(
            "unreadable_archives"
        )
        unreadable_table.resume(self.run, lambda: get_archives().unreadable)
        self.stage("rejects", lambda: get_archives().rejected_lines)
        prepared_df = self.stage("prepared", prepare_ratings)
        self.split = Split.from_labels(
            self.stage("split", lambda: three_way_split(prepared_df).rows, "split")
        )

    def stage(
        self, name: str, build: Callable[[], DataFrame], *partition_by: str
    ) -> DataFrame:
        return self.output.table(name).resume(self.run, build, partition_by)

    def screen(self) -> DataFrame:
        def screen_rating_year() -> DataFrame:
            years_df = screen_years(self.split, self.output).drop("n_train")
            return years_df.selectExpr(
                "*", "double(NULL) AS r_squared", "double(NULL) AS correlation"
            )

        def screen_predictors() -> DataFrame:
            tasks = {
                "year_rated": screen_rating_year,
                "item_age": partial(screen_ages, self.split, self.ages, self.output),
            }
            columns = (
                "key_value",
                "n",
                "mean_rating",
                "effect",
                "r_squared",
                "correlation",
            )
            result_dfs = (
                df.toDF(*columns)
                for df in run_concurrently(self.output.spark, tasks.values())
            )
            return union_with_label("predictor", dict(zip(tasks, result_dfs)))

        return self.stage("screening", screen_predictors)

    def validate(self, penalty: float) -> DataFrame:
        run_id = f"{self.run} {penalty}"
        model_table = self.output.table("model")
        if model_table.note("run") != run_id:
            fit_bias_model(self.split.train, self.ages, penalty=penalty).save(
                model_table, run=run_id
            )

        def evaluate_model() -> DataFrame:
            split_counts = dict(self.split.rows.groupBy("split").count().collect())
            count_exprs = (
                f"{split_counts.get(name, 0)}L AS n_{name}"
                for name in ("train", "test", "validation")
            )
            metrics_df = compute_validation_metrics(
                BiasModel.load(model_table), self.split.validation
            )
            return metrics_df.selectExpr(*count_exprs, "mu", "n_scored", "rmse")

        return self.output.table("validation").resume(run_id, evaluate_model)
