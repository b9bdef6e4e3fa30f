"""Boosted-tree model queries: training, validation, bias, scores, raw forecasts and the end-to-end job."""

from __future__ import annotations

import dataclasses
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions import forecast_id
from panelcast.operators import forecast as fc
from panelcast.operators import boosting, metrics
from panelcast.plans.forecasting import hybrid_forecasts
from panelcast.plans.run import PanelRun
from panelcast.sources import CsvInputs, write_submission


class ModelRun(PanelRun):
    """A run that fits the model once on training rows and scores with the stored, reloaded copy."""

    @cached_property
    def model_table(self) -> DataFrame:
        """The fitted model, stored as one row per tree node."""
        return self.store.write(boosting.fit(self.split_rows("train"), self.cfg).to_table(self.spark), "model")

    @cached_property
    def model(self) -> boosting.BoostedTrees:
        return boosting.BoostedTrees.from_table(self.model_table)

    @cached_property
    def validation(self) -> DataFrame:
        """(county, week_start, price, lag_1, prediction) for every validation row."""
        rows = self.split_rows("valid")
        return self.store.write(
            self.model.predict(rows, ("county", "week_start", "price", "lag_1")), "model_validation"
        )

    @cached_property
    def bias(self) -> DataFrame:
        med = metrics.median_residual(self.validation, F.col("price") - F.col("prediction"))
        return metrics.bias_per_region(self.counties, med)

    @cached_property
    def forecast_predictions(self) -> DataFrame:
        """Forecast grid rows of regions with enough history, scored with aux_feature as aux_smooth."""
        g = self.forecast_grid.where(F.col("n_rows") >= self.cfg.min_history)
        rows = g.withColumn("aux_smooth", F.col("aux_feature"))
        return self.model.predict(rows, ("county", "list_order", "forecast_date"))


def model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the model; report how often each feature splits and its share of all split gain."""
    splits = ModelRun.open(spark, data_dir).model_table.where("feature is not null")
    name = F.concat_ws("=", "feature", "region").alias("feature")
    gains = splits.groupBy(name).agg(F.count("*").alias("splits"), F.sum("gain").alias("gain"))
    return gains.join(splits.agg(F.sum("gain").alias("all_gain")), how="cross").select("feature", "splits", (F.col("gain") / F.col("all_gain")).alias("importance"))


def model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the model fitted on training rows only."""
    return ModelRun.open(spark, data_dir).validation.select("county", "week_start", "price", "prediction")


def model_residual_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-region median validation error of the model, the correction added to the hybrid forecast."""
    return ModelRun.open(spark, data_dir).bias


def holdout_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition metric of the model on validation rows, per region and overall, beside the previous-price baseline."""
    v = ModelRun.open(spark, data_dir).validation
    e = F.col("price") - F.col("prediction")
    b = F.col("price") - F.col("lag_1")
    base_mae, base_rmse = F.avg(F.abs(b)), F.sqrt(F.avg(b * b))
    return v.groupingSets([["county"], []], "county").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.abs(e)) * 0.5 + F.sqrt(F.avg(e * e)) * 0.5).alias("score"),
        (base_mae * 0.5 + base_rmse * 0.5).alias("baseline_score"),
    )


def model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw model predictions per listed region with history and forecast date, before blending."""
    p = ModelRun.open(spark, data_dir).forecast_predictions
    return p.select(forecast_id("county", "forecast_date").alias("ID"), "county", "forecast_date", "prediction")


def publish_forecast(run: ModelRun, output: str | None = None) -> DataFrame:
    """(ID, Target_RMSE, Target_MAE) of the hybrid forecast, also written as a headed CSV in date and list order."""
    grid = run.forecast_grid.join(run.forecast_predictions.select("county", "forecast_date", "prediction"), ["county", "forecast_date"], "left")
    out = hybrid_forecasts(run, "prediction", run.bias, grid)
    submission = out.select(*fc.submission_columns(out, cfg=run.cfg), "list_order")
    stored = run.store.write(submission, "forecast_rows")
    ordered = stored.orderBy("forecast_date", "list_order").select("ID", "Target_RMSE", "Target_MAE")
    write_submission(ordered, output or f"{run.store.root}/submission")
    return ordered


def forecast_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Raw feeds to the hybrid model-and-momentum forecast, written as a headed CSV submission.

    The CSV goes to ``output``, or into the run's own folder when no path is given.
    """
    return publish_forecast(ModelRun.open(spark, data_dir), output)


def csv_forecast_job(
    spark: SparkSession, data_dir: str, target_csv: str | list[str], delivery_csvs: list[tuple[int, str]], aux_csv: str | list[str], output: str
) -> DataFrame:
    """The hybrid forecast from headed CSV files of both price feeds, written as a headed CSV to ``output``.

    Every file is bound by its own header. ``delivery_csvs`` holds (delivery number, path) pairs, of which
    absent ones are skipped. Regions, coordinates and dates come from the tables of ``data_dir``.
    """
    return publish_forecast(ModelRun(spark, CsvInputs(spark, data_dir, target_csv, delivery_csvs, aux_csv)), output)


def histogram_boosting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted trees, one row per split or leaf."""
    return ModelRun.open(spark, data_dir).model_table.where("tree >= 0")


TUNED_RATES = (0.03, 0.1, 0.3)
TUNED_DEPTHS = (2, 3, 4)
TUNED_TREES = (40, 80, 160)


def tuned_models(run: ModelRun, tree_counts: tuple[int, ...] = TUNED_TREES) -> DataFrame:
    """Scores on held-out weeks for every combination of learning rate, depth and number of trees.

    The fits share all passes over the training rows, and the longest ones contain the shorter ones.
    """
    settings = {f"{rate}/{depth}": dataclasses.replace(run.cfg, learning_rate=rate, max_depth=depth, trees=max(tree_counts)) for rate in TUNED_RATES for depth in TUNED_DEPTHS}
    fitted = {name: model for (_, name), model in boosting.fit_each(run.split_rows("train"), settings).items()}
    models = {f"{name}/{trees}": boosting.BoostedTrees(model.baseline, model.trees[:trees]) for name, model in fitted.items() for trees in tree_counts}
    named = [(f"{rate}/{depth}/{trees}", rate, depth, trees) for rate in TUNED_RATES for depth in TUNED_DEPTHS for trees in tree_counts]
    candidates = run.spark.createDataFrame(named, "candidate string, learning_rate double, max_depth int, trees int")

    rows = run.features.where("split in ('train', 'valid')").withColumn("candidate", F.explode(F.array(*(F.lit(name) for name, *_ in named))))
    scored = boosting.predict_each(models, rows, ("candidate", "split", "price", "weight"), F.col("candidate"))
    e = F.col("price") - F.col("prediction")
    valid, train = F.when(F.col("split") == "valid", e), F.when(F.col("split") == "train", e)
    stats = scored.groupBy("candidate").agg(
        *metrics.score_columns(valid),
        F.sqrt(F.sum(F.col("weight") * train * train) / F.sum(F.when(train.isNotNull(), F.col("weight")))).alias("train_rmse"),
    )
    order = Window.orderBy(F.col("score").asc_nulls_last(), "trees", "max_depth", "learning_rate")
    found = candidates.join(stats, "candidate", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
    best = (F.row_number().over(order) == 1) & (F.col("n") > 0)
    return found.select("learning_rate", "max_depth", "trees", "n", "mae", "rmse", "score", "train_rmse", best.alias("best"))


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """With which learning rate, depth and number of trees the model forecasts held-out weeks best."""
    return tuned_models(ModelRun.open(spark, data_dir))
