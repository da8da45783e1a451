"""Model-tracking tables: typed run settings, metric history, checkpoint choice, registry.

The tracking store keeps runs, stepped metrics, registered versions and alias
events as ordinary append-only tables.  Everything here is a grouped
aggregate or a small join keyed by run or model name; the early-stopping
replay is a per-run ``aggregate`` over that run's loss curve, which is
bounded by its epoch count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.replies import decimal_value
from panelcast.functions.text import model_name, norm_symbol

INT_PARAMS = ["input_size", "output_size", "projection_size", "hidden_size", "num_layers", "seq_len", "num_epochs"]
FLOAT_PARAMS = ["lr", "weight_decay"]
TEXT_PARAMS = ["model", "data_period", "scaler"]

_LIST = r"""^\[\s*(('[^']*'|"[^"]*")(\s*,\s*('[^']*'|"[^"]*"))*)?\s*\]$"""
_ITEM = r"""'[^']*'|"[^"]*\""""


def name_list(text: Column) -> Column:
    """A bracketed list of quoted names, e.g. ``['open', "high"]``, as an array; null if malformed."""
    items = F.regexp_extract_all(text, F.lit(_ITEM), 0)
    names = F.transform(items, lambda s: s.substr(F.lit(2), F.length(s) - 2))
    return F.when(text.rlike(_LIST), names)


def recover_params(runs: DataFrame) -> DataFrame:
    """Typed settings of every run with a non-empty params map."""
    p = F.col("params")
    return runs.filter(F.size("params") > 0).select(
        "run_id",
        norm_symbol(F.col("tags")["stock"]).alias("symbol"),
        p["model"].alias("model"),
        *[F.trim(p[k]).try_cast("int").alias(k) for k in INT_PARAMS],
        *[decimal_value(p[k]).alias(k) for k in FLOAT_PARAMS],
        name_list(p["feature_columns"]).alias("feature_columns"),
        name_list(p["target_columns"]).alias("target_columns"),
        p["data_period"].alias("data_period"),
        p["scaler"].alias("scaler"),
        F.try_to_date(p["start_date"], "yyyy-MM-dd").alias("start_date"),
        F.try_to_date(p["end_date"], "yyyy-MM-dd").alias("end_date"),
    )


def metric_history(metrics: DataFrame) -> DataFrame:
    """One value per (run, key, step): the last logged (ties by the greatest value, NaN highest)."""
    return metrics.groupBy("run_id", "key", "step").agg(
        F.max(F.struct("logged_at", "value")).alias("last"),
        F.count(F.lit(1)).alias("times_logged"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at"),
    ).select("run_id", "key", "step", F.col("last.value").alias("value"),
             F.col("times_logged").cast("bigint").alias("times_logged"), "first_logged_at", "last_logged_at")


def _ieee_greater(x: Column, y: Column) -> Column:
    """x > y with IEEE semantics: any comparison with NaN is false."""
    return ~F.isnan(x) & ~F.isnan(y) & (x > y)


def loss_curves(history: DataFrame, params: DataFrame, delta: float = 0.001) -> DataFrame:
    """Per run: the monitored loss series, the early-stopping replay and the chosen epoch.

    The monitored series is ``val_loss`` when the run logged one at step 1 or
    later, else ``train_loss``.  Patience is ``num_epochs // 10`` (10 when
    unknown).  An epoch is stale when its loss exceeds ``best * (1 - delta)``;
    otherwise it becomes ``best`` and resets the count.  Training stops at the
    first stale epoch that brings the count to the patience.  The best epoch is
    the lowest loss up to the stop, NaN ignored, earliest on ties.
    """
    epochs = history.filter((F.col("step") >= 1) & F.col("key").isin("val_loss", "train_loss"))
    per_run = epochs.groupBy("run_id").agg(
        F.max(F.when(F.col("key") == "val_loss", 1).otherwise(0)).alias("has_val"),
        F.collect_list(F.struct("key", "step", "value")).alias("points"))
    monitored = F.when(F.col("has_val") == 1, F.lit("val_loss")).otherwise(F.lit("train_loss"))
    series = per_run.select(
        "run_id", monitored.alias("monitored"),
        F.array_sort(F.transform(F.filter("points", lambda e: e["key"] == monitored),
                                 lambda e: F.struct(e["step"].alias("step"), e["value"].alias("value")))).alias("series"))
    with_patience = series.join(params.select("run_id", "num_epochs"), "run_id", "left").withColumn(
        "patience", F.coalesce(F.floor(F.col("num_epochs") / 10).cast("int"), F.lit(10)))

    init = F.struct(F.lit(None).cast("double").alias("best"), F.lit(0).alias("count"),
                    F.lit(None).cast("bigint").alias("stop"), F.lit(False).alias("started"))

    def step(acc: Column, e: Column) -> Column:
        stale = acc["started"] & _ieee_greater(e["value"], acc["best"] * (1 - delta))
        count = F.when(stale, acc["count"] + 1).otherwise(F.lit(0))
        return F.when(acc["stop"].isNotNull(), acc).otherwise(F.struct(
            F.when(stale, acc["best"]).otherwise(e["value"]).alias("best"),
            count.alias("count"),
            F.when(stale & (count >= F.col("patience")), e["step"]).cast("bigint").alias("stop"),
            F.lit(True).alias("started")))

    replay = with_patience.withColumn("stop_step", F.aggregate("series", init, step)["stop"])
    kept = F.filter("series", lambda e: (F.col("stop_step").isNull() | (e["step"] <= F.col("stop_step")))
                    & ~F.isnan(e["value"]))
    best = F.array_min(F.transform(kept, lambda e: F.struct(e["value"].alias("value"), e["step"].alias("step"))))
    return replay.select("run_id", "monitored", "patience", "stop_step",
                         F.size("series").cast("bigint").alias("epochs_logged"),
                         best["step"].alias("best_step"))


def early_stop_epochs(curves: DataFrame) -> DataFrame:
    return curves.select("run_id", "monitored", "patience", "stop_step", "epochs_logged")


def best_epochs(curves: DataFrame, history: DataFrame) -> DataFrame:
    """Every metric a run logged at its best epoch, renamed with a ``final_`` prefix."""
    chosen = curves.filter(F.col("best_step").isNotNull()).select("run_id", "best_step")
    at_best = history.filter(~F.col("key").startswith("final_")).join(
        chosen, (history["run_id"] == chosen["run_id"]) & (history["step"] == chosen["best_step"]))
    return at_best.select(history["run_id"], F.concat(F.lit("final_"), F.col("key")).alias("key"),
                          F.col("best_step").cast("bigint").alias("best_step"), "value")


def leaderboard(runs: DataFrame, params: DataFrame, best: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` finished candidate runs per symbol by best validation loss (run_id breaks ties)."""
    candidates = runs.filter((F.col("tags")["run_type"] == "candidate") & (F.col("status") == "FINISHED")).select("run_id")
    losses = best.filter(F.col("key") == "final_val_loss").select("run_id", F.col("value").alias("val_loss"))
    ranked = (candidates.join(losses, "run_id").join(params, "run_id")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("symbol").orderBy(F.col("val_loss").asc(), F.col("run_id").asc()))))
    return ranked.filter(F.col("rank") <= n).select(
        "symbol", F.col("rank").cast("int"), "run_id", "val_loss", "seq_len", "hidden_size", "num_layers", "lr",
        "weight_decay", "feature_columns")


def nominate(runs: DataFrame, params: DataFrame, best: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each finished retrain run with the deployed model's evaluation on the same data period.

    Nominate only when the new first-target test loss is strictly lower; with
    no evaluation or no old loss, nominate whenever the new loss is known.
    """
    retrains = (runs.filter((F.col("tags")["run_type"] == "retrain") & (F.col("status") == "FINISHED"))
                .select("run_id").join(params, "run_id")
                .select("run_id", "symbol", F.col("target_columns")[0].alias("target"), "data_period"))
    metric_key = F.concat(F.lit("final_"), F.col("target"), F.lit("_test_loss"))
    new_losses = best.select("run_id", F.col("key").alias("metric"), F.col("value").alias("new_loss"))
    new = (retrains.withColumn("metric", metric_key)
           .join(new_losses, ["run_id", "metric"], "left").drop("metric"))

    evals = runs.filter(F.col("tags")["evaluation_type"] == "post_deployment_test").select(
        F.col("run_id").alias("eval_run"),
        norm_symbol(F.col("tags")["stock"]).alias("symbol"),
        F.col("tags")["data_version"].alias("data_period"),
        F.col("tags")["evaluated_version"].try_cast("int").alias("old_version"),
        "start_time")
    latest_eval = (evals.groupBy("symbol", "data_period")
                   .agg(F.max(F.struct("start_time", "eval_run", "old_version")).alias("e"))
                   .select("symbol", "data_period", F.col("e.eval_run").alias("eval_run"),
                           F.col("e.old_version").alias("old_version")))
    matched = new.join(latest_eval, ["symbol", "data_period"], "left")
    old_metric = (history.groupBy("run_id", "key").agg(F.min_by("value", "step").alias("old_loss"))
                  .withColumnRenamed("run_id", "eval_run").withColumnRenamed("key", "old_key"))
    scored = matched.withColumn("old_key", metric_key).join(old_metric, ["eval_run", "old_key"], "left")
    nominated = F.when(F.col("old_loss").isNotNull(), F.coalesce(F.col("new_loss") < F.col("old_loss"), F.lit(False))) \
        .otherwise(F.col("new_loss").isNotNull())
    return scored.select("run_id", "symbol", "target", "new_loss", "old_loss", "old_version",
                         nominated.alias("nominated"))


def register(nominations: DataFrame, runs: DataFrame, versions: DataFrame) -> DataFrame:
    """New registry versions for nominated runs not yet registered; each also moves the champion alias."""
    fresh = (nominations.filter("nominated").select("run_id", "symbol")
             .join(versions.select("run_id"), "run_id", "left_anti")
             .join(runs.select("run_id", "start_time"), "run_id")
             .withColumn("name", model_name("symbol")))
    current = versions.groupBy("name").agg(F.max("version").alias("v"))
    order = Window.partitionBy("name").orderBy("start_time", "run_id")
    return (fresh.join(current, "name", "left")
            .select("name", (F.coalesce("v", F.lit(0)) + F.row_number().over(order)).cast("int").alias("version"),
                    "run_id", F.lit("None").alias("stage"), F.lit("champion").alias("alias")))


def promote(versions: DataFrame, aliases: DataFrame, params: DataFrame) -> DataFrame:
    """Champions to put into production: named after the last production move, registered, and not deployed yet."""
    event = F.struct("set_at", "event_seq", "version")
    last = aliases.groupBy("name").agg(*[
        F.max(F.when(F.lower(F.trim("alias")) == alias, event)).alias(alias) for alias in ("champion", "production")])
    newer = last.filter(F.col("champion").isNotNull() & (F.col("production").isNull() | (
        F.struct("champion.set_at", "champion.event_seq") > F.struct("production.set_at", "production.event_seq"))))
    deployed = resolve(versions, aliases, params).select("name", F.col("version").alias("previous_version"))
    return (newer.select("name", F.col("champion.version").cast("int").alias("version"))
            .join(versions.select("name", F.col("version").cast("int").alias("version")), ["name", "version"], "left_semi")
            .join(deployed, "name", "left").filter(~F.col("version").eqNullSafe(F.col("previous_version"))))


def resolve(versions: DataFrame, aliases: DataFrame, params: DataFrame, alias: str = "production",
            at: Column | None = None) -> DataFrame:
    """Resolve every model name and alias to a version, its run and its scoring settings.

    The latest matching alias event (by set_at, then event_seq) wins; aliases
    compare lower-cased and trimmed.  Without one, the greatest version in
    stage Production is used.  With ``at``, only events and versions dated at
    or before it count (stages are current: the registry keeps no stage history).
    """
    if at is not None:
        aliases = aliases.filter(F.col("set_at") <= at)
        versions = versions.filter(F.col("created_at") <= at)
    wanted = alias.strip().lower()
    by_alias = (aliases.filter(F.lower(F.trim("alias")) == wanted)
                .groupBy("name").agg(F.max(F.struct("set_at", "event_seq", "version")).alias("e"))
                .select("name", F.col("e.version").alias("alias_version")))
    by_stage = (versions.filter(F.lower(F.col("stage")) == "production")
                .groupBy("name").agg(F.max("version").alias("stage_version")))
    names = versions.select("name").union(aliases.select("name")).distinct()
    chosen = (names.join(by_alias, "name", "left").join(by_stage, "name", "left")
              .select("name",
                      F.coalesce("alias_version", "stage_version").alias("version"),
                      F.when(F.col("alias_version").isNotNull(), "alias")
                      .when(F.col("stage_version").isNotNull(), "stage").alias("resolved_by"))
              .filter(F.col("version").isNotNull()))
    run_of = (versions.groupBy("name", "version").agg(F.max(F.struct("created_at", "run_id")).alias("r"))
              .select("name", "version", F.col("r.run_id").alias("run_id")))
    return (chosen.join(run_of, ["name", "version"], "left")
            .join(params.select("run_id", "seq_len", "end_date", "feature_columns", "symbol"), "run_id", "left")
            .select("name", F.col("version").cast("int"), "resolved_by", "run_id", "seq_len", "end_date",
                    "feature_columns", "symbol"))


INT_COLUMNS = ["volume", "year", "month", "day"]


def retraining_runs(models: DataFrame, train: DataFrame) -> DataFrame:
    """A planned run, in the layout of the run table and with its schema, for each model that has training rows.

    ``models``: (name, version, symbol) with the recovered settings and the original ``params`` of the deployed run;
    ``train``: feature rows that an outside trainer will use.  The settings stay as they are but for the training
    period and the scaler.  Models with columns that the feature table lacks are left out.
    """
    from panelcast.operators.model_windows import VALUE_COLUMNS

    known = F.array(*[F.lit(c) for c in VALUE_COLUMNS])
    usable = [F.forall(c, lambda x: F.array_contains(known, x)) for c in ("feature_columns", "target_columns")]
    period = train.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    first, last = (F.date_format(c, "yyyyMMdd") for c in ("first", "last"))
    renewed = {"start_date": F.date_format("first", "yyyy-MM-dd"), "end_date": F.date_format("last", "yyyy-MM-dd"),
               "data_period": F.concat_ws("_", first, last), "scaler": F.lit("standard_scaler")}
    params = F.map_concat(F.map_filter("params", lambda k, _: ~k.isin(*renewed)),
                          F.create_map(*[x for k, v in renewed.items() for x in (F.lit(k), v)]))

    def schema(names: str) -> Column:
        return F.transform(names, lambda c: F.struct(c.alias("name"), F.when(c.isin(INT_COLUMNS), "int").otherwise("float").alias("type")))

    symbol = F.lower("symbol")
    tags = {"run_type": F.lit("retrain"), "stock": F.col("symbol"), "model_name": F.col("name"),
            "model_version": F.col("version").cast("string")}
    planned = models.filter(usable[0] & usable[1]).join(period, "symbol").select(
        F.concat(symbol, F.lit("_production_retraining")).alias("experiment"),
        F.concat(F.lit("retraining_"), symbol, F.lit("_"), "model", F.lit("_"), last).alias("run_name"),
        F.lit("PLANNED").alias("status"), params.alias("params"),
        F.create_map(*[x for k, v in tags.items() for x in (F.lit(k), v)]).alias("tags"),
        schema("feature_columns").alias("inputs"), schema("target_columns").alias("outputs"))
    settings = F.to_json(F.array_sort(F.map_entries("params")))
    return planned.withColumn("run_id", F.substring(F.sha2(F.concat_ws("|", F.col("tags")["model_name"], F.col("tags")["model_version"],
                                                                       settings), 256), 1, 32))


# Candidate grid: base features always; each non-empty subset of the four extras,
# with and without the four signal columns; every network and training setting.
WEIGHT_DECAYS = [0.7, 0.8, 0.9]
PROJECTION_SIZES = [32, 64, 128]
HIDDEN_SIZES = [64, 128, 256]
NUM_LAYERS = [2, 3, 4]
SEQ_LENS = [30, 60]
LEARNING_RATES = [0.0001, 0.0005]


def candidate_grid(symbols: DataFrame, num_epochs: int = 100, output_size: int = 3) -> DataFrame:
    """The full grid per symbol, generated with explodes of small literal arrays (no join)."""
    from panelcast.schemas import BASE_FEATURES, EXTRA_FEATURES, SIGNAL_COLUMNS

    def lit_array(values, cast):
        return F.array(*[F.lit(v) for v in values]).cast(f"array<{cast}>")

    masks = F.sequence(F.lit(1), F.lit(2 ** len(EXTRA_FEATURES) - 1))
    # The later explodes multiply rows a thousandfold, so the few that go into them are spread over all tasks first.
    slots = symbols.sparkSession.sparkContext.defaultParallelism
    grid = (symbols
            .withColumn("extras_mask", F.explode(masks))
            .repartition(slots, "symbol", "extras_mask")
            .withColumn("with_signals", F.explode(F.array(F.lit(False), F.lit(True))))
            .withColumn("weight_decay", F.explode(lit_array(WEIGHT_DECAYS, "double")))
            .withColumn("projection_size", F.explode(lit_array(PROJECTION_SIZES, "int")))
            .withColumn("hidden_size", F.explode(lit_array(HIDDEN_SIZES, "int")))
            .withColumn("num_layers", F.explode(lit_array(NUM_LAYERS, "int")))
            .withColumn("seq_len", F.explode(lit_array(SEQ_LENS, "int")))
            .withColumn("lr", F.explode(lit_array(LEARNING_RATES, "double"))))
    extras = F.filter(F.array(*[F.when((F.col("extras_mask").bitwiseAND(1 << i)) != 0, F.lit(c))
                                for i, c in enumerate(EXTRA_FEATURES)]), lambda x: x.isNotNull())
    features = F.concat(lit_array(BASE_FEATURES, "string"), extras,
                        F.when(F.col("with_signals"), lit_array(SIGNAL_COLUMNS, "string"))
                        .otherwise(F.array().cast("array<string>")))
    key = F.concat_ws("|", "symbol", "extras_mask", "with_signals", "weight_decay", "projection_size",
                      "hidden_size", "num_layers", "seq_len", "lr")
    return grid.select(
        "symbol", F.col("extras_mask").cast("int"), "with_signals", "weight_decay", "projection_size", "hidden_size",
        "num_layers", "seq_len", "lr", features.alias("features"), F.size(features).cast("int").alias("input_size"),
        F.lit(output_size).alias("output_size"), F.lit(num_epochs).alias("num_epochs"),
        F.substring(F.sha2(key, 256), 1, 32).alias("run_id"))


def alias_history(aliases: DataFrame) -> DataFrame:
    """Every alias assignment with the version it replaced and when it was replaced in turn.

    Aliases compare lower-cased and trimmed; events of one (name, alias) are
    ordered by (set_at, event_seq).
    """
    keyed = aliases.select("name", F.lower(F.trim("alias")).alias("alias"), "version", "set_at", "event_seq")
    w = Window.partitionBy("name", "alias").orderBy("set_at", "event_seq")
    return keyed.select(
        "name", "alias", "version", "set_at", "event_seq",
        F.lag("version").over(w).alias("previous_version"),
        F.lead("set_at").over(w).alias("replaced_at"),
    )
