"""The drop-off model out of time: learned on one quarter, scored on the next.

Purchases are scanned once and reduced to one row per household and month.  The features of
every cutoff are added up from those rows, and the models of all quarters are fitted together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.money import from_units, to_units
from cartlens.functions.numeric import log_ratio
from cartlens.operators import features as FT
from cartlens.operators import model as MD
from cartlens.operators import model_checks as MC
from cartlens.operators.materialize import fan_out
from cartlens.params import DEFAULT_PARAMS, MODEL_FEATURES, PanelParams


def _months_later(day: dt.date, months: int) -> dt.date:
    years, month = divmod(day.month - 1 + months, 12)
    return day.replace(year=day.year + years, month=month + 1)


def household_months(classified: DataFrame) -> DataFrame:
    """Per household and month: dated rows (whatever their price and quantity), valid lines,
    their value, last day and the labels bought."""
    valid = F.col("_reason").isNull()
    units = F.when(valid, to_units(F.col("unit_price") * F.col("quantity"))).otherwise(F.lit(0))
    dated = classified.where(F.col("_parsed_date").isNotNull())
    return dated.groupBy("household_id", F.trunc("_parsed_date", "month").alias("month")).agg(
        F.count_if(valid).alias("n"),
        F.sum(units).alias("u"),
        F.max(F.when(valid, F.col("_parsed_date"))).alias("last_day"),
        F.collect_set(F.when(valid, F.col("category"))).alias("labels"),
    )


def model_tables(months: DataFrame, cutoffs: list[dt.date], params: PanelParams = DEFAULT_PARAMS) -> DataFrame:
    """The model table as of each cutoff (first days of months): ``run`` (number of the cutoff),
    household_id, the model features and is_dropoff_q3, for households with a valid line before
    the cutoff.  Only the label reads rows on or after it.

    A household's months are brought together once, before they are placed at every cutoff."""
    points = F.array(*[F.struct(F.lit(i).alias("run"), F.lit(c).alias("cutoff")) for i, c in enumerate(cutoffs)])
    placed = months.repartition("household_id").select("*", F.explode(points).alias("_at")).select("*", "_at.run", "_at.cutoff").drop("_at")
    placed = placed.where(F.col("month") < F.add_months("cutoff", 3))
    before = (F.col("month") < F.col("cutoff")) & (F.col("n") > 0)
    trailing = before & (F.col("month") >= F.add_months("cutoff", -12))
    lagged = before & ~trailing & (F.col("month") >= F.add_months("cutoff", -24))

    def total(condition, column):
        return F.sum(F.when(condition, F.col(column)).otherwise(F.lit(0)))

    placed = placed.withColumn("monthly_aov", F.when(before, from_units(F.col("u")) / F.col("n")))
    per = FT.kept_months(placed, ["household_id", "run"]).groupBy("household_id", "run", "cutoff").agg(
        total(trailing, "u").alias("u12"),
        total(trailing, "n").alias("n12"),
        total(lagged, "u").alias("u24"),
        F.size(F.array_distinct(F.flatten(F.collect_list(F.when(trailing, F.col("labels")))))).alias("labels"),
        F.max(F.when(before, F.col("last_day"))).alias("last_day"),
        F.max((F.col("month") >= F.col("cutoff")).cast("int")).alias("returned"),
        FT.slope_of_kept().alias("aov_slope"),
    )
    g12, g24 = from_units(F.col("u12")), from_units(F.col("u24"))
    days = F.datediff("cutoff", "last_day") - 1
    return per.where("last_day IS NOT NULL").select(
        "run",
        "household_id",
        g12.alias("gmv_trailing_12m"),
        F.col("n12").alias("line_items_trailing_12m"),
        F.when(F.col("n12") > 0, g12 / F.col("n12")).otherwise(F.lit(0.0)).alias("aov_trailing_12m"),
        F.col("labels").alias("n_distinct_categories_trailing_12m"),
        g24.alias("gmv_trailing_24m_lag12m"),
        log_ratio(g12, g24).alias("gmv_trend"),
        F.least(days, F.lit(params.recency_cap_days)).alias("recency_days"),
        "aov_slope",
        (1 - F.col("returned")).alias("is_dropoff_q3"),
    )


def _scaled(tables: DataFrame, scaling: DataFrame, learned: bool) -> DataFrame:
    """Every quarter's rows scaled as learned on it (``learned``, to fit) or on the quarter before
    (to score); ``run`` is the number of the scored quarter."""
    wide = scaling.groupBy("run").agg(
        *[F.max(F.when(F.col("feature") == f, F.struct("lo", "hi", "mean", "std"))).alias(f"_{f}") for f in MODEL_FEATURES]
    )
    wide = wide.withColumn("run", F.col("run") + 1)
    rows = tables.withColumn("run", F.col("run") + int(learned))
    z = []
    for f in MODEL_FEATURES:
        s = F.col(f"_{f}")
        capped = F.least(F.greatest(F.col(f).cast("double"), s["lo"]), s["hi"])
        z.append(((capped - s["mean"]) / F.when(s["std"] < 1e-12, F.lit(1.0)).otherwise(s["std"])).alias(f"z_{f}"))
    # one row per quarter
    return rows.join(F.broadcast(wide), "run").select("run", F.lit(learned).alias("learned"), *z, "gmv_trailing_12m", "is_dropoff_q3")


def walk_forward(classified: DataFrame, params: PanelParams = DEFAULT_PARAMS, quarters: int = 11) -> DataFrame:
    """Per cutoff, the last ``quarters`` quarter starts whose outcome ends by the cap date: size
    and drop-offs of its households, how well the model learned one quarter earlier ranks and
    predicts them, and the revenue at risk it expects against what was at risk in fact.

    A quarter learned on households of one class only has no model: its scores are NULL."""
    spark = classified.sparkSession
    cutoffs = [_months_later(params.cap_date, -3 * i) for i in range(quarters + 1, 0, -1)]
    tables = fan_out(model_tables(household_months(classified), cutoffs, params))
    y, at_risk = F.col("is_dropoff_q3"), F.col("gmv_trailing_12m") / 4
    facts = fan_out(
        tables.groupBy("run").agg(
            F.count("*").alias("n_households"), F.sum(y).alias("n_dropoff"), F.sum(at_risk * y).alias("realised_rar")
        )
    )
    out = spark.createDataFrame(list(enumerate(cutoffs))[1:], "run int, cutoff date").join(facts, "run", "left")
    fitted = [r["run"] + 1 for r in facts.where("n_dropoff > 0 AND n_dropoff < n_households").collect() if r["run"] < quarters]
    if fitted:
        # scaled again at every step: the scaled rows of all quarters would be stored twice as large as the tables
        scaling = fan_out(MD.scaling_table(tables, groups=["run"]))
        learning, tested = [_scaled(tables, scaling, learned).where(F.col("run").isin(fitted)) for learned in (True, False)]
        betas = MC.fit_logistic_variants(learning, "run", inverse_regularisation=params.inverse_regularisation)
        scored = MC.score_variants(learning.unionByName(tested), "run", betas).select("run", "learned", "_prob", "is_dropoff_q3", "gmv_trailing_12m")
        auc = MD.auc_by_group(scored, "_prob", groups=["run", "learned"]).groupBy("run").agg(
            F.max(F.when(~F.col("learned"), F.col("auc"))).alias("auc"), F.max(F.when(F.col("learned"), F.col("auc"))).alias("auc_train")
        )
        error = scored.where("NOT learned").groupBy("run").agg(
            F.avg(F.pow(F.col("_prob") - y, 2)).alias("brier"), F.sum(F.col("_prob") * at_risk).alias("predicted_rar")
        )
        out = out.join(auc, "run", "left").join(error, "run", "left")
    else:
        out = out.withColumns({c: F.lit(None).cast("double") for c in ("auc", "auc_train", "brier", "predicted_rar")})
    share = F.col("n_dropoff") / F.col("n_households")
    return out.na.fill(0, ["n_households", "n_dropoff", "realised_rar"]).select(
        "cutoff",
        "n_households",
        "n_dropoff",
        "auc",
        "auc_train",
        "brier",
        F.when(F.col("n_households") > 0, share * (1 - share)).alias("no_skill"),
        "predicted_rar",
        "realised_rar",
    )
