"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the input Parquet tables (``purchases``, ``respondents``,
``category_map``, ``category_rules``).  Each query reads the raw tables and derives what it
needs, so every query can run on its own; shared intermediate tables (the household table,
the model table) are materialised once per query where several steps read them.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cartlens.operators import audits as AU
from cartlens.operators import backtest as BT
from cartlens.operators import baskets as BK
from cartlens.operators import categories as CT
from cartlens.operators import concentration as C
from cartlens.operators import features as FT
from cartlens.operators import household as H
from cartlens.operators import model as MD
from cartlens.operators import model_checks as MC
from cartlens.operators import retention as RT
from cartlens.operators import risk as RK
from cartlens.operators import segments as SG
from cartlens.operators.materialize import fan_out
from cartlens.params import DEFAULT_PARAMS, MODEL_FEATURES
from cartlens.plans.dashboard import write_extracts
from cartlens.plans.full_run import run_all_layers
from cartlens.plans.layers import build_value_layer
from cartlens.plans.panel import PanelRun
from cartlens.session import run_folder, scratch_path
from cartlens.sinks import stored, write_extract, write_table
from cartlens.sources import files as SF
from cartlens.sources import purchases as P
from cartlens.sources import survey as SV
from cartlens.sources.taxonomy import ordered_rules
from cartlens.tables import PanelTables

PARAMS = DEFAULT_PARAMS


# ---------------------------------------------------------------- shared inputs


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PanelRun(spark, tables_dir).lines()


def _household_value(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).value


def _deciles(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).deciles


def _demographics(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).demographics


def _segmented(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).segmented


def _overindex(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).overindex()


def _features(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).features()


def _derived(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).derived()


def _outcome(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).outcome()


def _modeling(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).modeling


def _scaled(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).scaled


def _fitted(spark, tables_dir):
    run = PanelRun(spark, tables_dir)
    return run.scaled, run.beta


def _scores(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).scores


def _rar(spark, tables_dir) -> DataFrame:
    return PanelRun(spark, tables_dir).rar


def _extract(spark, df: DataFrame, name: str) -> DataFrame:
    """Materialise a small dashboard table, write it as one CSV file, and return it."""
    out = fan_out(df)
    write_extract(out, scratch_path(spark, name))
    return out


# ---------------------------------------------------------------- ingest


def purchases_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchase lines with parsed date and line value.

    Writes the lines partitioned by order year, the quarantine with reasons, and the counts of
    both; checks that rows read equal valid plus rejected rows, and continues from the written line table."""
    root = scratch_path(spark, "ingest")
    report = P.write_ingest(PanelTables(spark, tables_dir).purchases(), f"{root}/lines", f"{root}/quarantine")
    counts = stored(report, f"{root}/counts").first()
    if counts["n_read"] != counts["n_valid"] + counts["n_rejected"]:
        raise AssertionError(f"ingest lost rows: {counts.asDict()}")
    return P.read_lines(spark, f"{root}/lines").select(*P.LINE_COLUMNS)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined purchase rows with the first rule they fail."""
    return P.rejected_lines(PanelTables(spark, tables_dir).purchases())


# ---------------------------------------------------------------- layer 1: value


def household_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-household capped value, pre-cutoff value, lines, dates, average line value."""
    return H.household_value(_lines(spark, tables_dir), PARAMS)


def household_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household table plus equal-count pre-cutoff value decile (1 = top)."""
    return stored(H.household_deciles(_household_value(spark, tables_dir), PARAMS), scratch_path(spark, "household_deciles"))


def decile_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of capped value per pre-cutoff decile with running share."""
    return H.decile_contribution(_deciles(spark, tables_dir))


def panel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, valid, capped, households and totals in one row."""
    return H.panel_summary(P.classify(PanelTables(spark, tables_dir).purchases()), PARAMS)


def excluded_households(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households whose valid lines all fall on or after the cap."""
    return H.excluded_households(_lines(spark, tables_dir), PARAMS)


# ---------------------------------------------------------------- layer 1: concentration


def lorenz_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lorenz curve of capped household value, one point per household count."""
    return C.lorenz_points(_household_value(spark, tables_dir))


def lorenz_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lorenz curve at 101 population points, in percent."""
    hv = _household_value(spark, tables_dir)
    return _extract(spark, C.lorenz_extract(fan_out(C.lorenz_points(hv)), hv.count()), "lorenz_extract")


def gini(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini coefficient of capped household value."""
    return C.gini(_household_value(spark, tables_dir))


def gini_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active households, value and Gini per calendar year."""
    return C.gini_by_year(_lines(spark, tables_dir), PARAMS)


def trend_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range, materiality and first-to-last change of the yearly Gini."""
    return C.trend_change(C.gini_by_year(_lines(spark, tables_dir), PARAMS))


def driver_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency and basket parts of the top decile's lead over the bottom half."""
    return C.driver_split(_deciles(spark, tables_dir), PARAMS)


def winsorized_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-decile share with household value capped at its 99th percentile."""
    return C.winsorized_sensitivity(_deciles(spark, tables_dir), PARAMS)


def decile_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decile contribution in percent, for the dashboard."""
    return _extract(spark, C.decile_extract(H.decile_contribution(_deciles(spark, tables_dir))), "decile_extract")


# ---------------------------------------------------------------- layer 1: survey segments


def survey_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Respondents with short attribute names; fails on a repeated response id."""
    return SV.survey_attributes(PanelTables(spark, tables_dir).respondents())


def household_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel household with decile and survey answers."""
    return _demographics(spark, tables_dir)


def survey_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How panel households and respondents match."""
    t = PanelTables(spark, tables_dir)
    attrs = SV.survey_attributes(t.respondents())
    return SG.survey_match_audit(_household_value(spark, tables_dir), attrs, t.purchases())


def race_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six exact-token race flags per panel household."""
    return SG.race_flags(_demographics(spark, tables_dir))


def state_grouping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten states kept, the rest folded into 'Other states'."""
    return SG.state_grouping(_demographics(spark, tables_dir))


def attribute_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Households per answer of each attribute, NULL included."""
    return SG.attribute_value_counts(_demographics(spark, tables_dir))


def overindex_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-representation of each answer among top-decile households."""
    return _overindex(spark, tables_dir).select(*SG.OVERINDEX_COLUMNS)


def top_overindexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most and five least over-represented answers."""
    return SG.top_overindexed(_overindex(spark, tables_dir))


def null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count per column of the demographics table."""
    return SG.null_audit(_demographics(spark, tables_dir))


# ---------------------------------------------------------------- layer 2: features and outcome


def household_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing and lagged window features as of the cutoff."""
    feats = stored(_features(spark, tables_dir), scratch_path(spark, "household_features"))
    FT.assert_before_cutoff(feats, PARAMS)
    return feats


def monthly_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average line value per household and month before the cutoff."""
    return FT.monthly_line_value(_lines(spark, tables_dir), PARAMS)


def aov_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed least-squares slope of monthly average line value."""
    value = _household_value(spark, tables_dir)
    return FT.aov_slope(FT.monthly_line_value(_lines(spark, tables_dir), PARAMS), value)


def derived_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight-feature model table; fails on any NULL."""
    d = stored(_derived(spark, tables_dir), scratch_path(spark, "derived_features"))
    FT.assert_no_nulls(d, "derived features")
    return d


def dropoff_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1 when a panel household placed no order in the outcome quarter (stored table)."""
    return stored(_outcome(spark, tables_dir), scratch_path(spark, "dropoff_outcome"))


def modeling_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features joined with the outcome label."""
    return _modeling(spark, tables_dir)


def label_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the drop-off class."""
    return FT.label_prevalence(_outcome(spark, tables_dir))


def dormancy_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off rates of silent versus buying households."""
    return FT.dormancy_split(_modeling(spark, tables_dir))


def feature_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero shares, exact median, p95, p99 and maximum per model feature."""
    return FT.feature_profile(fan_out(_derived(spark, tables_dir)))


def feature_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature profile with percentiles of bounded rank error, in one pass."""
    return FT.feature_profile(fan_out(_derived(spark, tables_dir)), approx=True)


def leak_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Proof that features end before the cutoff and the outcome stays in its window."""
    run = PanelRun(spark, tables_dir)
    classified = P.classify(run.tables.purchases())
    return FT.leak_check(run.features(), FT.outcome_rows(classified, PARAMS), run.value, PARAMS)


# ---------------------------------------------------------------- layer 2: model


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Winsorized, z-scored model features; fails if any |z| reaches 6."""
    return _scaled(spark, tables_dir)


def propensity_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic drop-off model coefficients."""
    _, beta = _fitted(spark, tables_dir)
    # stored so that scoring jobs can read the coefficients back
    return stored(MD.coefficient_frame(spark, beta), scratch_path(spark, "propensity_coefficients"))


def propensity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop-off probability of every panel household."""
    return _scores(spark, tables_dir)


def score_fixed_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from a fixed coefficient set, to check scoring apart from fitting."""
    return MD.score_fixed(_scaled(spark, tables_dir))


def brier_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brier score against the no-skill baseline."""
    return MD.brier_score(_scores(spark, tables_dir))


def auc_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC, ties counted half."""
    return MD.auc_score(_scores(spark, tables_dir))


def roc_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve, one point per distinct threshold."""
    return MD.roc_points(_scores(spark, tables_dir))


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-count bins of predicted versus observed drop-off."""
    return MD.calibration_table(_scores(spark, tables_dir))


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drop-off model learned on one quarter and scored on the next, quarter by quarter."""
    return BT.walk_forward(P.classify(PanelTables(spark, tables_dir).purchases()), PARAMS)


# ---------------------------------------------------------------- layer 2: revenue at risk


def revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected next-quarter value and dollars at risk per household (stored table)."""
    return stored(_rar(spark, tables_dir), scratch_path(spark, "revenue_at_risk"))


def decile_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at risk per pre-cutoff value decile."""
    return RK.decile_risk(_rar(spark, tables_dir))


def risk_amplification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk share over value share per decile and for the mid band."""
    run = PanelRun(spark, tables_dir)
    contribution = H.decile_contribution(run.deciles)
    return RK.risk_amplification(contribution, RK.decile_risk(run.rar), PARAMS)


def _segment_risk(spark, tables_dir):
    run = PanelRun(spark, tables_dir)
    return run.rar, run.risk_members, run.segment_risk


def segment_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue at risk per survey segment and decile."""
    return _segment_risk(spark, tables_dir)[2].select(*RK.SEGMENT_RISK_COLUMNS)


def top_risk_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments with most dollars at risk and the most fragile large segments."""
    return RK.top_risk_segments(_segment_risk(spark, tables_dir)[2], PARAMS)


def risk_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of dollars at risk versus expected and actual quarter value."""
    run = PanelRun(spark, tables_dir)
    actual = RK.actual_quarter_value(run.lines(), run.rar, PARAMS)
    rar = run.rar
    return RK.risk_profile(rar, actual)


def independence_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of drop-off probability and expected value against independence."""
    return RK.independence_check(_rar(spark, tables_dir))


def risk_decile_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue-at-risk decile ladder in dollars and percent."""
    return _extract(spark, RK.risk_decile_extract(RK.decile_risk(_rar(spark, tables_dir))), "risk_decile_extract")


def risk_segment_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment revenue at risk with labels and rounded values."""
    return _extract(spark, RK.risk_segment_extract(_segment_risk(spark, tables_dir)[2]), "risk_segment_extract")


# ---------------------------------------------------------------- layer 3: categories


def _cat_lines(spark, tables_dir) -> DataFrame:
    return CT.categorised_lines(_lines(spark, tables_dir), PanelTables(spark, tables_dir).category_map(), PARAMS)


def _rollup(spark, tables_dir) -> DataFrame:
    # the rollup is the stored table every category job starts from
    return stored(CT.year_rollup(_cat_lines(spark, tables_dir)), scratch_path(spark, "category_year_rollup"))


def _scale_growth(spark, tables_dir, rollup=None) -> DataFrame:
    rollup = rollup if rollup is not None else _rollup(spark, tables_dir)
    return fan_out(CT.scale_growth(CT.year_pivot(rollup, PARAMS), rollup, PARAMS))


def _buyers(spark, tables_dir) -> DataFrame:
    return fan_out(CT.category_buyers(_cat_lines(spark, tables_dir)))


def _gateway_cells(spark, tables_dir, buyers=None) -> DataFrame:
    buyers = buyers if buyers is not None else _buyers(spark, tables_dir)
    return fan_out(CT.gateway_cells(buyers, _household_value(spark, tables_dir), PARAMS))


def _crosswalk(spark, tables_dir, buyers=None) -> DataFrame:
    buyers = buyers if buyers is not None else _buyers(spark, tables_dir)
    rar = _rar(spark, tables_dir)
    return CT.layer_crosswalk(buyers, rar, rar.count(), PARAMS)


def category_map_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capped value covered by the category map, per coverage bucket."""
    t = PanelTables(spark, tables_dir)
    return CT.map_coverage(_lines(spark, tables_dir), t.category_map(), PARAMS)


def category_rule_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw label's first matching keyword rule, compared with the category map."""
    t = PanelTables(spark, tables_dir)
    return CT.rule_map(t.purchases(), ordered_rules(t.category_rules()), t.category_map())


def category_year_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, value and buying households per super category and year (stored table)."""
    return _rollup(spark, tables_dir)


def category_year_rollup_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category-year rollup with sketched household counts, in one aggregation."""
    return CT.year_rollup_approx(_cat_lines(spark, tables_dir))


def category_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Super category value by year, one column per analysed year."""
    return CT.year_pivot(_rollup(spark, tables_dir), PARAMS)


def category_scale_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale, compound growth, growth since the base year and volatility per category."""
    return _scale_growth(spark, tables_dir)


def category_growth_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household-resampled 95% interval of each category's compound growth."""
    rollup = _rollup(spark, tables_dir)
    return CT.growth_ci(_cat_lines(spark, tables_dir), _scale_growth(spark, tables_dir, rollup), PARAMS)


def category_scale_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household-resampled 95% intervals of each category's 2022 value, in all and per buyer."""
    growth = _scale_growth(spark, tables_dir)
    return CT.scale_ci(_cat_lines(spark, tables_dir), fan_out(_household_value(spark, tables_dir)), growth, PARAMS)


def subcategory_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw categories behind each super category's growth over the analysed years."""
    return CT.subcategory_growth(_cat_lines(spark, tables_dir), PARAMS)


def category_loyalty_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many households of each value decile buy a category, and how often they return."""
    return CT.loyalty_depth(_cat_lines(spark, tables_dir), _deciles(spark, tables_dir))


def category_quadrant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale × growth quadrant of each analysed category."""
    return CT.quadrant(_scale_growth(spark, tables_dir), PARAMS)


def allocation_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard extract of the allocation panel, written as one CSV file."""
    sg = _scale_growth(spark, tables_dir)
    out = fan_out(CT.allocation_extract(CT.quadrant(sg, PARAMS), sg))
    write_extract(out, scratch_path(spark, "allocation_extract"))
    return out


def category_layer_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category value by decile, breadth and the revenue at risk of each category's buyers."""
    return _crosswalk(spark, tables_dir)


def cohort_gateway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category penetration of the new cohort against established households."""
    return CT.cohort_gateway(_gateway_cells(spark, tables_dir))


def gateway_by_join_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category penetration of each joining-year cohort against established households."""
    return CT.gateway_by_join_year(_buyers(spark, tables_dir), _household_value(spark, tables_dir), PARAMS)


def gateway_lift_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household-resampled 95% interval of each category's gateway lift."""
    return CT.gateway_lift_ci(_gateway_cells(spark, tables_dir), PARAMS)


def adoption_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories ranked by gateway lift in fast-adoption, neutral and loyalty tiers."""
    return CT.adoption_tiers(CT.cohort_gateway(_gateway_cells(spark, tables_dir)), PARAMS)


def category_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per analysed category (stored table)."""
    sg = _scale_growth(spark, tables_dir)
    buyers = _buyers(spark, tables_dir)
    gw = fan_out(CT.cohort_gateway(_gateway_cells(spark, tables_dir, buyers)))
    master = CT.category_master(
        sg, _crosswalk(spark, tables_dir, buyers), gw, CT.quadrant(sg, PARAMS), CT.adoption_tiers(gw, PARAMS)
    )
    return stored(master, scratch_path(spark, "category_master"))


def allocation_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories per (quadrant, tier) pair."""
    sg = _scale_growth(spark, tables_dir)
    gw = CT.cohort_gateway(_gateway_cells(spark, tables_dir))
    return CT.allocation_crosstab(CT.quadrant(sg, PARAMS), CT.adoption_tiers(gw, PARAMS))


# ---------------------------------------------------------------- layer 2: model checks


def coefficient_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model coefficients with household-resampled 95% intervals and sign checks (stored)."""
    out = PanelRun(spark, tables_dir).coefficient_intervals()
    return stored(out, scratch_path(spark, "coefficient_intervals"))


def auc_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the model with a 95% interval from refits on household resamples."""
    scaled, beta = _fitted(spark, tables_dir)
    full = MD.auc_score(MD.score(scaled, beta)).first()["auc"]
    rows = MC.resampled_rows(scaled, PARAMS.n_replicates, PARAMS.seed)
    boot = MC.fit_resamples(rows, PARAMS.n_replicates, beta, inverse_regularisation=PARAMS.inverse_regularisation)
    aucs = MC.auc_resamples(rows, boot)["auc"].dropna().to_numpy()
    lo, hi = (float(v) for v in np.percentile(aucs, [2.5, 97.5])) if aucs.size else (None, None)
    return spark.createDataFrame([(full, lo, hi)], "auc double, auc_ci_low double, auc_ci_high double")


def shuffle_label_test(spark: SparkSession, tables_dir: str, gate: float = 0.60) -> DataFrame:
    """Refit on label permutations; every permuted AUC must stay below the gate."""
    scaled, _ = _fitted(spark, tables_dir)
    rows = fan_out(MC.permuted_rows(scaled, PARAMS.n_permutations, PARAMS.shuffle_seed))
    betas = MC.fit_permutations(rows, PARAMS.n_permutations, inverse_regularisation=PARAMS.inverse_regularisation)
    frame = MC.each_permutation(rows, PARAMS.n_permutations)
    aucs = MC.auc_variants(MC.score_variants(frame, "perm", betas), "perm").sort_values("perm")
    vals = aucs["auc"].to_numpy(dtype=float)
    rows = [
        (int(r.perm), float(r.auc), bool(r.auc < gate), float(np.nanmedian(vals)), float(np.nanmax(vals)), bool(np.all(vals < gate)))
        for r in aucs.itertuples(index=False)
    ]
    return spark.createDataFrame(
        rows,
        "permutation bigint, auc double, below_gate boolean, median_auc double, max_auc double, passes boolean",
    )


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC lost when the model is refitted without each feature."""
    scaled, beta = _fitted(spark, tables_dir)
    full = MD.auc_score(MD.score(scaled, beta)).first()["auc"]
    feats = list(MODEL_FEATURES)
    variants = {f: [g for g in feats if g != f] for f in feats}
    frame = fan_out(MC.masked_frame(scaled, variants))
    betas = MC.fit_logistic_variants(frame, "variant", inverse_regularisation=PARAMS.inverse_regularisation)
    aucs = MC.auc_variants(MC.score_variants(frame, "variant", betas), "variant").set_index("variant")["auc"]
    rows = []
    for f in feats:
        a = float(aucs[f])
        rows.append((f, a, full - a, MC.ablation_role(full - a)))
    return spark.createDataFrame(rows, "feature string, auc_without double, auc_drop double, role string")


def recency_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full model AUC against a recency-only model."""
    scaled, beta = _fitted(spark, tables_dir)
    full = MD.auc_score(MD.score(scaled, beta)).first()["auc"]
    frame = MC.masked_frame(scaled, {"recency_only": ["recency_days"]})
    betas = MC.fit_logistic_variants(frame, "variant", inverse_regularisation=PARAMS.inverse_regularisation)
    rec = float(MC.auc_variants(MC.score_variants(frame, "variant", betas), "variant")["auc"].iloc[0])
    return spark.createDataFrame([(full, rec, full - rec)], "auc_full double, auc_recency_only double, lift double")


# ---------------------------------------------------------------- resampled segment tables


def overindex_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Over-index ratios with household-resampled 95% intervals and significance."""
    return SG.overindex_ci(_overindex(spark, tables_dir), PARAMS)


def overindex_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard extract of the over-index table, written as one CSV file."""
    out = fan_out(SG.overindex_extract(SG.overindex_ci(_overindex(spark, tables_dir), PARAMS)))
    write_extract(out, scratch_path(spark, "overindex_extract"))
    return out


def segment_risk_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment revenue at risk with household-resampled 95% intervals (stored)."""
    _, members, seg = _segment_risk(spark, tables_dir)
    out = RK.segment_risk_ci(members, seg, PARAMS)
    return stored(out, scratch_path(spark, "segment_risk_ci"))


# ---------------------------------------------------------------- audits


def date_format_probe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many order_date texts each candidate date form parses, with the date range."""
    return AU.date_format_probe(PanelTables(spark, tables_dir).purchases()).drop("_idx")


def best_date_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first candidate date form that parses at least 95% of order dates."""
    return AU.best_date_format(AU.date_format_probe(PanelTables(spark, tables_dir).purchases()))


def deterministic_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sample of 1,000 raw purchase rows."""
    return AU.deterministic_sample(PanelTables(spark, tables_dir).purchases(), 1000, PARAMS.seed)


INPUT_TABLES = ("purchases", "respondents", "category_map", "category_rules")


def input_table_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and schema of each input table, as stored."""
    t = PanelTables(spark, tables_dir)
    return AU.input_table_manifest({n: spark.read.parquet(t.path(n)) for n in INPUT_TABLES})


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, modification time, rows and content checksum of every input file."""
    t = PanelTables(spark, tables_dir)
    return AU.file_manifest(spark, {n: t.path(n) for n in INPUT_TABLES})


def input_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SHA-256 digest and lines of every input file, stored as the manifest of these inputs."""
    t = PanelTables(spark, tables_dir)
    digests = AU.file_digests(spark, {n: t.path(n) for n in (*INPUT_TABLES, "order_lines")})
    return stored(digests, run_folder(spark, "input_manifest", tables_dir))


def panel_delivery_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A delivery's rows, households, respondents and value against the documented figures."""
    t = PanelTables(spark, tables_dir)
    return AU.delivery_check(t.purchases(), t.respondents())


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category, decile and household totals, and risk totals, agree within a dollar."""
    run = PanelRun(spark, tables_dir)
    deciles, rar = run.deciles, run.rar
    return AU.reconcile_totals(
        _rollup(spark, tables_dir), H.decile_contribution(deciles), deciles, RK.decile_risk(rar), rar
    )


def identity_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Algebraic identities of the layer outputs hold to 1e-6."""
    run = PanelRun(spark, tables_dir)
    deciles, model = run.deciles, run.modeling
    return AU.identity_checks(
        C.driver_split(deciles, PARAMS),
        H.decile_contribution(deciles),
        FT.dormancy_split(model),
        FT.label_prevalence(model),
    )


def expectation_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline panel metrics against configured plausibility bands."""
    run = PanelRun(spark, tables_dir)
    raw = run.tables.purchases()
    deciles, scores = run.deciles, run.scores
    driver = {r["metric"]: r for r in C.driver_split(deciles, PARAMS).collect()}
    contribution = {r["decile"]: r for r in H.decile_contribution(deciles).collect()}
    n_raw = raw.count()
    metrics = {
        "gini": C.gini(deciles).first()["gini"],
        "top_decile_share": contribution.get(PARAMS.top_group, {"pct_of_total_gmv": None})["pct_of_total_gmv"],
        "dropoff_prevalence": FT.label_prevalence(run.modeling).first()["prevalence"],
        "auc": MD.auc_score(scores).first()["auc"],
        "brier_skill_gain": MD.brier_score(scores).first()["skill_gain"],
        "frequency_log_share": driver["line_items_per_user"]["log_share"],
        "valid_line_share": (P.valid_lines(raw).count() / n_raw) if n_raw else None,
    }
    return AU.expectation_checks(metrics, spark=spark)


def compare_implementations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Household value from the DataFrame operators against an independent Spark SQL
    statement over the same lines, compared column by column by household."""
    lines = _lines(spark, tables_dir)
    view = f"cartlens_lines_{uuid.uuid4().hex[:8]}"
    lines.createOrReplaceTempView(view)
    sql_side = spark.sql(
        AU.HOUSEHOLD_VALUE_SPARK_SQL.format(lines=view, cutoff=PARAMS.cutoff_date, cap=PARAMS.cap_date)
    )
    return AU.compare_tables(H.household_value(lines, PARAMS), sql_side, ["household_id"])


# ---------------------------------------------------------------- entry points that write


def build_layer_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build household value, deciles, decile contribution, as-of features and the outcome
    in dependency order, writing each table (replacing an earlier run); fails before any
    work when the purchases table is missing.  Returns rows written per step."""
    t = PanelTables(spark, tables_dir)
    t.require("purchases")
    return build_value_layer(t.purchases(), out_dir or run_folder(spark, "layers", tables_dir), PARAMS)


def dashboard_extracts_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the layer tables the dashboard reads, then write the six extracts, each as one
    CSV file with header, from the stored tables only.  Returns rows written per extract."""
    out = (out_dir or run_folder(spark, "dashboard", tables_dir)).rstrip("/")
    run = PanelRun(spark, tables_dir)
    value = run.value
    layer = {
        "household_deciles": run.deciles,
        "overindex_points": run.overindex(),
        "revenue_at_risk": run.rar,
        "segment_risk": run.segment_risk,
        "category_scale_growth": _scale_growth(spark, tables_dir),
        "lorenz_points": C.lorenz_points(value),
    }
    paths = {}
    for name, df in layer.items():
        paths[name] = f"{out}/tables/{name}"
        write_table(df, paths[name])
    return write_extracts(spark, paths, f"{out}/extracts", PARAMS)


def panel_full_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis from raw tables to dashboard extracts, every table stored below
    ``out_dir`` (by default a folder that belongs to these input tables) under the name of its
    query; a rerun replaces it.  Returns one row per stored table."""
    return run_all_layers(spark, tables_dir, out_dir or run_folder(spark, "panel", tables_dir), PARAMS)


def ingest_source_files(
    spark: SparkSession, purchases_csv: str, survey_csv: str, category_json: str, out_dir: str | None = None
) -> DataFrame:
    """Clean purchase lines with their super category, from the files a panel is delivered in.
    The survey answers and the rejected lines are stored below ``out_dir``."""
    return SF.ingest_files(spark, purchases_csv, survey_csv, category_json, out_dir or scratch_path(spark, "files"), PARAMS)


# ---------------------------------------------------------------- orders and returning households


def basket_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and values per household value decile of the order feed."""
    return BK.basket_profile(PanelTables(spark, tables_dir).order_lines(), PARAMS)


def basket_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Super categories that one order holds together, against chance."""
    t = PanelTables(spark, tables_dir)
    return BK.basket_affinity(t.order_lines(), t.category_map(), PARAMS)


def reactivation_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely households buy again, by the number of quarters they have been silent."""
    return RT.reactivation_curve(_lines(spark, tables_dir), PARAMS)
