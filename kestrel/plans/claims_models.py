"""Attorney-involvement models on insurance claims: preparation (impute,
deduplicate, cap, scale), logistic regression, feature ranking, splits and
folds, cross-validation, grid search, scaler comparison, ensembles, saved
models and batch scoring with the saved model."""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import classify as Cl
from kestrel.operators import clean as K
from kestrel.operators import metrics as M
from kestrel.operators import transforms as T
from kestrel.operators.dedup import one_per_key
from kestrel.operators.ordered import exact_quantiles
from kestrel.operators.splits import kfold, shuffle_splits, split_random
from kestrel.session import run_dir
from kestrel.sources.sinks import write_table
from kestrel.sources.store import latest_version, load_version, save_version
from kestrel.sources.tables import read_table

FEATURES = ["clmsex", "clminsur", "seatbelt", "clmage", "loss"]
BINARY = ["clmsex", "clminsur", "seatbelt"]
LABEL = "attorney"
SEED = 42


def _claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "claims")


# ------------------------------------------------------------- preparation


def fit_imputer(df: DataFrame) -> dict:
    """Modes (ties: smaller) of the binary codes and the median claim age."""
    fills = K.fill_values(df, modes=BINARY, medians=["clmage"]).first().asDict()
    return {c: (None if fills[c] is None else float(fills[c])) for c in [*BINARY, "clmage"]}


def impute(df: DataFrame, fills: dict) -> DataFrame:
    cols = []
    for c in df.columns:
        if c in fills and fills[c] is not None:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(fills[c])).alias(c))
        elif c in FEATURES:
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def fit_capper(train: DataFrame) -> dict[str, tuple[float, float]]:
    return K.fences_dict(K.iqr_fences(train, FEATURES))


def row_key(df: DataFrame) -> Column:
    """A stable id for rows that have none: a hash of the whole row."""
    return F.xxhash64(*[F.col(c) for c in df.columns])


def prepared(spark: SparkSession, base_dir: str):
    """Imputed, distinct claim rows (casenum dropped) split 85/15 at random."""
    raw = _claims(spark, base_dir).drop("casenum")
    fills = fit_imputer(raw)
    rows = impute(raw, fills).dropDuplicates()
    rows = rows.withColumn("_id", row_key(rows))
    rows = rows.withColumn("_split", split_random(rows, "_id", [0.85, 0.15], ["train", "test"], SEED))
    return rows, fills


def _scaled_model(train: DataFrame, C: float = 1.0, scale_cols=("clmage", "loss")):
    caps = fit_capper(train)
    capped = K.cap(train, caps)
    scaler = T.StandardScaler(list(scale_cols)).fit(capped)
    model = Cl.fit_logistic(scaler.apply(capped), FEATURES, LABEL, C=C)
    return caps, scaler, model


def _transform(df: DataFrame, caps, scaler) -> DataFrame:
    return scaler.apply(K.cap(df, caps))


def _evaluate(scored: DataFrame) -> dict:
    """Accuracy at 0.5, tie-aware AUC and log loss of a scored frame."""
    s = scored.select(F.col(LABEL).alias("y_true"), F.col("_p").alias("y_score"), F.lit(1).alias("_g"))
    acc, ll = M.accuracy_and_log_loss(s)
    auc = M.roc_auc(s, ["_g"]).first()["auc"]
    return {"accuracy": acc, "auc": auc, "log_loss": ll}


# -------------------------------------------------------------------- jobs


def logistic_regression(spark: SparkSession, base_dir: str, C: float = 1.0) -> DataFrame:
    """L2 logistic regression of attorney involvement in raw units: one row
    per term with its coefficient and the mean training log loss."""
    rows = K.drop_nulls(_claims(spark, base_dir).dropDuplicates(), FEATURES)
    model = Cl.fit_logistic(rows, FEATURES, LABEL, C=C)
    y = F.col(LABEL).cast("double")
    z = model.logit()
    ll = rows.agg(F.avg(Cl.softplus(z) - y * z)).first()[0]
    out = [(f, float(w), ll) for f, w in zip(FEATURES, model.coef)] + [("intercept", model.intercept, ll)]
    return spark.createDataFrame(out, "term string, coef double, train_log_loss double")


def margin_robustness(spark: SparkSession, base_dir: str, eps: float = 0.8, C: float = 1.0) -> DataFrame:
    """Accuracy before and after pushing each row eps along -/+ w/|w|
    against its label (the logit moves by eps*|w|)."""
    rows = K.drop_nulls(_claims(spark, base_dir).dropDuplicates(), FEATURES)
    model = Cl.fit_logistic(rows, FEATURES, LABEL, C=C)
    norm = float(np.linalg.norm(model.coef))
    z = model.logit()
    shifted = F.when(F.col(LABEL) == 1, z - eps * norm).otherwise(z + eps * norm)
    r = rows.agg(
        F.avg(((z >= 0).cast("int") == F.col(LABEL)).cast("double")).alias("before"),
        F.avg(((shifted >= 0).cast("int") == F.col(LABEL)).cast("double")).alias("after"),
    ).first()
    return spark.createDataFrame([(eps, r["before"], r["after"])], "eps double, accuracy_before double, accuracy_after double")


def anova_table(df: DataFrame, features, label: str) -> DataFrame:
    """One-way ANOVA F of each feature across label groups, ranked."""
    spark = df.sparkSession
    lng = df.select(
        F.col(label).alias("_g"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])).alias("kv"),
    ).select("_g", "kv.feature", "kv.v").where(F.col("v").isNotNull() & F.col("_g").isNotNull())
    stats = lng.groupBy("feature", "_g").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("m"), F.var_pop("v").alias("vp")
    ).collect()
    by: dict[str, list] = {}
    for r in stats:
        by.setdefault(r["feature"], []).append(r)
    out = []
    for f in features:
        groups = by.get(f, [])
        g = len(groups)
        n = sum(r["n"] for r in groups)
        fstat = None
        if g >= 2 and n > g:
            grand = sum(r["n"] * r["m"] for r in groups) / n
            ssb = sum(r["n"] * (r["m"] - grand) ** 2 for r in groups)
            ssw = sum(r["n"] * r["vp"] for r in groups)
            if ssw > 0:
                fstat = (ssb / (g - 1)) / (ssw / (n - g))
        out.append((f, fstat))
    ranked = []
    for f, s in out:
        rank = None if s is None else 1 + sum(1 for _, t in out if t is not None and t > s)
        ranked.append((f, s, rank))
    return spark.createDataFrame(ranked, "feature string, f_stat double, rank int")


def anova_f(spark: SparkSession, base_dir: str) -> DataFrame:
    """ANOVA F of each claims feature against attorney involvement."""
    return anova_table(_claims(spark, base_dir).dropDuplicates(), FEATURES, LABEL)


def split_random_claims(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Seeded 80/20 train/test assignment per claim, independent of order."""
    c = _claims(spark, base_dir).select("casenum").distinct()
    return c.select("casenum", split_random(c, "casenum", [0.8, 0.2], ["train", "test"], seed).alias("split"))


def cv_folds(spark: SparkSession, base_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Plain and stratified K-fold assignments of the distinct claims."""
    c = one_per_key(_claims(spark, base_dir), ["casenum"]).select("casenum", LABEL)
    plain = kfold(c, "casenum", k, seed).select(F.lit("kfold").alias("scheme"), "casenum", "fold")
    strat = kfold(c, "casenum", k, seed, stratify=LABEL).select(F.lit("stratified").alias("scheme"), "casenum", "fold")
    return plain.unionByName(strat)


def _cv_rows(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    c = one_per_key(_claims(spark, base_dir), ["casenum"])
    fills = fit_imputer(c)
    rows = impute(c, fills)
    folds = kfold(rows.select("casenum", LABEL), "casenum", k, SEED, stratify=LABEL).select("casenum", "fold")
    return rows.join(folds, on="casenum", how="inner").cache()


def _fold_transforms(rows: DataFrame, k: int) -> dict[int, tuple]:
    """Capping fences and scaler of every fold's training rows.  Fences of all
    folds come from one grouped quantile pass over rows replicated to the
    folds they train."""
    rep = rows.select(
        *FEATURES,
        F.explode(F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col("fold"))).alias("_of"),
    )
    q = exact_quantiles(rep, FEATURES, [0.25, 0.75], group_cols=["_of"]).collect()
    caps: dict[int, dict] = {}
    for r in q:
        iqr = r["q_1"] - r["q_0"]
        caps.setdefault(r["_of"], {})[r["feature"]] = (r["q_0"] - 1.5 * iqr, r["q_1"] + 1.5 * iqr)
    out = {}
    for f in range(k):
        train = K.cap(rows.where(F.col("fold") != f), caps[f])
        out[f] = (caps[f], T.StandardScaler(["clmage", "loss"]).fit(train))
    return out


def _fold_features(params: dict[int, tuple], fold: Column) -> list[Column]:
    """Each feature capped and scaled with the parameters of ``fold``."""
    out = []
    for c in FEATURES:
        expr = None
        for f, (caps, scaler) in params.items():
            x = F.col(c).cast("double")
            lo, hi = caps[c]
            v = F.least(F.greatest(x, F.lit(lo)), F.lit(hi))
            if c in scaler.columns:
                i = scaler.columns.index(c)
                v = (v - F.lit(scaler.params["mean"][i])) / F.lit(scaler.params["std"][i])
            expr = F.when(fold == f, v) if expr is None else expr.when(fold == f, v)
        out.append(expr.alias(c))
    return out


def cv_grid(rows: DataFrame, k: int, grid) -> dict[tuple[int, float], tuple[int, float, float]]:
    """Train and test accuracy of every (fold, C): all members are fitted
    together, each training row replicated once per member it trains."""
    spark = rows.sparkSession
    params = _fold_transforms(rows, k)
    members = [(f, float(c)) for f in range(k) for c in grid]
    mid = {m: i for i, m in enumerate(members)}
    arr = F.array(*[F.struct(F.lit(i).alias("m"), F.lit(f).alias("f")) for (f, _), i in mid.items()])
    train = rows.select(
        LABEL, F.explode(F.filter(arr, lambda s: s["f"] != F.col("fold"))).alias("_mm"), *FEATURES
    )
    train = train.select(
        F.col("_mm.m").alias("_m"), LABEL, F.lit(1.0).alias("_w"), *_fold_features(params, F.col("_mm.f"))
    )
    models = Cl.fit_logistic_many(
        train, "_m", {i: FEATURES for i in mid.values()}, LABEL, C={i: c for (f, c), i in mid.items()}
    )
    table = spark.createDataFrame(
        [(i, float(models[i].intercept), [float(v) for v in models[i].coef]) for i in mid.values()],
        "_m int, _b double, _c array<double>",
    )
    scored = rows.select(
        "fold", LABEL, F.explode(arr).alias("_mm"), *FEATURES
    ).select(
        F.col("_mm.m").alias("_m"),
        (F.col("_mm.f") == F.col("fold")).alias("_is_test"),
        LABEL,
        *_fold_features(params, F.col("_mm.f")),
    )
    # the coefficient table has one row per member: a bounded broadcast
    z = F.col("_b")
    for i, c in enumerate(FEATURES):
        z = z + F.col(c) * F.col("_c")[i]
    hit = ((z >= 0).cast("int") == F.col(LABEL)).cast("double")
    acc = (
        scored.join(F.broadcast(table), on="_m")
        .groupBy("_m")
        .agg(
            F.avg(F.when(~F.col("_is_test"), hit)).alias("train_acc"),
            F.avg(F.when(F.col("_is_test"), hit)).alias("test_acc"),
            F.count_if(F.col("_is_test")).alias("n_test"),
        )
        .collect()
    )
    inv = {i: m for m, i in mid.items()}
    return {inv[r["_m"]]: (int(r["n_test"]), r["train_acc"], r["test_acc"]) for r in acc}


def cross_validate(spark: SparkSession, base_dir: str, k: int = 5, C: float = 1.0) -> DataFrame:
    """Train and test accuracy per stratified fold, plus a mean row."""
    rows = _cv_rows(spark, base_dir, k)
    res = cv_grid(rows, k, [C])
    rows.unpersist()
    out = [(f, *res[(f, float(C))]) for f in range(k)]
    out.append((None, None, float(np.mean([r[2] for r in out])), float(np.mean([r[3] for r in out]))))
    return spark.createDataFrame(out, "fold int, n_test bigint, train_accuracy double, test_accuracy double")


def grid_search(spark: SparkSession, base_dir: str, grid=(0.01, 0.1, 1.0, 10.0), k: int = 5) -> DataFrame:
    """Mean cross-validated test accuracy per C; the best C (ties: smaller).
    All (fold, C) models are fitted together."""
    rows = _cv_rows(spark, base_dir, k)
    res = cv_grid(rows, k, grid)
    means = [(float(c), float(np.mean([res[(f, float(c))][2] for f in range(k)]))) for c in grid]
    rows.unpersist()
    best = sorted(means, key=lambda t: (-t[1], t[0]))[0][0]
    return spark.createDataFrame([(c, m, c == best) for c, m in means], "c double, mean_test_accuracy double, is_best boolean")


CLAIMS_MODEL = "claims_model"
"""Name of the stored claims model."""


def train_claims_model(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Fit the claims model and store imputer, capper, scaler and model as its
    next version; the feature ranking goes to ``out``.  Returns the one-row
    training summary."""
    rows, fills = prepared(spark, base_dir)
    rows = rows.cache()
    train = rows.where(F.col("_split") == "train")
    test = rows.where(F.col("_split") == "test")
    write_table(anova_table(train, FEATURES, LABEL), f"{out}/feature_ranking")
    caps, scaler, model = _scaled_model(train)
    artifact = {
        "imputer": fills,
        "capper": {c: list(v) for c, v in caps.items()},
        "scaler": {"columns": scaler.columns, **scaler.params},
        "logistic": json.loads(model.to_json()),
    }
    save_version(spark.createDataFrame([(json.dumps(artifact),)], "artifact string"), CLAIMS_MODEL)
    scored = _transform(test, caps, scaler).withColumn("_p", model.probability())
    ev = _evaluate(scored)
    counts = rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("_split") == "train").alias("tr")
    ).first()
    rows.unpersist()
    return spark.createDataFrame(
        [(counts["n"], counts["tr"], counts["n"] - counts["tr"], ev["accuracy"], ev["auc"])],
        "n_rows bigint, n_train bigint, n_test bigint, test_accuracy double, test_auc double",
    )


def claims_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impute, deduplicate, cap, scale and fit the claims classifier; save it
    and report held-out accuracy and AUC."""
    return train_claims_model(spark, base_dir, run_dir(spark, "claims_model"))


def score_with_saved(spark: SparkSession, claims: DataFrame, version: int | None = None) -> DataFrame:
    """Score claims with a stored model, by default the newest: its imputation,
    capping and scaling are applied as literals, never refitted."""
    art = json.loads(load_version(spark, CLAIMS_MODEL, version).first()["artifact"])
    fills = art["imputer"]
    caps = {c: tuple(v) for c, v in art["capper"].items()}
    sc = art["scaler"]
    scaler = T.StandardScaler(sc["columns"], {"mean": sc["mean"], "std": sc["std"]})
    model = Cl.LogisticModel.from_json(json.dumps(art["logistic"]))
    x = scaler.apply(K.cap(impute(claims, fills), caps))
    p = model.probability()
    return x.select(
        "casenum",
        p.alias("probability"),
        F.when(p >= 0.5, "eligible").otherwise("not_eligible").alias("decision"),
    )


def claims_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score each distinct claim with the newest stored claims model; decisions
    are written as a table.  Only if none is stored yet, one is trained first."""
    out = run_dir(spark, "claims_scoring")
    if latest_version(spark, CLAIMS_MODEL) is None:
        train_claims_model(spark, base_dir, out)
    claims = one_per_key(_claims(spark, base_dir), ["casenum"])
    return write_table(score_with_saved(spark, claims), f"{out}/decisions")


def scaler_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """No, standard, robust and min-max (clipped) scaling ahead of logistic
    regression, fitted on the training rows and compared on the test rows."""
    rows, _ = prepared(spark, base_dir)
    rows = rows.cache()
    train = rows.where(F.col("_split") == "train")
    test = rows.where(F.col("_split") == "test")
    caps = fit_capper(train)
    train_c, test_c = K.cap(train, caps), K.cap(test, caps)
    out = []
    for name in ("none", "standard", "robust", "minmax"):
        clipped = F.lit(0)
        if name == "none":
            tr, te = train_c, test_c
        else:
            sc = {
                "standard": T.StandardScaler(FEATURES),
                "robust": T.RobustScaler(FEATURES),
                "minmax": T.MinMaxScaler(FEATURES, clip=True),
            }[name].fit(train_c)
            tr, te = sc.apply(train_c), sc.apply(test_c)
            if name == "minmax":
                clipped = sc.clipped_cells()
                te = test_c.select("*", clipped.alias("_clip"))
                te = sc.apply(te)
        model = Cl.fit_logistic(tr, FEATURES, LABEL, C=1.0)
        scored = te.withColumn("_p", model.probability())
        ev = _evaluate(scored)
        clips = scored.agg(F.sum("_clip")).first()[0] if name == "minmax" else 0
        out.append((name, ev["accuracy"], ev["auc"], ev["log_loss"], float(np.linalg.norm(model.coef)), int(clips or 0)))
    rows.unpersist()
    return spark.createDataFrame(
        out,
        "scaler string, test_accuracy double, test_auc double, test_log_loss double, weight_norm double, clipped_cells bigint",
    )


def _poisson_weight(id_col: str, member: Column, seed: int, rate: float) -> Column:
    """A Poisson(rate) draw per (row, member) from a seeded hash, by inverse
    transform: the bootstrap weight of a row in one ensemble member."""
    u = F.pmod(F.xxhash64(F.lit(seed), member, F.col(id_col)), F.lit(2**53)).cast("double") / F.lit(float(2**53))
    # cumulative Poisson probabilities for k = 0..15 (rate is at most a few)
    cdf = []
    acc = 0.0
    term = math.exp(-rate)
    for k in range(16):
        acc += term
        cdf.append(acc)
        term *= rate / (k + 1)
    expr = None
    for k, c in enumerate(cdf):
        expr = F.when(u < c, F.lit(float(k))) if expr is None else expr.when(u < c, F.lit(float(k)))
    return expr.otherwise(F.lit(16.0))


def bagging(spark: SparkSession, base_dir: str, n_members: int = 100, row_rate: float = 0.8, feature_share: float = 0.7) -> DataFrame:
    """Bagged logistic members on bootstrapped rows (Poisson weights with
    mean 0.8) and random 70% feature subsets; the ensemble probability is the
    mean member probability.  All members are fitted together, one grouped
    aggregate per Newton iteration."""
    rows, _ = prepared(spark, base_dir)
    train = rows.where(F.col("_split") == "train")
    test = rows.where(F.col("_split") == "test")
    caps = fit_capper(train)
    scaler = T.StandardScaler(["clmage", "loss"]).fit(K.cap(train, caps))
    train_x = _transform(train, caps, scaler)
    test_x = _transform(test, caps, scaler)
    rng = np.random.default_rng(SEED)
    k = max(1, int(feature_share * len(FEATURES)))
    subsets = {m: sorted(rng.choice(FEATURES, size=k, replace=False).tolist()) for m in range(n_members)}
    # one copy of each training row per member, weighted by its bootstrap draw
    replicated = (
        train_x.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_members - 1))).alias("_m"))
        .withColumn("_w", _poisson_weight("_id", F.col("_m"), SEED, row_rate))
        .where(F.col("_w") > 0)
    )
    models = Cl.fit_logistic_many(replicated, "_m", subsets, LABEL, C=1.0)
    prob = sum((m.probability() for m in models.values()), F.lit(0.0)) / F.lit(float(n_members))
    ev = _evaluate(test_x.withColumn("_p", prob))
    return spark.createDataFrame([(n_members, ev["accuracy"], ev["auc"])], "n_members int, test_accuracy double, test_auc double")


def adaboost(spark: SparkSession, base_dir: str, rounds: int = 100) -> DataFrame:
    """AdaBoost (SAMME, two classes) with weighted logistic base models.
    Row weights are a function of the earlier rounds' mistakes, computed as
    an expression each round, so no weight column is carried between jobs."""
    rows, _ = prepared(spark, base_dir)
    train = rows.where(F.col("_split") == "train")
    test = rows.where(F.col("_split") == "test")
    caps = fit_capper(train)
    scaler = T.StandardScaler(["clmage", "loss"]).fit(K.cap(train, caps))
    train_x = _transform(train, caps, scaler).cache()
    test_x = _transform(test, caps, scaler).cache()
    y = F.col(LABEL)
    log_w = F.lit(0.0)
    vote = F.lit(0.0)
    out = []
    prev_model = None
    try:
        for r in range(1, rounds + 1):
            # the weights of the training rows sum to 1
            raw = F.exp(log_w)
            total = train_x.agg(F.sum(raw)).first()[0]
            w = raw / F.lit(total)
            model = Cl.fit_logistic(train_x, FEATURES, LABEL, C=1.0, weight=w, start=prev_model)
            prev_model = model
            miss = ((model.logit() >= 0).cast("int") != y).cast("double")
            err = train_x.agg(F.sum(w * miss) / F.sum(w)).first()[0]
            if err <= 0 or err >= 0.5:
                break
            alpha = math.log((1 - err) / err)
            log_w = log_w + F.lit(alpha) * miss
            vote = vote + F.lit(alpha) * F.when(model.logit() >= 0, 1.0).otherwise(-1.0)
            acc = test_x.agg(F.avg(((vote >= 0).cast("int") == y).cast("double"))).first()[0]
            out.append((r, float(err), float(alpha), float(acc)))
    finally:
        train_x.unpersist()
        test_x.unpersist()
    return spark.createDataFrame(out, "round int, weighted_error double, alpha double, test_accuracy double")


def claims_contamination(spark: SparkSession, base_dir: str, limit: float = 8.0) -> DataFrame:
    """Test quality of the attorney model trained on all claims, without
    claims of extreme loss, and on limited feature values."""
    claims = K.drop_nulls(_claims(spark, base_dir).dropDuplicates(), FEATURES).cache()
    is_test = F.pmod("casenum", F.lit(5)) == 0
    train, test = claims.where(~is_test), claims.where(is_test)
    q1, q3 = exact_quantiles(train, ["loss"], [0.25, 0.75]).select("q_0", "q_1").first()
    usual = train.where(F.col("loss") <= q3 + 1.5 * (q3 - q1))
    sizes, scores = {}, []
    for variant, rows, bound in (("all", train, None), ("without", usual, None), ("clipped", train, limit)):
        scaler = T.StandardScaler(FEATURES).fit(rows)

        def prepared(df: DataFrame) -> DataFrame:
            scaled = scaler.apply(df)
            if bound is None:
                return scaled
            return scaled.withColumns({c: F.greatest(F.lit(-bound), F.least(F.lit(bound), c)) for c in FEATURES})

        model = Cl.fit_logistic(prepared(rows), FEATURES, LABEL)
        sizes[variant] = rows.count()
        scores.append(prepared(test).select(F.lit(variant).alias("variant"), F.col(LABEL).alias("y_true"), model.probability().alias("y_score")))
    scored = reduce(DataFrame.unionByName, scores)
    right = ((F.col("y_score") >= 0.5).cast("int") == F.col("y_true")).cast("double")
    quality = scored.groupBy("variant").agg(F.avg(right).alias("accuracy"))
    quality = quality.join(M.roc_auc(scored, ["variant"]), "variant").join(M.probability_losses(scored, ["variant"]), "variant")
    trained = spark.createDataFrame(list(sizes.items()), "variant string, n_train bigint")
    return trained.join(quality, "variant", "left").select("variant", "n_train", "accuracy", "auc", "log_loss", "brier")


def repeated_holdout(spark: SparkSession, base_dir: str, repeats: int = 10, seed: int = 50) -> DataFrame:
    """Training and test accuracy of the attorney model over random hold-out
    splits, plain and stratified, each with its own preparation.  The splits
    are saved as the next version of ``claims_holdouts``."""
    claims = one_per_key(_claims(spark, base_dir), ["casenum"]).cache()
    schemes = {"shuffle": None, "stratified_shuffle": LABEL}
    drawn = [
        shuffle_splits(claims, "casenum", repeats, seed=seed, stratify=by).withColumn("scheme", F.lit(scheme)) for scheme, by in schemes.items()
    ]
    save_version(reduce(DataFrame.unionByName, drawn), "claims_holdouts")
    splits = load_version(spark, "claims_holdouts")

    def judged(case: tuple[str, int]) -> tuple:
        scheme, repeat = case
        own = splits.where((F.col("scheme") == scheme) & (F.col("repeat") == repeat)).select("casenum", "is_test")
        rows = claims.join(own, "casenum")
        fills = fit_imputer(rows.where("NOT is_test"))
        rows = impute(rows, fills)
        caps, scaler, model = _scaled_model(rows.where("NOT is_test"))
        right = ((model.probability() >= 0.5).cast("int") == F.col(LABEL)).cast("double")
        test = F.col("is_test")
        found = _transform(rows, caps, scaler).agg(
            F.count_if(~test), F.count_if(test), F.count_if(test & (F.col(LABEL) == 1)), F.avg(F.when(~test, right)), F.avg(F.when(test, right))
        )
        return scheme, repeat, *found.first()

    # repeats are small independent jobs, so a few run side by side
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(judged, [(scheme, repeat) for scheme in schemes for repeat in range(repeats)]))
    claims.unpersist()
    return spark.createDataFrame(
        results, "scheme string, repeat int, n_train bigint, n_test bigint, test_positives bigint, train_accuracy double, test_accuracy double"
    )
