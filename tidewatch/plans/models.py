"""Model jobs: train, store, score, explain, retrain and promote.

Trained models live in a model store (``sources.model_store``); its registry
says which version is in production. Pass ``store`` to keep them for good;
by default each application has a store under ``spark.checkpoint.dir`` for
every input folder.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch import spec as S
from tidewatch.operators import metrics as M
from tidewatch.operators import models as ML
from tidewatch.operators import profile as P
from tidewatch.operators import registry as R
from tidewatch.operators import sampling as SM
from tidewatch.operators import treeshap as TS
from tidewatch.operators.onnx_scoring import onnx_scores
from tidewatch.plans import inputs as I
from tidewatch.plans.bank import accepted_bank_history
from tidewatch.plans.card_prep import REFERENCE_ROWS, drifted_eval_features
from tidewatch.session import checkpoint_root
from tidewatch.sources.feed import BANK_DATASET, CARD_DATASET
from tidewatch.sources.model_store import ModelStore, new_version
from tidewatch.sources.tables import read_table
from tidewatch.streaming.lake import exists, read_batches, write_batches

FEATURES = list(S.CARD_FEATURES)
PROMOTION_TOLERANCE = 0.05
RETRAIN_DEPTH = 16
BANK_TREES = 100
RETRAIN_NEGATIVES = 50_000
LAKE_POSITIVE_TARGET = 100
SHAP_BATCH_SAMPLE = 50
#: What the log keeps of a retraining request.
REQUEST = {"model_version": "string", "batch_id": "bigint", "feature": "string"}


def model_store(spark: SparkSession, base_dir: str) -> ModelStore:
    """The model store of this application for one input folder, with the registry of that folder to start from."""
    digest = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]
    store = ModelStore(spark, f"{checkpoint_root(spark)}/model-store/{spark.sparkContext.applicationId}/{digest}")
    return with_registry(store, base_dir)


def with_registry(store: ModelStore, base_dir: str) -> ModelStore:
    """``store``, whose registry begins with the entries of ``model_registry`` if it has none yet."""
    store.once("registry", lambda: R.normalize(read_table(store.spark, base_dir, "model_registry")))
    return store


def labelled_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """card_history with event feature names and ``label``."""
    hist = read_table(spark, base_dir, "card_history")
    return hist.select("row_no", *[F.col(c).alias(f) for f, c in zip(S.CARD_FEATURES, S.CARD_HISTORY_COLUMNS)],
                       F.col("class").alias("label"))


def _split_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return SM.stratified_split(labelled_history(spark, base_dir), "label", "row_no", 0.2, SM.DEFAULT_SEED)


def _judged(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Scores of labelled rows for metrics: a row that cannot be scored counts as not flagged."""
    return ML.score(model, rows, FEATURES).fillna({"probability": 0.0, "prediction": 0}).withColumn("_k", F.lit(1))


def quality_of(model: PipelineModel, rows: DataFrame):
    """Precision, recall, F1 and accuracy of a model over every row of ``rows``."""
    return M.binary_metrics(M.confusion(_judged(model, rows), ["_k"], "label", "prediction"), ["_k"]).first()


def _now() -> str:
    return datetime.now(timezone.utc).isoformat()


def _fit_and_save(store: ModelStore, pipelines: dict, rows: DataFrame) -> None:
    """Fit the pipelines and save each model under its version, before the next one takes memory."""
    for version, model in ML.fit_each(pipelines, ML.spread_evenly(rows)):
        store.save(model, version)
        del model


def train_fraud_models(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Fit the forest and boosted candidates, evaluate the saved models on the test split and register the champion."""
    store = store or model_store(spark, base_dir)
    split = store.once("split", lambda: _split_history(spark, base_dir))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    n_test, rows, versions = test.count(), [], {kind: new_version(kind) for kind in ("random_forest", "boosted_trees")}
    _fit_and_save(store, {versions["random_forest"]: ML.forest(FEATURES),
                          versions["boosted_trees"]: ML.boosted(FEATURES, weight="positive_weight")},
                  ML.scale_pos_weight(ML.balanced_weight(train), out="positive_weight"))
    for kind, version in versions.items():
        scored = _judged(store.load(version), test).select("_k", "label", "prediction", "probability").persist()
        m = M.binary_metrics(M.confusion(scored, ["_k"], "label", "prediction"), ["_k"]).first()
        r = M.ranking_quality(scored, ["_k"], "label", "probability").first()
        scored.unpersist()
        rows.append((kind, m.precision, m.recall, m.f1, r.roc_auc, r.average_precision, n_test))
    best = max(rows, key=lambda row: row[3])[0]
    for kind, precision, recall, f1, roc_auc, pr_auc, _ in rows:
        if kind == best:
            store.register({"dataset": CARD_DATASET, "version": versions[kind], "model_type": kind, "f1": f1,
                            "precision": precision, "recall": recall, "roc_auc": roc_auc, "pr_auc": pr_auc,
                            "train_samples": train.count(), "test_samples": n_test, "numeric_features": FEATURES,
                            "registered_at": _now()})
    # The forest explains scores even while boosted trees are in production.
    store.write("explained_by", spark.createDataFrame([(versions["random_forest"],)], "version string"))
    store.write("boosted_model", spark.createDataFrame([(versions["boosted_trees"],)], "version string"))
    return spark.createDataFrame(
        rows, "model_type string, precision double, recall double, f1 double, roc_auc double, pr_auc double, "
              "test_samples bigint").withColumn("champion", F.col("model_type") == best)


def production_version(spark: SparkSession, base_dir: str, store: ModelStore) -> str:
    """The version in production, training first if the store has none."""
    if store.active(CARD_DATASET) is None:
        train_fraud_models(spark, base_dir, store)
    return store.active(CARD_DATASET)


def champion(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> tuple:
    """The model in production and its version, training first if the store has none."""
    store = store or model_store(spark, base_dir)
    version = production_version(spark, base_dir, store)
    return store.load(version), version


def score_feed_events(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Class-1 probability and prediction of every card event with the production model."""
    model, version = champion(spark, base_dir, store)
    events = I.card_events(spark, base_dir)
    return ML.score(model, events, FEATURES).select(
        "event_id", "probability", "prediction", F.lit(version).alias("model_version"))


def explaining_version(spark: SparkSession, base_dir: str, store: ModelStore) -> str:
    """The version of the forest that explains scores: the one in production, or else the last one trained."""
    version = production_version(spark, base_dir, store)
    return version if store.is_forest(version) else store.read("explained_by").first().version


def explained_forest(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> tuple:
    """Node arrays and version of the forest that explains scores."""
    store = store or model_store(spark, base_dir)
    version = explaining_version(spark, base_dir, store)
    return store.trees(version), version


def tree_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """TreeSHAP values of the fraud forest's class-1 probability for every complete card event."""
    events = I.card_events(spark, base_dir).where(ML.complete_rows(FEATURES))
    return TS.attributions(events, FEATURES, explained_forest(spark, base_dir)[0], ["event_id"])


def explain_boosted_decisions(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Each card event's probability by the boosted fraud model, and what every feature adds to its log-odds.

    ``base_value`` is the log-odds when no feature is known; with all contributions it gives the event's own. Events
    with a missing feature have nulls.
    """
    store = store or model_store(spark, base_dir)
    if store.read("boosted_model") is None:
        train_fraud_models(spark, base_dir, store)
    version = store.read("boosted_model").first().version
    trees, parts = store.boosted_trees(version), F.col("contributions")
    scored = ML.score(store.load(version), I.card_events(spark, base_dir).select("event_id", *FEATURES), FEATURES)
    return TS.contributions(scored, FEATURES, trees).select(
        "event_id", "probability", F.when(parts.isNotNull(), TS.expected_value(trees)).alias("base_value"), "contributions",
        F.get(F.lit(FEATURES), (F.array_position(parts, F.array_max(parts)) - 1).cast("int")).alias("main_feature"))


def attribution_baseline(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Mean absolute attribution per feature over a class-capped history sample; top 5 are monitored.

    It is stored with the version of the forest it belongs to, and made once per version.
    """
    store = store or model_store(spark, base_dir)
    version = explaining_version(spark, base_dir, store)

    def ranked():
        hist = labelled_history(spark, base_dir).where(ML.complete_rows(FEATURES))
        quota = SM.capped_total_quota(hist, "label", 1000, 50)
        sample = SM.take_quota(hist, ["label"], quota, "row_no", SM.DEFAULT_SEED)
        mean = TS.mean_abs_attribution(TS.attributions(sample, FEATURES, store.trees(version), ["row_no"]), [])
        # A window over the 29 per-feature rows.
        rank = F.row_number().over(Window.orderBy(F.col("mean_abs_shap").desc(), F.col("feature")))
        return mean.select("feature", "mean_abs_shap", rank.cast("int").alias("rank")).withColumns(
            {"monitored": F.col("rank") <= 5, "model_version": F.lit(version)})

    return store.once(f"attribution_baseline/{version}", ranked).select("feature", "mean_abs_shap", "rank", "monitored")


def build_monitoring_baseline(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Binned profiles of the five features that the fraud forest relies on most.

    The profiles and the reference sample of these features are stored
    beside the attribution baseline, all with the version of the forest.
    """
    store = store or model_store(spark, base_dir)
    ranking = attribution_baseline(spark, base_dir, store).where("monitored")
    version = explaining_version(spark, base_dir, store)
    chosen = {r.feature: S.history_column(r.feature) for r in ranking.collect()}
    marked = F.lit(version).alias("model_version")
    sample = SM.sample_n(read_table(spark, base_dir, "card_history"), REFERENCE_ROWS, "row_no", SM.DEFAULT_SEED)
    store.write("reference_sample", P.long_values(sample, chosen, ["row_no"]).select("feature", "row_no", "value", marked))
    profile = P.binned_profile(P.long_values(read_table(spark, base_dir, "card_history"), chosen))
    stored = store.write("monitoring_profile", profile.join(ranking, "feature").select("*", marked))
    return stored.select("feature", "rank", "mean_abs_shap", "n_values", "bin_edges", "expected_proportions")


def attribution_drift_by_batch(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Per batch: change of each monitored feature's mean absolute attribution against the baseline.

    The rows go to the attribution log of the store, where a batch that is evaluated again replaces its rows.
    """
    store = store or model_store(spark, base_dir)
    events = I.parsed_once(I.card_events(spark, base_dir), ["batch_id", "event_id", *FEATURES])
    shifts = TS.attribution_drift(events, FEATURES, S.MONITORED_FEATURES, explained_forest(spark, base_dir, store)[0],
                                  attribution_baseline(spark, base_dir, store), S.MIN_BATCH_ROWS, SHAP_BATCH_SAMPLE)
    batches = [r.batch_id for r in events.select("batch_id").distinct().collect()]
    if not batches:
        return shifts
    write_batches(shifts.withColumn("window_end", F.lit(_now())), store.path("attribution_log"), batches)
    log = read_batches(spark, store.path("attribution_log")).where(F.col("batch_id").isin(batches))
    return log.select("batch_id", "feature", "baseline_shap", "batch_shap", "drift_ratio")


def baseline_rows(split: DataFrame, normals: int = RETRAIN_NEGATIVES) -> DataFrame:
    """All frauds and up to ``normals`` seeded normals; those of the training part come first.

    So the normals that judge a retrained model are not among those it
    learned from, unless the history has too few others.
    """
    per = split.groupBy("label", "split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("label").orderBy(F.desc("split")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.lit(normals) - F.coalesce(F.sum("_n").over(earlier), F.lit(0)), F.lit(0))
    quota = F.when(F.col("label") == 0, F.least(F.col("_n"), left)).otherwise(F.col("_n"))
    return SM.take_quota(split, ["label", "split"], per.select("label", "split", quota.alias("_quota")), "row_no", SM.DEFAULT_SEED)


def _corpus(spark: SparkSession, base_dir: str, split: DataFrame, lake: DataFrame | None = None) -> DataFrame:
    """Baseline rows (all frauds + up to 50,000 seeded normals) and lake events with a copy weight.

    Without a ``lake`` all card events of the feed are taken.
    """
    base = baseline_rows(split).select(F.lit("baseline").alias("source"), F.col("row_no").cast("string").alias("id"),
                                       *FEATURES, "label", F.lit(1).alias("copies"))
    lake = (I.card_events(spark, base_dir) if lake is None else lake).where(F.col("true_label").isNotNull())
    positives = lake.select(F.count_if(F.col("true_label") == 1)).scalar()
    w = F.greatest(F.lit(1), F.floor(F.lit(float(LAKE_POSITIVE_TARGET)) / F.greatest(F.lit(1), positives))).cast("int")
    lake = lake.select(F.lit("lake").alias("source"), F.col("event_id").alias("id"), *FEATURES,
                       F.col("true_label").alias("label"), w.alias("copies"))
    return base.unionByName(lake)


def retrain_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows (copies counted), distinct ids and copy weight per source and label of the retraining corpus."""
    return _corpus(spark, base_dir, _split_history(spark, base_dir)).groupBy("source", "label").agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count_distinct("id").alias("distinct_ids"),
        F.max("copies").cast("int").alias("weight"))


def eval_set(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> DataFrame:
    """The drifted evaluation set with model feature names, written once to the model store."""
    store = store or model_store(spark, base_dir)
    return store.once("drifted_eval_set", lambda: drifted_eval_features(spark, base_dir).select(
        *[F.col(c).alias(f) for f, c in zip(S.CARD_FEATURES, S.CARD_HISTORY_COLUMNS)], F.col("class").alias("label")))


def retrain_and_promote(spark: SparkSession, base_dir: str, store: ModelStore | None = None,
                        promoted_at: str | None = None, lake: DataFrame | None = None, request=None) -> DataFrame:
    """Retrain on baseline + lake, compare with production on the drifted set, promote or reject.

    The outcome is logged, with the ``request`` that it answers, if any.

    A promoted version is the active one of the store's registry from
    ``promoted_at`` (now, by default), for later jobs and for streams that
    follow the registry.
    """
    store = store or model_store(spark, base_dir)
    before = production_version(spark, base_dir, store)
    split = store.once("split", lambda: _split_history(spark, base_dir))
    # Written once and read back, so training passes do not parse the feed or sample again.
    corpus = store.write("retrain_corpus", _corpus(spark, base_dir, split, lake))
    weighted = ML.balanced_weight(corpus, "label", "weight", base="copies")
    version = new_version("retrained_forest")
    _fit_and_save(store, {version: ML.forest(FEATURES, depth=RETRAIN_DEPTH)}, weighted)
    judged_on = eval_set(spark, base_dir, store)
    old, new = (quality_of(store.load(v), judged_on) for v in (before, version))
    ok = new.f1 >= old.f1 - PROMOTION_TOLERANCE
    n_train = int(corpus.select(F.sum("copies")).first()[0] or 0)
    out = spark.createDataFrame(
        [(old.f1, new.f1, new.f1 - old.f1, "SUCCESS" if ok else "REJECTED",
          "PROMOTED_TO_PRODUCTION" if ok else "REJECTED", n_train)],
        "baseline_f1 double, retrained_f1 double, f1_recovery_delta double, status string, action string, "
        "train_samples bigint")
    out.select(F.lit(_now()).alias("logged_at"), "status", F.col("baseline_f1").alias("baseline_v1_f1"),
               F.col("retrained_f1").alias("retrained_v2_f1"), "f1_recovery_delta", "action",
               F.lit(before).alias("baseline_version"), F.lit(version).alias("candidate_version"),
               *[F.lit(request and request[c]).cast(kind).alias(f"request_{c}") for c, kind in REQUEST.items()]).write.mode("append").parquet(store.path("retrain_log"))
    if ok:
        store.register({"dataset": CARD_DATASET, "version": version, "model_type": "random_forest", "f1": new.f1,
                        "precision": new.precision, "recall": new.recall, "accuracy": new.accuracy,
                        "train_samples": n_train, "test_samples": new.record_count, "numeric_features": FEATURES,
                        "trigger_reason": "Sustained drift", "registered_at": promoted_at or _now()})
    return out


def compare_candidate_models(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> DataFrame:
    """The last retrained model against the one it was to replace, metric by metric, on the drifted evaluation set."""
    store = store or model_store(spark, base_dir)
    if not exists(spark, store.path("retrain_log")):
        retrain_and_promote(spark, base_dir, store)
    last = spark.read.parquet(store.path("retrain_log")).orderBy(F.desc("logged_at")).first()
    rows = eval_set(spark, base_dir, store)
    old, new = (quality_of(store.load(v), rows) for v in (last.baseline_version, last.candidate_version))
    delta = F.col("new_value") - F.col("old_value")
    return spark.createDataFrame([(m, old[m], new[m]) for m in ("f1", "precision", "recall", "accuracy")],
                                 "metric string, old_value double, new_value double").withColumns(
        {"delta": delta, "relative_change": delta / F.greatest(F.col("old_value"), F.lit(1e-6))})


def scored_by_registry(store: ModelStore):
    """A scorer for streams: each event is scored with the stored model of its ``registry_version``.

    Events whose version has no model in the store get nulls.
    """
    def score(events: DataFrame) -> DataFrame:
        version = F.col("registry_version")
        served = [r[0] for r in events.select(version).distinct().collect() if store.has(r[0])]
        scored = events.where(version.isNull() | ~version.isin(served)).withColumns(
            {"probability": F.lit(None).cast("double"), "prediction": F.lit(None).cast("int")})
        for v in served:
            scored = scored.unionByName(ML.score(store.load(v), events.where(version == v), FEATURES))
        return scored
    return score


#: The categories of the bank model, named as in the history.
BANK_CATEGORIES = ["job", "marital", "education", "credit_default", "housing", "loan", "contact", "month", "poutcome"]


def fit_bank_model(train: DataFrame) -> PipelineModel:
    """Scaled numerics + one-hot categories + a random forest; missing numbers count as average, missing categories as unseen ones."""
    cats = BANK_CATEGORIES
    moments = train.agg(*[F.avg(c).alias(f"m_{c}") for c in S.BANK_NUMERIC],
                        *[F.stddev_pop(c).alias(f"s_{c}") for c in S.BANK_NUMERIC]).first()
    scaled = [f"coalesce(({c} - {moments[f'm_{c}'] or 0.0!r}D) / {moments[f's_{c}'] or 1.0!r}D, 0D) AS z_{c}" for c in S.BANK_NUMERIC]
    pipe = Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__"),
        StringIndexer(inputCols=cats, outputCols=[f"i_{c}" for c in cats], handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=[f"i_{c}" for c in cats], outputCols=[f"o_{c}" for c in cats], dropLast=True),
        VectorAssembler(inputCols=[f"z_{c}" for c in S.BANK_NUMERIC] + [f"o_{c}" for c in cats],
                        outputCol="features"),
        RandomForestClassifier(labelCol="label", numTrees=BANK_TREES, maxDepth=12, minInstancesPerNode=5,
                               seed=SM.DEFAULT_SEED)])
    return pipe.fit(train)


def train_bank_model(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> DataFrame:
    """The mixed-feature model for term deposits, trained and judged on a seeded split of the history."""
    store, cats = store or model_store(spark, base_dir), BANK_CATEGORIES
    split = store.write("bank_split", SM.stratified_split(accepted_bank_history(spark, base_dir), "label", "row_no", 0.2, SM.DEFAULT_SEED))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    model = fit_bank_model(train)
    version = new_version("bank_forest")
    store.save(model, version)
    marked = F.lit(version).alias("model_version")
    store.write("bank_numeric_profile", P.numeric_summary(P.long_values(train, {c: c for c in S.BANK_NUMERIC})).select("*", marked))
    store.write("bank_categorical_profile", P.categorical_profile(train, {c: c for c in cats}).select("*", marked))
    scored = _with_scores(model, test).withColumn("_k", F.lit(1))
    m = M.binary_metrics(M.confusion(scored, ["_k"], "label", "prediction"), ["_k"])
    r = M.ranking_quality(scored, ["_k"], "label", "probability")
    counts = split.groupBy().agg(F.count_if(F.col("split") == "train").alias("train_samples"),
                                 F.count_if(F.col("split") == "test").alias("test_samples"))
    row = counts.join(m.join(r, "_k"), how="inner").first()
    store.register({"dataset": BANK_DATASET, "version": version, "model_type": "random_forest", "f1": row.f1,
                    "precision": row.precision, "recall": row.recall, "roc_auc": row.roc_auc, "accuracy": row.accuracy,
                    "train_samples": row.train_samples, "test_samples": row.test_samples,
                    "numeric_features": list(S.BANK_NUMERIC), "categorical_features": cats, "registered_at": _now()})
    names = ["train_samples", "test_samples", "macro_f1", "precision", "recall", "roc_auc"]
    return spark.createDataFrame([tuple(row[n] for n in names)], "train_samples bigint, test_samples bigint, "
                                 "macro_f1 double, precision double, recall double, roc_auc double")


def _labelled_bank_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bank events with a true label, in the columns and the spelling of the accepted history."""
    events = I.bank_events(spark, base_dir).where(F.col("true_label").isNotNull())
    names = {S.BANK_HISTORY_RENAMES.get(f, f): f for f in S.BANK_CATEGORICAL}
    return events.select("event_id", F.col("true_label").cast("int").alias("label"), *S.BANK_NUMERIC,
                         *[F.lower(F.trim(names[c])).alias(c) for c in BANK_CATEGORIES])


def retrain_bank_model(spark: SparkSession, base_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Retrain the term-deposit model with labelled events, compare it with production on others of them, promote or reject.

    Both models are judged by macro F1 on a seeded fifth of the events; the candidate learns from the rest of them and
    from what the model in production learned of the history. Without labelled events nothing is trained.
    """
    store = store or model_store(spark, base_dir)
    if store.active(BANK_DATASET) is None:
        train_bank_model(spark, base_dir, store)
    before = store.active(BANK_DATASET)
    events = store.write("bank_events", SM.stratified_split(_labelled_bank_events(spark, base_dir), "label", "event_id", 0.2, SM.DEFAULT_SEED))
    test = events.where(F.col("split") == "test").withColumn("_k", F.lit(1))
    columns = ["label", *S.BANK_NUMERIC, *BANK_CATEGORIES]
    train = store.read("bank_split").unionByName(events, allowMissingColumns=True).where(F.col("split") == "train").select(columns)
    n_train, n_test = train.count(), test.count()
    schema = "old_f1 double, new_f1 double, status string, train_samples bigint, test_samples bigint"
    if not n_test:
        return spark.createDataFrame([], schema)
    version = new_version("retrained_bank_forest")
    store.save(fit_bank_model(train), version)
    old, new = (M.binary_metrics(M.confusion(_with_scores(store.load(v), test), ["_k"], "label", "prediction"), ["_k"]).first()
                for v in (before, version))
    status = "SUCCESS" if new.macro_f1 >= old.macro_f1 - PROMOTION_TOLERANCE else "REJECTED"
    out = spark.createDataFrame([(old.macro_f1, new.macro_f1, status, n_train, n_test)], schema)
    out.select("*", F.lit(_now()).alias("logged_at"), F.lit(before).alias("baseline_version"), F.lit(version).alias("candidate_version")) \
        .write.mode("append").parquet(store.path("bank_retrain_log"))
    if status == "SUCCESS":
        store.register({"dataset": BANK_DATASET, "version": version, "model_type": "random_forest", "f1": new.f1, "precision": new.precision,
                        "recall": new.recall, "accuracy": new.accuracy, "train_samples": n_train, "test_samples": n_test,
                        "numeric_features": list(S.BANK_NUMERIC), "categorical_features": BANK_CATEGORIES,
                        "trigger_reason": "Sustained drift", "registered_at": _now()})
    return out


def _with_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction`` and the ``probability`` of class 1."""
    return model.transform(rows).withColumns(
        {"probability": vector_to_array("probability")[1], "prediction": F.col("prediction").cast("int")})


def score_bank_rows(spark: SparkSession, base_dir: str, rows: DataFrame, store: ModelStore | None = None) -> DataFrame:
    """Validated bank rows scored with the active term-deposit model, which is trained first if there is none."""
    store = store or model_store(spark, base_dir)
    if store.active(BANK_DATASET) is None:
        train_bank_model(spark, base_dir, store)
    return _with_scores(store.load(store.active(BANK_DATASET)), rows).select(*rows.columns, "prediction", "probability")


def delivered_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud models that were delivered as ONNX files: ``version`` and ``model_onnx``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/fraud_model_files.parquet")


def score_with_onnx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complete card event scored with the newest model that was delivered as an ONNX file."""
    newest = delivered_models(spark, base_dir).orderBy(F.char_length("version").desc(), F.desc("version")).first()
    events = I.card_events(spark, base_dir).where(ML.complete_rows(FEATURES))
    scores = onnx_scores({newest.version: bytes(newest.model_onnx)}, F.lit(newest.version), FEATURES)
    return events.select("event_id", scores.alias("_s")).select(
        "event_id", F.col("_s.prediction").cast("bigint").alias("label"), "_s.probability")


def scored_by_delivered_files(spark: SparkSession, base_dir: str):
    """A scorer for streams: each event is scored with the delivered file of its ``registry_version``.

    Only the files of versions that occur among the events are loaded.
    """
    def score(events: DataFrame) -> DataFrame:
        served = [r[0] for r in events.select("registry_version").distinct().collect() if r[0] is not None]
        files = delivered_models(spark, base_dir).where(F.col("version").isin(served)).collect()
        scores = onnx_scores({r.version: bytes(r.model_onnx) for r in files}, F.col("registry_version"), FEATURES)
        return events.withColumn("_s", scores).select("*", "_s.*").drop("_s")
    return score
