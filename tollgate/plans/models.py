"""Learned and statistical models over the stored tables, built on Spark MLlib.

Training runs distributed (tree learners aggregate statistics across executors);
scoring is a narrow projection. Holdouts are fixed by a hash of the business key,
so a rerun on the same data evaluates on the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import LDA
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    CountVectorizer,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate import contracts as K
from tollgate.functions import without_nulls
from tollgate.functions.sizing import broadcast_if_small
from tollgate.operators.versions import dedupe_table
from tollgate.session import cut_lineage

# Share of labelled rows held out for evaluation, selected by key hash.
HOLDOUT_PERCENT = 20


def in_holdout(key: Column) -> Column:
    """True for the fixed ~20% of keys whose hash falls in the holdout."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < HOLDOUT_PERCENT


def _categorical_stages(columns: list[str]) -> tuple[list, list[str]]:
    idx = StringIndexer(
        inputCols=columns, outputCols=[f"{c}_idx" for c in columns], handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in columns], outputCols=[f"{c}_vec" for c in columns],
                        handleInvalid="keep")
    return [idx, enc], [f"{c}_vec" for c in columns]


def _numeric(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(-1.0))


@dataclass
class ModelRun:
    scores: DataFrame
    model: PipelineModel | None
    holdout_metric: float
    baseline_metric: float | None = None


# -- warranty approval -----------------------------------------------------------------
APPROVAL_CATEGORICAL = ["claim_type", "component", "brand", "model", "fuel_type", "transmission", "dealer_id"]
APPROVAL_NUMERIC = ["log_amount", "model_year", "age_days", "desc_chars", "engine_cc", "dates_agree", "claim_month"]


def approval_features(claims: DataFrame, vehicles: DataFrame) -> DataFrame:
    c = dedupe_table(claims, K.WARRANTY_CLAIMS, [
        "vehicle_id", "claim_type", "component", "brand", "model", "dealer_id", "claim_amount", "model_year",
        "claim_date", "purchase_date", "defect_description", "claim_status",
    ])
    v = vehicles.where(F.col("vehicle_id").isNotNull()).groupBy("vehicle_id").agg(
        F.max(F.struct("fuel_type", "transmission", "engine_cc", "purchase_date")).alias("v")
    )
    j = c.join(v, "vehicle_id", "left")
    label = F.when(F.col("claim_status").isin("Approved", "Paid"), 1.0).when(F.col("claim_status") == "Rejected", 0.0)
    return j.select(
        "claim_id",
        "claim_status",
        label.alias("label"),
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in ["claim_type", "component", "brand", "model", "dealer_id"]],
        F.coalesce(F.col("v.fuel_type"), F.lit("(none)")).alias("fuel_type"),
        F.coalesce(F.col("v.transmission"), F.lit("(none)")).alias("transmission"),
        _numeric(F.log1p(F.greatest(F.col("claim_amount"), F.lit(0.0)))).alias("log_amount"),
        _numeric(F.col("model_year")).alias("model_year"),
        _numeric(F.datediff("claim_date", "purchase_date")).alias("age_days"),
        _numeric(F.length("defect_description")).alias("desc_chars"),
        _numeric(F.col("v.engine_cc")).alias("engine_cc"),
        F.col("purchase_date").eqNullSafe(F.col("v.purchase_date")).cast("double").alias("dates_agree"),
        _numeric(F.month("claim_date")).alias("claim_month"),
    )


def warranty_approval(claims: DataFrame, vehicles: DataFrame, seed: int = 7) -> ModelRun:
    """Probability of approval for every claim still 'Submitted'.

    Trained on decided claims outside the key-hash holdout; the holdout AUC is
    reported with the run.
    """
    feats = approval_features(claims, vehicles)
    labelled = feats.where(F.col("label").isNotNull())
    train = labelled.where(~in_holdout(F.col("claim_id")))
    test = labelled.where(in_holdout(F.col("claim_id")))
    stages, vecs = _categorical_stages(APPROVAL_CATEGORICAL)
    assembler = VectorAssembler(inputCols=vecs + APPROVAL_NUMERIC, outputCol="features")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.2, seed=seed)
    model = Pipeline(stages=[*stages, assembler, gbt]).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test)
    )
    pending = feats.where(F.col("claim_status") == "Submitted")
    scores = model.transform(pending).select(
        "claim_id", vector_to_array("probability")[1].alias("p_approve")
    )
    return ModelRun(scores, model, auc)


# -- repair hours ----------------------------------------------------------------------


def hours_features(orders: DataFrame) -> DataFrame:
    o = dedupe_table(orders, K.SERVICE_ORDERS, [
        "status", "actual_hours", "service_type", "component", "technician_level", "brand", "estimated_hours",
        "model_year", "mileage_in", "total_parts_cost", "is_warranty",
    ])
    return o.select(
        "order_id",
        "status",
        "actual_hours",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in ["service_type", "component", "technician_level", "brand"]],
        F.col("estimated_hours").cast("double").alias("_est"),
        _numeric(F.col("estimated_hours")).alias("estimated_hours"),
        _numeric(F.col("model_year")).alias("model_year"),
        _numeric(F.col("mileage_in")).alias("mileage_in"),
        _numeric(F.col("total_parts_cost")).alias("parts_cost"),
        _numeric(F.col("is_warranty")).alias("is_warranty"),
    )


# Attributes whose groups get their own hours ratio.
HOURS_GROUPS = ["service_type", "technician_level"]
# Weight of a wider group's figure beside that of a narrower one, in orders.
HOURS_PRIOR_ORDERS = 200
COST_PRIOR_ORDERS = 5


def _shrunk(value: Column, rows: Column, wider: Column, prior: int) -> Column:
    """``value`` of a group of ``rows``, drawn towards that of a wider group the fewer rows it has."""
    return F.when(value.isNull(), wider).otherwise((value * rows + wider * prior) / (rows + prior))


def repair_hours(orders: DataFrame) -> ModelRun:
    """Predicted labour hours for open and in-progress orders.

    Booked hours run proportional to planned hours with wide, symmetric noise, so the
    model is robust: the median ratio actual / planned per (service type, technician
    level), drawn towards that of all training rows, and this towards 1, the fewer rows
    support it. A prediction is planned hours times that ratio; orders without planned
    hours get the median booked hours. Medians come from quantile sketches, one grouped
    aggregate over the training rows.
    """
    feats = hours_features(orders)
    training = feats.where(
        (F.col("status") == "Completed") & F.col("actual_hours").isNotNull() & F.col("_est").isNotNull()
    ).withColumn("ratio", F.when(F.col("_est") > 0, F.col("actual_hours") / F.col("_est")))
    train = training.where(~in_holdout(F.col("order_id")))
    test = training.where(in_holdout(F.col("order_id")))
    overall = train.agg(
        F.percentile_approx("ratio", 0.5, 10_000).alias("r"), F.count("ratio").alias("n"),
        F.percentile_approx("actual_hours", 0.5, 10_000).alias("h"),
    ).select(_shrunk(F.col("r"), F.col("n"), F.lit(1.0), HOURS_PRIOR_ORDERS).alias("r"), "h")
    by_group = broadcast_if_small(cut_lineage(train.groupBy(*HOURS_GROUPS).agg(
        F.percentile_approx("ratio", 0.5, 10_000).alias("_gr"), F.count("ratio").alias("_gn")
    )))
    overall_ratio, overall_hours = overall.select("r").scalar(), overall.select("h").scalar()

    def scored(df: DataFrame) -> DataFrame:
        j = df.join(by_group, HOURS_GROUPS, "left")
        ratio = _shrunk(F.col("_gr"), F.col("_gn"), overall_ratio, HOURS_PRIOR_ORDERS)
        hours = F.when(F.col("_est") > 0, F.col("_est") * ratio).otherwise(overall_hours)
        return j.withColumn("predicted_hours", F.greatest(hours, F.lit(0.0)))

    m = scored(test).agg(
        F.avg(F.abs(F.col("predicted_hours") - F.col("actual_hours"))).alias("mae"),
        F.avg(F.abs(F.col("_est") - F.col("actual_hours"))).alias("base"),
    ).first()
    open_orders = feats.where(F.col("status").isin("Open", "In Progress"))
    scores = scored(open_orders).select("order_id", "predicted_hours")
    return ModelRun(scores, None, float(m["mae"] or 0.0), float(m["base"] or 0.0))


# -- cost anomalies --------------------------------------------------------------------
# An order is flagged when its cost is this many robust deviations from its peers.
ANOMALY_Z = 3.5
PEERS = ["service_type", "brand", "model"]


def _with_median(df: DataFrame, value: str, groups: list[str], name: str) -> DataFrame:
    """Add the median of ``value`` per group and its number of rows (``<name>_n``); nulls form groups too."""
    medians = df.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(
        F.percentile_approx(value, 0.5, 10_000).cast("double").alias(name), F.count(value).alias(f"{name}_n")
    )
    same = reduce(Column.__and__, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups])
    return df.join(broadcast_if_small(cut_lineage(medians)), same, "left").drop(*[f"_{g}" for g in groups])


def cost_anomaly_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Score each order's cost against what its service type, vehicle and dealer lead to expect.

    The expected cost is the median of the order's service type, brand and model, drawn
    towards that of the service type the fewer orders they have, times how the dealer's
    orders usually compare with it. The score is a robust z-score: the distance to the
    expected cost in units of the peers' median distance. Billing checks add reasons: a
    negative total, totals that do not add up, and item lines that disagree.
    """
    o = dedupe_table(orders, K.SERVICE_ORDERS, [
        "dealer_id", "service_type", "brand", "model", "total_cost", "total_parts_cost", "total_labor_cost",
    ])

    def of_peers(df: DataFrame, value: str, name: str) -> DataFrame:
        df = _with_median(_with_median(df, value, PEERS[:1], "_wide"), value, PEERS, "_near")
        return df.withColumn(
            name, _shrunk(F.col("_near"), F.col("_near_n"), F.col("_wide"), COST_PRIOR_ORDERS)
        ).drop("_wide", "_wide_n", "_near", "_near_n")

    o = of_peers(o, "total_cost", "_peers")
    o = o.withColumn("_ratio", F.when(F.col("_peers") > 0, F.col("total_cost") / F.col("_peers")))
    o = _with_median(o, "_ratio", ["dealer_id"], "_dealer")
    dealer = _shrunk(F.col("_dealer"), F.col("_dealer_n"), F.lit(1.0), COST_PRIOR_ORDERS)
    o = o.withColumn("expected_cost", F.col("_peers") * dealer)
    o = of_peers(o.withColumn("_off", F.abs(F.col("total_cost") - F.col("expected_cost"))), "_off", "usual_distance")
    i = dedupe_table(items, K.SERVICE_ORDER_ITEMS, ["order_id", "total_price"]).groupBy("order_id").agg(F.sum("total_price").alias("items_total"))
    j = o.join(i, "order_id", "left")
    # 1.4826 median distances make one standard deviation where costs are normally distributed.
    z = (F.col("total_cost") - F.col("expected_cost")) / F.greatest(F.col("usual_distance") * 1.4826, F.lit(1.0))
    reasons = without_nulls(
        F.array(
            F.when(F.abs(z) > ANOMALY_Z, F.lit("unusual_for_peers")),
            F.when(F.col("total_cost") < 0, F.lit("negative_total")),
            F.when(
                F.abs(F.col("total_cost") - F.col("total_parts_cost") - F.col("total_labor_cost")) > 1,
                F.lit("parts_plus_labour_differs"),
            ),
            F.when(F.abs(F.col("items_total") - F.col("total_cost")) > 1, F.lit("items_differ")),
        )
    )
    return j.select(
        "order_id", "dealer_id", "service_type", "brand", "model", "total_cost", "expected_cost",
        "usual_distance", "items_total", z.alias("robust_z"), reasons.alias("reasons"),
        (F.size(reasons) > 0).alias("is_anomaly"),
    )


# -- parts demand forecast -------------------------------------------------------------
# Smoothing weight of the newest week, and weeks forecast ahead.
SMOOTHING_ALPHA = 0.3
FORECAST_WEEKS = 4


def weekly_part_demand(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Quantity per (dealer_id, part_number, week_start), for weeks with an order. Labour
    lines are excluded."""
    i = dedupe_table(items, K.SERVICE_ORDER_ITEMS, ["order_id", "part_number", "order_date", "quantity"]).where(
        F.col("part_number").isNotNull() & (F.col("part_number") != K.LABOUR_PART_NUMBER)
        & F.col("order_date").isNotNull()
    )
    o = dedupe_table(orders, K.SERVICE_ORDERS, ["dealer_id"]).select("order_id", "dealer_id")
    week = F.date_trunc("week", F.col("order_date")).cast("date")
    return i.join(o, "order_id").groupBy("dealer_id", "part_number", week.alias("week_start")).agg(
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("double").alias("quantity")
    )


def smoothed_demand(weekly: DataFrame, last: Column, alpha: float) -> DataFrame:
    """Smoothed level of each (dealer, part) after the week ``last``.

    The level begins at the first week's quantity and moves by ``alpha`` towards each later
    week's. Written out, that is ``sum(alpha * (1 - alpha)^age * quantity)`` plus what is left
    of the first week. Weeks without demand add nothing, so they need no rows.
    """
    w = weekly.withColumn("_last", last).withColumn("_age", (F.datediff("_last", "week_start") / 7).cast("int"))
    decayed = F.pow(F.lit(1 - alpha), F.col("_age")) * F.col("quantity")
    weeks = F.max("_age") + 1
    return w.groupBy("dealer_id", "part_number", "_last").agg(
        (alpha * F.sum(decayed) + (1 - alpha) * F.max_by(decayed, "_age")).alias("level"),
        weeks.cast("bigint").alias("history_weeks"),
        (F.sum(F.when(F.col("_age") < 4, F.col("quantity")).otherwise(0.0)) / F.least(weeks, F.lit(4))).alias("recent_4wk_mean"),
    )


def parts_demand_forecast(items: DataFrame, orders: DataFrame, alpha: float = SMOOTHING_ALPHA,
                          horizon: int = FORECAST_WEEKS) -> DataFrame:
    """Weekly demand forecast per (dealer, part) by simple exponential smoothing.

    A series runs from its first order to the last week of all. See :func:`smoothed_demand`;
    the level is the forecast for each of the next ``horizon`` weeks. History length and
    recent mean are given for context.
    """
    weekly = weekly_part_demand(items, orders)
    level = smoothed_demand(weekly, weekly.agg(F.max("week_start")).scalar(), alpha)
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    return level.select("dealer_id", "part_number", "level", "history_weeks", "recent_4wk_mean", "_last",
                        ahead.alias("step")).select(
        "dealer_id",
        "part_number",
        F.date_add("_last", F.col("step") * 7).alias("week_start"),
        F.col("step").cast("int").alias("weeks_ahead"),
        F.col("level").alias("forecast_quantity"),
        "history_weeks",
        "recent_4wk_mean",
    )


# -- defect text topics ----------------------------------------------------------------
# Function words of the two languages of the descriptions, left out of topic terms.
INDONESIAN_STOP_WORDS = [
    "yang", "dan", "di", "ke", "dari", "ini", "itu", "dengan", "untuk", "pada", "saat", "ada", "tidak",
    "sudah", "akan", "juga", "atau", "karena", "setelah", "sangat", "masih", "lagi", "bisa", "dalam",
    "oleh", "sebagai", "telah", "agak", "kadang", "terjadi", "sering", "mobil", "kendaraan", "saya",
]
TOPICS = 8
# Words of a description that its component counts as; it links descriptions of different languages.
COMPONENT_WORDS = 5


def defect_topics(claims: DataFrame, k: int = TOPICS, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Group claim defect descriptions into ``k`` themes with LDA over word counts.

    Text is lower-cased and split on non-letters (accents kept), English and
    Indonesian function words removed, the claim's component added. Returns (per-claim topic and weight, per-topic
    top terms).
    """
    c = dedupe_table(claims, K.WARRANTY_CLAIMS, ["defect_description", "component"]).where(
        F.col("defect_description").isNotNull()
    )
    component = F.repeat(F.concat(F.lit(" "), F.col("component")), F.lit(COMPONENT_WORDS))
    text = c.select("claim_id", F.lower(F.concat_ws("", "defect_description", component)).alias("text"))
    tok = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}]+")
    stops = StopWordsRemover.loadDefaultStopWords("english") + INDONESIAN_STOP_WORDS
    rm = StopWordsRemover(inputCol="words", outputCol="terms", stopWords=stops)
    words = rm.transform(tok.transform(text)).select(F.explode("terms")).distinct().count()
    cv = CountVectorizer(inputCol="terms", outputCol="counts", vocabSize=max(words, 1))
    lda = LDA(k=k, maxIter=30, seed=seed, featuresCol="counts", topicDistributionCol="mix", optimizer="online",
              subsamplingRate=1.0)
    model = Pipeline(stages=[tok, rm, cv, lda]).fit(text)
    vocab = model.stages[2].vocabulary
    topics = model.stages[3].describeTopics(6).collect()
    topic_terms = claims.sparkSession.createDataFrame(
        [(t["topic"], [vocab[i] for i in t["termIndices"]]) for t in topics], "topic int, top_terms array<string>"
    )
    mix = vector_to_array(F.col("mix"))
    scored = model.transform(text).select("claim_id", mix.alias("_mix"))
    best = F.array_max(F.col("_mix"))
    per_claim = scored.select(
        "claim_id",
        F.array_position(F.col("_mix"), best).cast("int").alias("_pos"),
        best.alias("topic_weight"),
    ).select("claim_id", (F.col("_pos") - 1).alias("topic"), "topic_weight")
    return per_claim, topic_terms
