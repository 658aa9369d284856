"""Models over the event stream: journey conversion propensity and purchase anomalies.

Training runs on Spark ML (distributed gradient aggregation), feature building on
DataFrame aggregates, so both scale with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.steps import first_by_time
from eventflow.functions.time import instant, plus, to_micros
from eventflow.llm.staging import staged
from eventflow.operators.customers import current_profiles, enrich_events
from eventflow.operators.sequence import with_neighbor, with_running_totals, with_trailing_count
from eventflow.session import ensure_checkpoint_dir

EARLY_TYPES = ("ad_impression", "ad_click", "landing_page_view", "add_to_cart")
JOURNEY_COLUMNS = ("tracking_id", "ts", "user_id", "event_type", "ad_platform", "device")
CATEGORICAL = ("ad_platform", "device", "country_code")
NUMERIC = ("early_impressions", "early_clicks", "early_views", "early_adds", "early_span", "start_hour",
           "prior_journeys")


def journey_features(events: DataFrame, profiles: DataFrame, horizon="2 minutes", open_after="1 hour",
                     as_of=None) -> DataFrame:
    """Per journey: features from its first ``horizon`` of funnel activity, the label
    (ended in a purchase) and whether it is still open.

    Only impressions, clicks, landing views and cart adds inside the horizon are
    used, so nothing that happens later changes a feature. A journey is open when it
    has no purchase and its last event lies within ``open_after`` of ``as_of``; its
    label is NULL, as the outcome is unknown. Events after ``as_of`` are ignored. By
    default it is the time of the newest event.
    """
    if as_of is None:
        as_of = events.agg(F.max("ts")).first()[0]
    journeys = events.filter(F.col("tracking_id").isNotNull() & (F.col("ts") <= instant(as_of)))
    spans = journeys.groupBy("tracking_id").agg(
        first_by_time(F.col("user_id")).alias("user_id"),
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
        F.coalesce(F.bool_or(F.col("event_type") == "purchase"), F.lit(False)).alias("purchased"))
    early = (journeys.join(spans.select("tracking_id", "started_at"), "tracking_id")
             .filter(F.col("event_type").isin(*EARLY_TYPES) & (F.col("ts") <= plus(F.col("started_at"), horizon)))
             .groupBy("tracking_id").agg(
                 first_by_time(F.col("ad_platform"), F.col("ad_platform").isNotNull()).alias("ad_platform"),
                 first_by_time(F.col("device"), F.col("device").isNotNull()).alias("device"),
                 F.count_if(F.col("event_type") == "ad_impression").alias("early_impressions"),
                 F.count_if(F.col("event_type") == "ad_click").alias("early_clicks"),
                 F.count_if(F.col("event_type") == "landing_page_view").alias("early_views"),
                 F.count_if(F.col("event_type") == "add_to_cart").alias("early_adds"),
                 ((F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / F.lit(1e6)).alias("early_span")))
    prior = with_running_totals(spans.select("tracking_id", "user_id", F.col("started_at").alias("ts")),
                                ["user_id"], ["ts", "tracking_id"], sums={"prior_journeys": F.lit(1)}, maxes={})
    country = current_profiles(profiles).select("user_id", "country_code")
    features = (spans.join(early, "tracking_id", "left").join(prior.select("tracking_id", "prior_journeys"),
                                                              "tracking_id", "left")
                .join(country, "user_id", "left"))
    is_open = ~F.col("purchased") & (plus(F.col("ended_at"), open_after) > instant(as_of))
    return features.select(
        "tracking_id", "user_id", *CATEGORICAL,
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in NUMERIC if c != "start_hour"],
        F.hour(F.col("started_at")).cast("double").alias("start_hour"),
        F.when(~is_open, F.col("purchased").cast("double")).alias("label"), is_open.alias("open"))


def _split(tracking_id, test_share: float = 0.2):
    """A stable train/test assignment from a hash of the journey id."""
    return F.when(F.pmod(F.xxhash64(tracking_id), F.lit(1000)) < int(test_share * 1000), F.lit("test")) \
        .otherwise(F.lit("train"))


def conversion_propensity(events: DataFrame, profiles: DataFrame, horizon="2 minutes",
                          open_after="1 hour", as_of=None) -> DataFrame:
    """Train a logistic model of purchase from early journey activity and score every journey.

    Closed journeys are split by a hash of their id into train and test sets; open
    journeys are scored only. Returns tracking_id, user_id, split, label (NULL while
    open) and the predicted purchase probability.
    """
    # The features read the events several times; stored once, they are decoded and freed of copies once.
    events = staged(events.select("event_id", *JOURNEY_COLUMNS), "journey-events")
    feats = journey_features(events, profiles, horizon, open_after, as_of)
    labelled = feats.withColumn("split", F.when(F.col("open"), F.lit("open")).otherwise(_split(F.col("tracking_id"))))
    # Fitting passes over the features several times (indexers, encoder, optimizer
    # iterations); a reliable checkpoint computes them once and cuts the lineage.
    ensure_checkpoint_dir(labelled.sparkSession)
    labelled = labelled.checkpoint()
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(NUMERIC) + [f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    model = Pipeline(stages=[*indexers, encoder, assembler,
                             LogisticRegression(maxIter=50, regParam=0.01, labelCol="label")]) \
        .fit(labelled.filter(F.col("split") == "train"))
    scored = model.transform(labelled)
    return scored.select("tracking_id", "user_id", "split", "label",
                         vector_to_array(F.col("probability"))[1].alias("probability"))


def purchase_anomalies(events: DataFrame, profiles: DataFrame, min_history: int = 3, threshold: float = 3.0,
                       burst_window="10 minutes", address_limit: int = 50) -> DataFrame:
    """Score each purchase against the same user's earlier purchase rhythm.

    The feature is the log of the seconds since the user's previous purchase. Each
    purchase is compared with the mean and standard deviation of that feature over
    the user's strictly earlier purchases (running totals, so nothing after the
    purchase is used). ``score`` is how many standard deviations faster than usual
    the purchase came; with fewer than ``min_history`` earlier gaps there is no
    score. ``recent_purchases`` counts the user's purchases in the trailing
    ``burst_window``, ``address_purchases`` those of all users with the same profile
    IP address (0 without one). A purchase is anomalous when its score exceeds
    ``threshold`` or its address reaches ``address_limit``.
    """
    purchases = events.filter(F.col("event_type") == "purchase").select("event_id", "user_id", "ts")
    seq = with_neighbor(purchases, ["user_id"], ["ts", "event_id"], ["ts"], direction="prev", prefix="prev_")
    gap = (F.unix_micros(F.col("ts")) - F.unix_micros(F.col("prev_ts"))) / F.lit(1e6)
    with_gap = seq.withColumn("gap_seconds", gap).withColumn("x", F.log1p(F.col("gap_seconds")))
    has_x = F.col("x").isNotNull()
    running = with_running_totals(
        with_gap, ["user_id"], ["ts", "event_id"],
        sums={"n": has_x.cast("long"), "sx": F.coalesce(F.col("x"), F.lit(0.0)),
              "sxx": F.coalesce(F.col("x") * F.col("x"), F.lit(0.0))}, maxes={})
    mean = F.col("sx") / F.col("n")
    std = F.sqrt(F.greatest(F.col("sxx") / F.col("n") - mean * mean, F.lit(0.0)))
    score = F.when((F.col("n") >= min_history) & has_x,
                   (mean - F.col("x")) / F.greatest(std, F.lit(0.1)))
    burst = to_micros(burst_window)
    by_user = with_trailing_count(purchases, ["user_id"], burst, name="recent_purchases")
    by_address = with_trailing_count(enrich_events(purchases, profiles, ("ip_address",)), ["ip_address"], burst,
                                     name="address_purchases")
    scored = running.select("event_id", "user_id", "ts", "gap_seconds", score.alias("score"))
    return (scored.join(by_user.select("event_id", "recent_purchases"), "event_id")
            .join(by_address.select("event_id", "address_purchases"), "event_id", "left")
            .withColumn("address_purchases", F.coalesce("address_purchases", F.lit(0)))
            .withColumn("anomalous", F.coalesce(F.col("score") > F.lit(threshold), F.lit(False))
                        | (F.col("address_purchases") >= address_limit)))
