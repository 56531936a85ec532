"""Models that predict values missing from the feed.

Each model trains on rows that arrived before a cutoff date and predicts all other rows. Known labels are returned
alongside the predictions, so every run includes a holdout set for evaluation.
"""

import datetime as dt

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    expr,
    greatest,
    least,
    lit,
    log1p,
    log2,
    rint,
    split,
    when,
    zeroifnull,
)

from sectorpulse.functions.dates import arrived_before
from sectorpulse.functions.numbers import parse_number
from sectorpulse.functions.text import name_match_key, normalize_source_name
from sectorpulse.operators.joins import HotKeys, salted_join
from sectorpulse.operators.mentions import event_confidence
from sectorpulse.schemas import EVENT_ID, SECTORS
from sectorpulse.scratch import materialize

_NAME_SMOOTHING = 0.01

# Shrink each source's bias towards zero with a prior of this many unbiased mentions.
_SOURCE_PRIOR_MENTIONS = 20
# Later sentence positions are increasingly rare, so they are binned on a log scale with this many bins per doubling.
_SENTENCE_BANDS = 4

# Counts as of the time the feed first published the event.
_INITIAL_COUNT_COLUMNS = ("nummentions", "numsources", "numarticles")


def classify_sectors(
    events: DataFrame, cutoff: dt.date, num_features: int = 2**16
) -> DataFrame:
    """Predict each named actor's sector from the words in its name using naive Bayes.

    Trend aggregations drop events whose actor has no type. Actors with a non-sector type are not classified. Words are
    hashed into ``num_features`` buckets, which should exceed the vocabulary size.
    """
    sector = col("known_sector")
    eligible = events.withColumnRenamed("actor1type1code", "known_sector").filter(
        col("actor1name").isNotNull() & (sector.isNull() | sector.isin(*SECTORS))
    )
    in_training = sector.isNotNull() & arrived_before("dateadded", cutoff)
    names = materialize(
        eligible.groupBy(
            "actor1name", when(in_training, sector).alias("taught")
        ).count(),
        "actor-names",
    )
    to_predict = eligible.filter(~in_training).select(EVENT_ID, "actor1name", sector)
    hot_keys = HotKeys.of_counts(names.filter("taught IS NULL"), "actor1name", "count")
    predictions = salted_join(
        to_predict,
        _predict_sector_by_name(names, num_features),
        "actor1name",
        hot=hot_keys,
    )
    return predictions.select(*to_predict.columns, "predicted_sector", "probability")


def _predict_sector_by_name(names: DataFrame, num_features: int) -> DataFrame:
    """Train on names with a sector label in ``taught``, weighted by ``count``, and predict once per distinct name."""
    distinct_names = names.select("actor1name").distinct()
    labels = sorted(
        row.taught for row in names.select("taught").dropna().distinct().collect()
    )
    if not labels:
        return distinct_names.withColumns(
            {"predicted_sector": lit("BUS"), "probability": lit(1 / len(SECTORS))}
        )

    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )

    def with_features(df: DataFrame) -> DataFrame:
        return hasher.transform(
            df.withColumn("words", split(name_match_key("actor1name"), " "))
        )

    examples = with_features(names.dropna()).withColumn(
        "label", array_position(lit(labels), col("taught")) - 1
    )
    model = NaiveBayes(
        smoothing=_NAME_SMOOTHING, weightCol="count", probabilityCol="beliefs"
    ).fit(examples)
    predictions = model.transform(with_features(distinct_names)).withColumn(
        "beliefs", vector_to_array("beliefs")
    )
    argmax_position = array_position("beliefs", array_max("beliefs")).cast("int")
    return predictions.select(
        "actor1name",
        element_at(lit(labels), argmax_position).alias("predicted_sector"),
        array_max("beliefs").alias("probability"),
    )


def impute_confidence(mentions: DataFrame, cutoff: dt.date) -> DataFrame:
    """Estimate a mention's confidence from how and where it was extracted from the article, plus a per-source bias.

    Mentions with identical features are pre-aggregated, so the regression trains on a few weighted rows per source.
    """
    position = greatest(parse_number("sentenceid"), lit(0))
    features = {
        "verbatim": when(col("inrawtext").isin("0", "1"), col("inrawtext")).otherwise(
            "unknown"
        ),
        "translated": col("mentiondoctranslationinfo").isNotNull(),
        "sentence": zeroifnull((_SENTENCE_BANDS * log2(1 + position)).try_cast("int")),
    }
    featurized = mentions.withColumns(
        {**features, "source": coalesce(normalize_source_name(), lit(""))}
    )
    in_training = col("confidence").isNotNull() & arrived_before(
        "mentiontimedate", cutoff
    )
    output_cols = [EVENT_ID, "mentionidentifier", "mentiontimedate", "confidence"]
    to_predict = featurized.filter(~in_training).select(
        *output_cols, "source", *features
    )
    groups = materialize(
        featurized.groupBy("source", *features).agg(
            avg(when(in_training, col("confidence"))).alias("label"),
            count_if(in_training).alias("examples"),
            count_if(~in_training).alias("wanted"),
        ),
        "mention-traits",
    )
    if groups.filter("examples > 0").isEmpty():
        return to_predict.select(*output_cols, lit(50.0).alias("predicted_confidence"))

    encoded = FeatureHasher(
        inputCols=list(features),
        categoricalCols=["sentence"],
        outputCol="features",
        numFeatures=256,
    ).transform(groups)
    model = LinearRegression(weightCol="examples", regParam=0.01, solver="normal").fit(
        encoded.filter("examples > 0")
    )
    predictions = model.transform(encoded)
    # Safe to broadcast: one row per feature combination, and the range of a double allows at most 4,096 sentence bins.
    baselines = predictions.groupBy(*features).agg(
        F.max("prediction").alias("expected")
    )
    sources = predictions.groupBy("source").agg(
        expr(
            f"nvl(sum(examples * (label - prediction)), 0) / (sum(examples) + {_SOURCE_PRIOR_MENTIONS}) AS bias"
        ),
        F.sum("wanted").alias("wanted"),
    )
    with_bias = salted_join(
        to_predict,
        sources.drop("wanted"),
        "source",
        hot=HotKeys.of_counts(sources, "source", "wanted"),
    )
    estimate = _clamp(col("expected") + col("bias"), 0, 100)
    return with_bias.join(broadcast(baselines), list(features)).select(
        *output_cols, estimate.alias("predicted_confidence")
    )


def predict_breakouts(
    events: DataFrame, mentions: DataFrame, cutoff: dt.date, min_mentions: int = 5
) -> DataFrame:
    """Predict the probability that an event reaches ``min_mentions``, using logistic regression on its own fields."""
    features = {
        **{
            name: F.round(log1p(_clamp(parse_number(name), 0, 1e6)), 1)
            for name in _INITIAL_COUNT_COLUMNS
        },
        "tone_strength": rint(_clamp(F.abs(parse_number("avgtone")), 0, 100)),
        "impact_strength": rint(F.abs("goldsteinscale")),
        "is_root": col("isrootevent") == "1",
        **{f"is_class_{value}": col("quadclass") == value for value in "234"},
    }
    featurized = (
        events.filter(col(EVENT_ID).isNotNull())
        .groupBy(EVENT_ID)
        .agg(
            bool_or(arrived_before("dateadded", cutoff)).alias("in_training"),
            *(
                zeroifnull(F.max(feature.cast("double"))).alias(name)
                for name, feature in features.items()
            ),
        )
    )
    label = (zeroifnull("mention_count") >= min_mentions).alias("widely_reported")
    labelled = materialize(
        featurized.join(event_confidence(mentions), EVENT_ID, "left").select(
            *featurized.columns, label
        ),
        "signals",
    )
    probability = _fit_logistic(
        labelled.filter("in_training"), list(features), "widely_reported"
    )
    return labelled.filter("NOT in_training").select(
        EVENT_ID, "widely_reported", probability.alias("probability")
    )


def _fit_logistic(
    training: DataFrame, feature_cols: list[str], label_col: str
) -> Column:
    """Fit a logistic regression and return a column expression for the probability of ``label_col``.

    Features are coarsely binned, so most rows are duplicates. The solver runs on one weighted row per combination.
    """
    grouped = materialize(
        training.groupBy(
            *feature_cols, col(label_col).cast("double").alias("label")
        ).count(),
        "examples",
    )
    num_examples, num_positives = grouped.selectExpr(
        "nvl(sum(count), 0)", "nvl(sum(count * label), 0)"
    ).first()
    if num_positives in (0, num_examples):
        return lit((num_positives + 1) / (num_examples + 2))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        grouped
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=25, tol=1e-4
    ).fit(assembled)
    terms = (
        weight * col(name)
        for name, weight in zip(feature_cols, model.coefficients.tolist(), strict=True)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def _clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, mapping null to ``low``."""
    return least(greatest(value, lit(low)), lit(high))
