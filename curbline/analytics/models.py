"""Models trained on reads, laps and the registry.

Training rows are pre-aggregated by distinct feature combination, so the models are fitted on
small weighted tables regardless of the number of reads.
"""

import string
from datetime import date, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbline.analytics.parking import lap_occupancy
from curbline.functions import clock
from curbline.functions.fields import ascii_upper
from curbline.operators.joins import lookup_join
from curbline.operators.road_match import match_reads
from curbline.scratch import checkpoint

DAY_PARTS = ("night", "morning", "afternoon", "evening")

# Prior standard deviation of a feature's effect on the log-odds of an infraction. It sets the
# regularization, which shrinks the effect of rare values, such as a small district, toward zero.
_EFFECT_STDDEV = 0.3

# After this many laps, a street's own history outweighs the estimate from its attributes.
_SHRINKAGE_PRIOR_LAPS = 3

_OCCUPANCY_FEATURES = [
    "places",
    "one_way_places",
    "places_unknown",
    "classe",
    "day_part",
    "weekend",
]
_OCCUPANCY_NUM_FEATURES = 256
_RISK_FEATURES = ["hour", "weekend", "province", "classe", "two_way", "arrondissement"]
_RISK_NUM_FEATURES = 4096
_NUM_FOLDS = 10
_K_MEANS_ATTEMPTS = 20


def risk_features(reads: DataFrame, roads: DataFrame) -> DataFrame:
    """Build the `label` and the time and street features for reads checked for infractions."""
    checked_reads = match_reads(reads.where("ind_infraction IN (0, 1)"), roads)
    attributes = roads.select("segment", "classe", "sens_cir", "arrondissement")
    return lookup_join(
        checked_reads, attributes, ["segment"], "left", spread_by=["sk_f_lect"]
    ).select(
        "sk_f_lect",
        "date_lecture",
        F.col("ind_infraction").alias("label"),
        clock.local_hour("horodatage_lecture").cast("string").alias("hour"),
        clock.is_weekend("date_lecture").alias("weekend"),
        ascii_upper(F.col("province_plaque")).alias("province"),
        F.col("classe").cast("string"),
        (F.col("sens_cir") == 0).alias("two_way"),
        "arrondissement",
    )


def fit_infraction_risk(features: DataFrame, cutoff: date, model_dir: str) -> None:
    """Fit and save a logistic regression of infractions on `risk_features` before `cutoff`."""
    feature_counts = (
        features.where(F.col("date_lecture") < cutoff)
        .groupBy("label", *_RISK_FEATURES)
        .agg(F.count("*").cast("double").alias("weight"))
    )
    # A pseudo-count of 0.5 per label keeps the fit defined when the training data lacks a class.
    labels = features.sparkSession.range(2, numPartitions=1)
    prior = labels.selectExpr("int(id) AS label", "0.5D AS weight")
    weighted = feature_counts.unionByName(prior, allowMissingColumns=True)
    training = checkpoint(weighted, weight=F.sum("weight"))
    regression = LogisticRegression(
        weightCol="weight",
        regParam=1 / (_EFFECT_STDDEV**2 * training.totals["weight"]),
        standardization=False,
        tol=1e-5,
    )
    regression.fit(
        _hash_features(training.frame, _RISK_FEATURES, _RISK_NUM_FEATURES)
    ).save(model_dir)


def score_infraction_risk(features: DataFrame, model_dir: str) -> DataFrame:
    """Return each read's `label` and infraction probability (`risk`) from the saved model."""
    hashed = _hash_features(features, _RISK_FEATURES, _RISK_NUM_FEATURES)
    scored = LogisticRegressionModel.load(model_dir).transform(hashed)
    risk = vector_to_array(F.col("probability"))[1].alias("risk")
    return scored.select("sk_f_lect", "label", risk)


def fit_occupancy(
    laps: DataFrame, roads: DataFrame, cutoff: datetime, model_dir: str
) -> None:
    """Fit and save a model of plates per lap, using the laps that started before `cutoff`.

    A linear model captures the effects of street attributes and time of day. Each street with
    history also gets a residual offset, shrunk toward zero when it has few laps.
    """
    features = _occupancy_features(laps.where(F.col("horodatage_tour") < cutoff), roads)
    aggregated = checkpoint(
        features.groupBy("segment", *_OCCUPANCY_FEATURES).agg(
            F.avg("plates").alias("label"), F.count("*").alias("weight")
        )
    ).frame
    # A dummy zero-plate lap with negligible weight keeps the fit defined when there is no history.
    prior = laps.sparkSession.range(1, numPartitions=1).selectExpr(
        "0D AS label", "1e-6 AS weight"
    )
    training = _hash_features(
        aggregated.unionByName(prior, allowMissingColumns=True),
        _OCCUPANCY_FEATURES,
        _OCCUPANCY_NUM_FEATURES,
    )
    model = LinearRegression(weightCol="weight", regParam=0.01, solver="normal").fit(
        training
    )
    model.save(f"{model_dir}/common")
    offset = F.expr(
        f"sum(weight * (label - prediction)) / (sum(weight) + {_SHRINKAGE_PRIOR_LAPS}) AS offset"
    )
    model.transform(training).groupBy("segment").agg(offset).write.parquet(
        f"{model_dir}/streets"
    )


def forecast_occupancy(laps: DataFrame, roads: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's `predicted` plate count for each `segment` and `horodatage_tour`."""
    hashed = _hash_features(
        _occupancy_features(laps, roads), _OCCUPANCY_FEATURES, _OCCUPANCY_NUM_FEATURES
    )
    base_predictions = (
        LinearRegressionModel.load(f"{model_dir}/common")
        .transform(hashed)
        .select(*laps.columns, "prediction")
    )
    offsets = laps.sparkSession.read.parquet(f"{model_dir}/streets")
    predicted = F.greatest(F.col("prediction") + F.zeroifnull("offset"), F.lit(0.0))
    return lookup_join(base_predictions, offsets, ["segment"], "left").select(
        *laps.columns, predicted.alias("predicted")
    )


def score_plate_validity(registry: DataFrame, reads: DataFrame) -> DataFrame:
    """Return each registry row's `label` and `p_valid`, the probability that its plate is valid.

    Uses naive Bayes over the plate's letter/digit pattern, its lowest-scoring character and its
    read frequency. Plates are hashed into folds and scored from out-of-fold counts to prevent
    target leakage: a plate's own labels, from any project, never affect its score.
    """
    features = checkpoint(_plate_features(registry, reads)).frame
    counts = checkpoint(_out_of_fold_counts(features))
    base_rates = counts.frame.where("clue = 'any'").selectExpr(
        "fold", "(valid + 1) / (valid + invalid + 2) AS base"
    )
    with_counts = lookup_join(
        features.drop("valid", "invalid"), counts, ["clue", "fold"], "left"
    )
    with_counts = lookup_join(with_counts, counts.narrow(base_rates), ["fold"], "left")

    # Smooth each feature's counts with two pseudo-observations at the base rate.
    prior = "ln(base / (1 - base))"
    evidence = f"ln((valid + 2 * base) / (invalid + 2 * (1 - base))) - {prior}"
    log_odds = f"""max({prior}) + sum({evidence}) FILTER (WHERE NOT startswith(clue, 'has '))
        + coalesce(min({evidence}) FILTER (WHERE startswith(clue, 'has ')), 0)"""
    scores = (
        with_counts.fillna({"base": 0.5, "valid": 0, "invalid": 0})
        .groupBy("plaque")
        .agg(F.expr(f"1 / (1 + exp(-({log_odds}))) AS p_valid"))
    )
    labelled = registry.selectExpr("id_plaque", "plaque", "plaque_est_valide AS label")
    return lookup_join(labelled, scores, ["plaque"]).drop("plaque")


def cluster_occupancy_profiles(
    laps: DataFrame, roads: DataFrame, num_clusters: int = 3
) -> DataFrame:
    """Cluster streets with k-means on their mean occupancy in the four parts of the day."""
    day_part = F.floor(clock.local_hour("horodatage_tour") / 6)

    def mean_occupancy(condition: Column) -> Column:
        # Divide integer sums once, so rounding error cannot make equal profiles differ.
        return F.sum(F.when(condition, F.col("plates"))) / F.sum(
            F.when(condition, F.col("nb_places"))
        )

    overall_mean = mean_occupancy(F.lit(True))
    profiles = checkpoint(
        lap_occupancy(laps, roads)
        .groupBy("segment")
        .agg(
            *(
                F.coalesce(mean_occupancy(day_part == i), overall_mean).alias(part)
                for i, part in enumerate(DAY_PARTS)
            )
        )
    ).frame
    assignments = _assign_kmeans_clusters(profiles, num_clusters)
    centroids = assignments.groupBy("prediction").agg(
        F.min("segment").alias("first_segment"),
        F.struct(*(F.avg(part).alias(part) for part in DAY_PARTS)).alias("centre"),
    )
    # Sorting in a single array is safe because there are at most `num_clusters` centroids.
    numbered_centroids = (
        centroids.agg(
            F.sort_array(
                F.collect_list(F.struct("first_segment", "prediction", "centre"))
            ).alias("all")
        )
        .selectExpr("posexplode(all) AS (place, cluster)")
        .selectExpr("cluster.prediction", "cluster.centre", "place + 1 AS cluster_no")
    )
    squared_distance = " + ".join(
        f"pow({part} - centre.{part}, 2)" for part in DAY_PARTS
    )
    return lookup_join(assignments, numbered_centroids, ["prediction"]).selectExpr(
        "segment", *DAY_PARTS, "cluster_no", f"sqrt({squared_distance}) AS distance"
    )


def _plate_features(registry: DataFrame, reads: DataFrame) -> DataFrame:
    """Return one row per plate and feature (`clue`), with its `fold` and label counts."""
    label_counts = registry.groupBy("plaque").agg(
        F.count_if("plaque_est_valide").alias("valid"),
        F.count_if(~F.col("plaque_est_valide")).alias("invalid"),
    )
    read_stats = reads.groupBy("plaque").agg(
        F.count("*").alias("reads"),
        (F.min("date_lecture") < F.max("date_lecture")).alias("returned"),
    )
    char_classes = {
        "A": string.ascii_uppercase,
        "a": string.ascii_lowercase,
        "9": string.digits,
    }
    symbols = "".join(symbol * len(chars) for symbol, chars in char_classes.items())
    shape = F.concat(
        F.lit("shape "), F.translate("plaque", "".join(char_classes.values()), symbols)
    )
    frequency = F.expr("concat_ws(' ', 'seen', least(zeroifnull(reads), 3), returned)")
    characters = F.expr(
        "transform(array_distinct(split(plaque, '')), c -> 'has ' || c)"
    )
    return label_counts.join(read_stats, "plaque", "left").select(
        *label_counts.columns,
        F.pmod(F.hash("plaque"), F.lit(_NUM_FOLDS)).alias("fold"),
        F.explode(F.concat(F.array(F.lit("any"), shape, frequency), characters)).alias(
            "clue"
        ),
    )


def _out_of_fold_counts(features: DataFrame) -> DataFrame:
    """For each feature and fold, sum the feature's label counts over all other folds."""
    totals = [F.sum(label).alias(label) for label in ("valid", "invalid")]
    other_folds = F.expr(f"explode(array_remove(sequence(0, {_NUM_FOLDS - 1}), fold))")
    per_fold = features.groupBy("clue", "fold").agg(*totals)
    return per_fold.withColumn("fold", other_folds).groupBy("clue", "fold").agg(*totals)


def _assign_kmeans_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a cluster id as `prediction`, capping `num_clusters` at the distinct profile count."""
    assembler = VectorAssembler(inputCols=list(DAY_PARTS), outputCol="features")
    distinct_profiles = checkpoint(
        profiles.groupBy(*DAY_PARTS).agg(F.count("*").alias("weight"))
    )
    k = min(num_clusters, distinct_profiles.rows)
    if k < 2:
        return profiles.withColumn("prediction", F.lit(0))
    for seed in range(_K_MEANS_ATTEMPTS):
        kmeans = KMeans(k=k, weightCol="weight", maxIter=200, tol=1e-4, seed=seed)
        model = kmeans.fit(assembler.transform(distinct_profiles.frame))
        if all(model.summary.clusterSizes):
            return model.transform(assembler.transform(profiles)).drop("features")
    raise RuntimeError(f"k-means left one of {k} clusters empty from every start")


def _hash_features(df: DataFrame, columns: list[str], num_features: int) -> DataFrame:
    """Hash `columns` into `features`. With no vocabulary, unseen and null values have no effect."""
    return FeatureHasher(
        inputCols=columns, outputCol="features", numFeatures=num_features
    ).transform(df)


def _occupancy_features(laps: DataFrame, roads: DataFrame) -> DataFrame:
    attributes = roads.select("segment", "classe", "sens_cir", "nb_places")
    capacity = F.col("nb_places").cast("double")
    return lookup_join(laps, attributes, ["segment"], "left").withColumns(
        {
            "places": capacity,
            # On a one-way street a patrol reads both curbs in one lap.
            "one_way_places": F.when(F.col("sens_cir").isin(1, -1), capacity),
            "places_unknown": capacity.isNull(),
            "classe": F.col("classe").cast("string"),
            "day_part": F.floor(clock.local_hour("horodatage_tour") / 3).cast("string"),
            "weekend": clock.is_weekend(clock.local_date("horodatage_tour")),
        }
    )
