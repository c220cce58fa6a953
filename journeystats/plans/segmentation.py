"""Purchase segmentation: purchase-line features, correspondence axes, principal axes and k-means.

The job follows the analyst's study: purchase lines from the sessions, an MCA
of their seven categorical attributes, a mixed feature vector of the first 96
axes and the three unscaled measures, k-means for 3 and 4 clusters chosen from
the elbow curve, and a labelled table written over the previous one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from journeystats.functions.dates import parse_yyyymmdd
from journeystats.operators import clickstream as cs
from journeystats.operators import factors as fa
from journeystats.operators import inference as inf
from journeystats.operators import segments as sg
from journeystats.plans.sessions import sessions
from journeystats.sources import cut_lineage, overwrite_table, read_csv, source_key, work_dir, write_csv_folder

CATEGORICALS = ["deviceCategory", "operatingSystem", "campaign", "medium", "country", "Product", "Product_Category"]
MEASURES = ["Totals_Product_Visits", "Totals_Product_Category_Visits", "CA"]
Z_COLUMNS = ["z_visits", "z_category_visits", "z_ca"]
MCA_AXES = 100
MIXED_AXES = 96
CLUSTER_COUNTS = [3, 4]
ELBOW_KS = range(1, 10)
N_INIT = 10
SEED = 7
FEATURES_SCHEMA = (
    "ID_Transaction STRING, deviceCategory STRING, operatingSystem STRING, campaign STRING, medium STRING, "
    "country STRING, Product STRING, Product_Category STRING, Totals_Product_Visits BIGINT, "
    "Totals_Product_Category_Visits BIGINT, CA DOUBLE"
)


# ---------------------------------------------------------------- features


def purchase_features(spark: SparkSession, base: str) -> DataFrame:
    """Purchase lines with seven categorical attributes, the buyer's visit totals and revenue."""
    return cs.purchase_features(sessions(spark, base))


def product_visit_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per visitor and product name, the sum of session visits over every product appearance."""
    return cs.visit_totals(sessions(spark, base), "Product")


def category_visit_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per visitor and product category, the sum of session visits over every product appearance."""
    return cs.visit_totals(sessions(spark, base), "Product_Category")


def purchases_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    """The purchase lines with their position by revenue descending, then transaction id."""
    return cs.rank_by_revenue(purchase_features(spark, base))


def feature_table_shape(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of the purchase feature table."""
    features = purchase_features(spark, base)
    return features.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(features.columns)).alias("n_columns"))


def features_csv_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the purchase features as a headed CSV folder (replacing earlier output) and read it back."""
    target = path or work_dir(spark, "exports", "purchase_features_csv", source_key(base))
    return read_csv(spark, write_csv_folder(purchase_features(spark, base), target), schema=FEATURES_SCHEMA)


def standardize_measures(spark: SparkSession, base: str) -> DataFrame:
    """The three purchase measures centred and scaled by their population standard deviation."""
    z = fa.standardize(_checkpointed_features(spark, base), MEASURES, Z_COLUMNS)
    return z.select("ID_Transaction", "Product", "Product_Category", *MEASURES, *Z_COLUMNS)


# ---------------------------------------------------------------- correspondence and principal axes


def _checkpointed_features(spark: SparkSession, base: str) -> DataFrame:
    return cut_lineage(purchase_features(spark, base))


def mca_eigenvalues(spark: SparkSession, base: str) -> DataFrame:
    """Eigenvalue and share of inertia of each correspondence axis, up to 100 axes."""
    model = fa.fit_mca(purchase_features(spark, base), CATEGORICALS, MCA_AXES)
    return fa.mca_eigen_table(model, spark)


def mca_kept_axes(spark: SparkSession, base: str) -> DataFrame:
    """The correspondence axes whose eigenvalue exceeds one over the number of variables."""
    return mca_eigenvalues(spark, base).where(F.col("eigenvalue") > 1.0 / len(CATEGORICALS))


def mca_level_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Principal coordinates of every categorical level on the fitted correspondence axes.

    These place the levels (devices, countries, products...) on the same map
    as the purchase lines, the usual way to read what an axis separates: a
    level's coordinate is its standard coordinate v_ja / sqrt(c_j) times the
    square root of the axis eigenvalue. ``mass`` is the level's share c_j.
    """
    model = fa.fit_mca(purchase_features(spark, base), CATEGORICALS, MCA_AXES)
    scale = F.array(*[F.lit(float(np.sqrt(v) * len(CATEGORICALS))) for v in model.eigenvalues]) if len(model.eigenvalues) else F.array().cast("array<double>")
    variable = F.get(F.array(*map(F.lit, CATEGORICALS)), F.col("variable"))
    return model.loadings().select(variable.alias("variable"), "level", "mass", F.zip_with("load", scale, lambda x, y: x * y).alias("coords"))


def mca_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Every purchase line with its coordinates on the correspondence axes."""
    features = _checkpointed_features(spark, base)
    model = fa.fit_mca(features, CATEGORICALS, MCA_AXES)
    return fa.mca_coordinates(features, model, "coords")


def pca_eigenvalues(spark: SparkSession, base: str) -> DataFrame:
    """Eigenvalue and percent of variance of the principal axes of the standardized measures."""
    model = fa.fit_pca(purchase_features(spark, base), MEASURES)
    return fa.pca_eigen_table(model, spark)


def pca_kept_axes(spark: SparkSession, base: str) -> DataFrame:
    """The principal axes whose eigenvalue exceeds one."""
    return pca_eigenvalues(spark, base).where(F.col("eigenvalue") > 1.0)


def pca_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every complete purchase line on the three principal axes."""
    features = _checkpointed_features(spark, base)
    model = fa.fit_pca(features, MEASURES)
    return fa.pca_scores(features, model).select("ID_Transaction", "Product", "score_1", "score_2", "score_3")


# ---------------------------------------------------------------- mixed features and k-means


def mixed_vectors(features: DataFrame, model: fa.MCAModel) -> DataFrame:
    """Append ``mixed``: the first 96 correspondence coordinates followed by the three unscaled measures."""
    with_coords = fa.mca_coordinates(features, model, "_coords")
    measures = F.array(*[F.col(m).cast("double") for m in MEASURES])
    return with_coords.withColumn("mixed", F.concat(F.slice("_coords", 1, MIXED_AXES), measures)).drop("_coords")


def _mixed(spark: SparkSession, base: str) -> tuple[DataFrame, fa.MCAModel]:
    features = _checkpointed_features(spark, base)
    model = fa.fit_mca(features, CATEGORICALS, MCA_AXES)
    return mixed_vectors(features, model), model


def mixed_features(spark: SparkSession, base: str) -> DataFrame:
    """Every purchase line with its mixed feature vector."""
    return _mixed(spark, base)[0]


def _fits(mixed: DataFrame, ks=CLUSTER_COUNTS) -> dict[int, sg.Clustering]:
    return sg.fit_kmeans_many(mixed, ks, n_init=N_INIT, seed=SEED, features="mixed")


def kmeans_fit(spark: SparkSession, base: str) -> DataFrame:
    """Centres and inertia of the best random-start k-means fit for 3 and for 4 clusters."""
    fits = _fits(_mixed(spark, base)[0])
    rows = [(k, lbl, [float(v) for v in c.centers[lbl]], c.inertia) for k, c in fits.items() for lbl in range(len(c.centers))]
    return spark.createDataFrame(rows, "k int, cluster int, center array<double>, inertia double")


def kmeans_elbow(spark: SparkSession, base: str) -> DataFrame:
    """Within-cluster sum of squares for k from 1 to 9, the data of the elbow chart."""
    fits = _fits(_mixed(spark, base)[0], ELBOW_KS)
    return spark.createDataFrame([(k, c.inertia) for k, c in fits.items()], "k int, inertia double")


def label_lines(mixed: DataFrame, fits: dict[int, sg.Clustering]) -> DataFrame:
    """Replace the vector by the label of the nearest centre for each fitted k."""
    for k, c in fits.items():
        mixed = sg.assign(mixed, c, f"cluster_{k}", "mixed")
    return mixed.drop("mixed")


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    mixed, _ = _mixed(spark, base)
    return label_lines(mixed, _fits(mixed))


def scaled_segmentation(spark: SparkSession, base: str) -> DataFrame:
    """Purchase lines with clusters fitted on correspondence axes and standardized measures.

    Unscaled, revenue outweighs everything else; here all measures have the same spread.
    """
    features = _checkpointed_features(spark, base)
    coords = fa.mca_coordinates(features, fa.fit_mca(features, CATEGORICALS, MCA_AXES), "_coords")
    vector = F.concat(F.slice("_coords", 1, MIXED_AXES), F.array(*Z_COLUMNS))
    mixed = fa.standardize(coords, MEASURES, Z_COLUMNS).withColumn("mixed", vector).drop("_coords", *Z_COLUMNS)
    return label_lines(mixed, _fits(mixed))


def purchase_measure_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations of the three purchase measures: strongly related ones can be replaced by principal axes."""
    return inf.correlation_matrix(purchase_features(spark, base), MEASURES)


def segment_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Lines, share and mean revenue of every purchase segment by month, for each fitted k.

    A line belongs to the month in which its transaction is first seen on a valid date.
    """
    day = F.when(parse_yyyymmdd("date").isNotNull(), F.col("date"))
    hits = sessions(spark, base).select(day.alias("day"), F.explode("hits.transaction.transactionId").alias("ID_Transaction"))
    first = hits.where("ID_Transaction is not null").groupBy("ID_Transaction").agg(F.min("day").alias("day"))
    month = F.concat_ws("-", F.substring("day", 1, 4), F.substring("day", 5, 2))
    lines = _labelled(spark, base).join(first, "ID_Transaction", "left").withColumn("month", F.when(F.col("day").isNotNull(), month))
    pairs = F.array(*[F.struct(F.lit(f"cluster_{k}").alias("labels"), F.col(f"cluster_{k}").alias("cluster")) for k in CLUSTER_COUNTS])
    counted = lines.select("month", "CA", F.explode(pairs).alias("_p")).groupBy("_p.labels", "month", "_p.cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("CA").alias("mean_ca"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("labels", "month"))
    return counted.select("labels", "month", "cluster", "n", share.alias("share"), "mean_ca")


def kmeans_assign(spark: SparkSession, base: str) -> DataFrame:
    """Every purchase line with one cluster label column per fitted k."""
    return _labelled(spark, base)


def cluster_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Purchase lines per cluster, for each fitted k."""
    return sg.cluster_sizes(_labelled(spark, base), [f"cluster_{k}" for k in CLUSTER_COUNTS])


def cluster_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Mean of every numeric purchase measure per cluster, for each fitted k."""
    return sg.cluster_profiles(_labelled(spark, base), [f"cluster_{k}" for k in CLUSTER_COUNTS], MEASURES)


def purchase_segmentation(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The repeatable job: label every purchase line and write the table over the previous one."""
    path = target or work_dir(spark, "tables", "purchase_segments", source_key(base))
    return spark.read.parquet(overwrite_table(_labelled(spark, base), path))
