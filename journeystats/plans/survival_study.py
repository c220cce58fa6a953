"""The time-to-purchase study: conversion and retention curves, log-rank test and Cox models.

Subjects are the rows of the duration tables, one per visitor and device
candidate (see :func:`journeystats.operators.clickstream.duration_table`),
repeats counted; the event flag is ``transaction``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeystats.functions.recode import one_vs_rest_code
from journeystats.operators import inference as inf
from journeystats.operators import survival as sv
from journeystats.plans.sessions import (
    conversion_durations,
    conversion_durations_one_device,
    repeat_retention_durations,
    retention_durations,
)
from journeystats.sources import cut_lineage

HORIZONS = [0, 1, 11, 200, 365]  # days after the first visit
PREDICTED_SUBJECTS = 5
NO_DEVICE = "\x00"  # stands for a null device in counts; no device has this name


def km_event_table(spark: SparkSession, base: str) -> DataFrame:
    """Removed, observed, censored, entering and at-risk counts per day of time to first purchase."""
    return sv.event_table(conversion_durations(spark, base))


def km_conversion_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of visitors who have not yet bought, by days since the first visit."""
    return sv.kaplan_meier(conversion_durations(spark, base)).select("time", "at_risk", "observed", "survival")


def km_confidence_band(spark: SparkSession, base: str) -> DataFrame:
    """The conversion curve with its 95% log-log Greenwood band."""
    curve = sv.kaplan_meier(conversion_durations(spark, base), confidence=True)
    return curve.select("time", "survival", "ci_lower", "ci_upper")


def km_retention_confidence_band(spark: SparkSession, base: str) -> DataFrame:
    """The time-to-last-purchase curve with its 95% log-log Greenwood band."""
    curve = sv.kaplan_meier(retention_durations(spark, base), confidence=True)
    return curve.select("time", "survival", "ci_lower", "ci_upper")


def km_predict(spark: SparkSession, base: str) -> DataFrame:
    """Probability of not yet having bought 0, 1, 11, 200 and 365 days after the first visit."""
    curve = sv.kaplan_meier(conversion_durations(spark, base))
    return sv.survival_at(curve, HORIZONS)


def _by_device(subjects: DataFrame) -> DataFrame:
    curve = sv.kaplan_meier(subjects.where(F.col("device").isNotNull()), by=["device"])
    return curve.select("device", "time", "at_risk", "observed", "censored", "survival")


def km_by_device(spark: SparkSession, base: str) -> DataFrame:
    """One time-to-purchase curve per device category."""
    return _by_device(conversion_durations(spark, base))


def km_retention_curve(spark: SparkSession, base: str) -> DataFrame:
    """Curve of time from first visit to last purchase."""
    return sv.kaplan_meier(retention_durations(spark, base)).select("time", "at_risk", "observed", "survival")


def km_retention_by_device(spark: SparkSession, base: str) -> DataFrame:
    """One time-to-last-purchase curve per device category."""
    return _by_device(retention_durations(spark, base))


def km_repeat_retention_curve(spark: SparkSession, base: str) -> DataFrame:
    """Time-to-last-purchase curve where only repeat buyers are events."""
    subjects = repeat_retention_durations(spark, base)
    return sv.kaplan_meier(subjects).select("time", "at_risk", "observed", "survival")


def survival_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Conversion and retention curves in one labelled table for overlaid plotting."""
    conv = sv.kaplan_meier(conversion_durations(spark, base)).select(F.lit("conversion").alias("label"), "time", "survival")
    ret = sv.kaplan_meier(retention_durations(spark, base)).select(F.lit("retention").alias("label"), "time", "survival")
    return conv.unionByName(ret)


def device_logrank(spark: SparkSession, base: str) -> DataFrame:
    """Log-rank test of equal time-to-purchase curves across device categories."""
    return sv.logrank_test(conversion_durations(spark, base), group="device")


def retention_logrank(spark: SparkSession, base: str) -> DataFrame:
    """Log-rank test of equal time-to-last-purchase curves across device categories."""
    return sv.logrank_test(retention_durations(spark, base), group="device")


def device_conversion_rates(spark: SparkSession, base: str) -> DataFrame:
    """Visitors, buyers and the share who bought, per device of the one-row-per-visitor conversion table.

    The crude rate next to the curves: it ignores how long each visitor was
    observed, which is what the Kaplan-Meier curves correct for.
    """
    subjects = conversion_durations_one_device(spark, base)
    rates = subjects.groupBy("device").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("transaction").cast("long").alias("buyers"))
    return rates.withColumn("conversion_rate", F.col("buyers") / F.col("visitors"))


def _device_cells(subjects: DataFrame) -> tuple:
    """Times, devices (a null one is its own text), subjects and events per day and device."""
    t, x, n, d = sv.time_cells(subjects.select("time", "transaction", F.coalesce("device", F.lit(NO_DEVICE)).alias("device")), ["device"])
    return t, x[:, 0].astype(str), n, d


def _one_vs_rest(cells: tuple, level: str) -> dict:
    t, device, n, d = cells
    return sv.cox_fit_cells(t, (device == level).astype(float)[:, None], n, d)


def _one_vs_rest_table(spark: SparkSession, subjects: DataFrame) -> DataFrame:
    cells = _device_cells(subjects)
    levels = sorted(set(cells[1]) - {NO_DEVICE})
    fits = [_one_vs_rest(cells, level) for level in levels]
    return sv.cox_summary(spark, levels, [f["coef"][0] for f in fits], [f["se"][0] for f in fits], name_col="device")


def cox_one_vs_rest(spark: SparkSession, base: str) -> DataFrame:
    """One proportional-hazards model per device: that device against all others."""
    return _one_vs_rest_table(spark, conversion_durations(spark, base))


def cox_retention_one_vs_rest(spark: SparkSession, base: str) -> DataFrame:
    """One proportional-hazards model of time to last purchase per device, that device against all others."""
    return _one_vs_rest_table(spark, retention_durations(spark, base))


def cox_device_dummies(spark: SparkSession, base: str) -> DataFrame:
    """One proportional-hazards model with an indicator per non-desktop device."""
    return _dummies_table(spark, conversion_durations(spark, base))


def cox_device_dummies_retention(spark: SparkSession, base: str) -> DataFrame:
    """One proportional-hazards model of time to last purchase with an indicator per non-desktop device."""
    return _dummies_table(spark, retention_durations(spark, base))


def device_conversion_chi_square(spark: SparkSession, base: str) -> DataFrame:
    """Chi-square test of device against the conversion flag, one row per visitor (smallest device).

    A quick check of whether buying differs by device before the curves; unlike
    the log-rank test it ignores how long each visitor was observed.
    """
    subjects = conversion_durations_one_device(spark, base)
    cells = inf.crosstab(subjects.withColumn("transaction", F.col("transaction").cast("string")), "device", "transaction")
    return inf.chi_square_test(cells, "device", "transaction")


def _dummies_table(spark: SparkSession, subjects: DataFrame) -> DataFrame:
    t, device, n, d = _device_cells(subjects.where(F.col("device").isNotNull()))
    levels = sorted(set(device) - {"desktop"})
    fit = sv.cox_fit_cells(t, (device[:, None] == np.array(levels, dtype=str)[None, :]).astype(float), n, d)
    return sv.cox_summary(spark, levels, fit["coef"], fit["se"])


def _predict_table(spark: SparkSession, subjects: DataFrame, level: str = "tablet") -> DataFrame:
    fit = _one_vs_rest(_device_cells(subjects), level)
    coded = subjects.withColumn("_x", F.coalesce(one_vs_rest_code("device", level), F.lit(0)))
    times, h0 = sv.breslow_baseline(fit)
    beta = fit["coef"][0]
    xbar = fit["mean"][0] if fit["mean"] else 0.0
    scored = (coded.orderBy(F.col("fullvisitorid").asc_nulls_first(), F.col("device").asc_nulls_first())
              .limit(PREDICTED_SUBJECTS).collect())
    if not scored or not len(times):
        return spark.createDataFrame([], "subject_rank int, fullvisitorid string, device string, time bigint, survival double")
    # The baseline hazard has one value per distinct time: a model-sized table.
    baseline = spark.createDataFrame([(int(t), float(h)) for t, h in zip(times, h0)], "time bigint, h0 double")
    subjects_arr = F.array(*[F.struct(F.lit(r["fullvisitorid"]).cast("string").alias("fullvisitorid"),
                                      F.lit(r["device"]).cast("string").alias("device"),
                                      F.lit(float(r["_x"])).alias("x")) for r in scored])
    expanded = baseline.select("time", "h0", F.posexplode(subjects_arr).alias("pos", "s"))
    risk = F.exp((F.col("s.x") - F.lit(xbar)) * F.lit(beta)) if beta is not None else F.lit(None).cast("double")
    return expanded.select(
        (F.col("pos") + 1).cast("int").alias("subject_rank"),
        F.col("s.fullvisitorid").alias("fullvisitorid"),
        F.col("s.device").alias("device"),
        "time",
        F.exp(-F.col("h0") * risk).alias("survival"),
    )


def cox_predict_survival(spark: SparkSession, base: str) -> DataFrame:
    """Predicted survival curves of the first five subjects from the tablet-versus-rest model."""
    return _predict_table(spark, cut_lineage(conversion_durations(spark, base)))


def _long(frame: DataFrame, section: str, segment, metrics: list[str]) -> DataFrame:
    seg = segment if not isinstance(segment, str) else F.lit(segment)
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    time = F.col("time").cast("long") if "time" in frame.columns else F.lit(None).cast("long")
    return frame.select(F.lit(section).alias("section"), seg.cast("string").alias("segment"), time.alias("time"),
                        F.explode(pairs).alias("_m")).select("section", "segment", "time", "_m.metric", "_m.value")


def device_conversion_study(spark: SparkSession, base: str) -> DataFrame:
    """The whole time-to-purchase study as one long findings table.

    Sections: the overall and per-device conversion curves with their bands,
    the log-rank test across devices, the one-vs-rest hazard ratios, the
    predicted curves of the first five subjects under the tablet model, and the
    overall and per-device retention curves. Columns: section, segment, time,
    metric, value. The duration tables are checkpointed once and shared.
    """
    conv = cut_lineage(conversion_durations(spark, base))
    ret = cut_lineage(retention_durations(spark, base))
    parts = [
        _long(sv.kaplan_meier(conv, confidence=True), "conversion_curve", "all",
              ["at_risk", "observed", "survival", "ci_lower", "ci_upper"]),
        _long(sv.kaplan_meier(conv.where(F.col("device").isNotNull()), by=["device"]), "conversion_curve",
              F.col("device"), ["at_risk", "observed", "survival"]),
        _long(sv.logrank_test(conv, group="device"), "logrank", "device", ["statistic", "df", "p_value"]),
        _long(_one_vs_rest_table(spark, conv), "hazard_ratio", F.col("device"),
              ["coef", "hazard_ratio", "std_error", "p_value", "hr_lower", "hr_upper"]),
        _long(_predict_table(spark, conv), "predicted_survival", F.col("subject_rank"), ["survival"]),
        _long(sv.kaplan_meier(ret), "retention_curve", "all", ["at_risk", "observed", "survival"]),
        _long(sv.kaplan_meier(ret.where(F.col("device").isNotNull()), by=["device"]), "retention_curve",
              F.col("device"), ["at_risk", "observed", "survival"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
