"""Vendor segmentation by statement volume, statement amount and invoice lag."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.periods import day_of
from closebook.operators.joins import lookup_join
from closebook.reports import rules
from closebook.sources.extracts import Extracts, Source, open_extracts
from closebook.sources.scratch import materialize

_SEED = 1


def vendor_segments(
    spark: SparkSession, source: Source, segments: int = 5
) -> DataFrame:
    """Cluster vendors into `segments` groups with k-means, to prioritise follow-up before a close.

    The features are log statement count, log mean amount and mean invoice lag in days, each
    standardised. Segment ids are arbitrary.
    """
    profiles = materialize(
        build_vendor_profiles(open_extracts(spark, source)), "vendor-profiles"
    )
    features = [F.log("entry_count"), F.log("mean_amount"), F.col("mean_lag_days")]
    feature_stats = profiles.agg(
        *[F.struct(F.avg(f), F.stddev_pop(f)) for f in features]
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return profiles.withColumn("segment", F.lit(0))

    standardised = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(k=segments, seed=_SEED, tol=0.01, predictionCol="segment").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def build_vendor_profiles(tables: Extracts) -> DataFrame:
    """Aggregate positive-amount statements per vendor: count, mean amount and mean invoice lag."""
    invoices = tables.invoices.withColumn("issued_date", day_of("issued_at"))
    df = rules.get_statement_facts(tables).where(F.col("converted_amount") > 0)
    df = lookup_join(df, invoices, "invoice_id", ["issued_date"])
    df = lookup_join(
        df, rules.get_subcontract_facts(tables), "subcontract_id", ["vendor_tax_id"]
    )
    lag_days = F.datediff("issued_date", "created_date").alias("lag_days")
    return (
        df.select("vendor_tax_id", "statement_id", "converted_amount", lag_days)
        .dropna()
        .distinct()
        .groupBy("vendor_tax_id")
        .agg(
            F.count("*").alias("entry_count"),
            (F.sum("converted_amount").cast("double") / F.count("*")).alias(
                "mean_amount"
            ),
            F.avg("lag_days").alias("mean_lag_days"),
        )
    )
