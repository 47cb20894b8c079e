"""Lazily built per-customer tables shared by the jobs of one run.

``CustomerModel`` wires the readers to the operators and remembers each
intermediate DataFrame, so a pipeline builds the rollups, the unified matrix
and the scaled features once. The scaled matrix is checkpointed because the
iterative clustering jobs scan it many times.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from clientlens.operators import affinity, engagement, features, lines, transactions, value
from clientlens.operators import rfm as rfm_ops
from clientlens.operators.common import small_distinct_values
from clientlens.session import written
from clientlens.sources.tables import Sources


_SHARED: dict[tuple, "CustomerModel"] = {}


def source_fingerprint(spark: SparkSession, source_dir: str) -> tuple:
    """(path, size, modification time) of every file under ``source_dir``, from one listing."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(source_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return ()
    files = fs.listFiles(root, True)
    out = []
    while files.hasNext():
        status = files.next()
        out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))


def shared_model(spark: SparkSession, source_dir: str, snapshot: str | None = None) -> "CustomerModel":
    """The session's model of ``source_dir``, rebuilt when any file under it changes.

    Jobs run in one session share its cached and checkpointed intermediates
    (rollups, scaled features, ranks, fitted models) instead of recomputing them.
    """
    key = (id(spark.sparkContext), source_dir, snapshot, source_fingerprint(spark, source_dir))
    model = _SHARED.get(key)
    if model is None:
        for old in [k for k in _SHARED if k[:3] == key[:3]]:
            _SHARED.pop(old).release()
        model = _SHARED[key] = CustomerModel(spark, source_dir, snapshot)
    return model


class CustomerModel:
    def __init__(self, spark: SparkSession, source_dir: str, snapshot: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.snapshot = snapshot
        self.sources = Sources(spark, source_dir)
        self._kept: list[DataFrame] = []

    def _keep(self, df: DataFrame) -> DataFrame:
        """Cache a per-customer table that several later steps scan."""
        kept = df.persist()
        self._kept.append(kept)
        return kept

    def release(self) -> None:
        """Drop this model's cached tables."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()
        self.__dict__.pop("_model_run", None)

    # Line level -----------------------------------------------------------------
    @cached_property
    def signed_lines(self) -> DataFrame:
        return lines.priced_lines(self.sources.order_lines, self.sources.products, "signed")

    @cached_property
    def gross_lines(self) -> DataFrame:
        return lines.priced_lines(self.sources.order_lines, self.sources.products, "gross")

    @cached_property
    def line_values(self) -> dict[str, list | None]:
        return lines.listed_values(self.sources.order_lines, self.sources.products)

    @cached_property
    def categories(self) -> list[str]:
        return small_distinct_values(self.sources.products, "category", limit=1_000)

    # Customer level ---------------------------------------------------------------
    @cached_property
    def rollup_basic(self) -> DataFrame:
        return self._keep(transactions.transaction_rollup_basic(self.signed_lines, self.snapshot, self.line_values))

    @cached_property
    def rollup_extended(self) -> DataFrame:
        return self._keep(transactions.transaction_rollup_extended(self.gross_lines, self.snapshot, self.line_values))

    @cached_property
    def engagement_basic(self) -> DataFrame:
        return self._keep(engagement.engagement_features(self.sources.activities, self.snapshot))

    @cached_property
    def engagement_extended(self) -> DataFrame:
        return self._keep(engagement.engagement_rollup_extended(self.sources.activities, self.snapshot))

    @cached_property
    def activity_columns(self) -> DataFrame:
        return self._keep(engagement.activity_count_columns(self.sources.activities))

    @cached_property
    def clv_scaled(self) -> DataFrame:
        return value.clv_frequency_scaled(self.rollup_basic)

    @cached_property
    def clv_split(self) -> DataFrame:
        return self._keep(value.clv_median_split(self.rollup_extended))

    @cached_property
    def clv_tiers(self) -> DataFrame:
        return value.clv_tiers(self.clv_split)

    @cached_property
    def favorite(self) -> DataFrame:
        return affinity.favorite_category(self.gross_lines)

    @cached_property
    def engagement_composite(self) -> DataFrame:
        return features.engagement_index_composite(self.sources.profiles, self.engagement_extended)

    @cached_property
    def purchase_composite(self) -> DataFrame:
        return features.purchase_intensity_composite(self.sources.profiles, self.rollup_extended)

    # Per profile -----------------------------------------------------------------
    @cached_property
    def profile_rollup_basic(self) -> DataFrame:
        """Every profile with its signed-line rollup, zero-filled."""
        base = self.sources.profiles.select("customer_id")
        return features.fill_numeric(base.join(self.rollup_basic, "customer_id", "left"))

    @cached_property
    def profile_rollup_extended(self) -> DataFrame:
        base = self.sources.profiles.select("customer_id")
        return features.fill_numeric(base.join(self.rollup_extended, "customer_id", "left"))

    @cached_property
    def profile_metrics(self) -> DataFrame:
        """Every profile with the gross-line, engagement and CLV metrics, 0 where a source has no row."""
        p = self.sources.profiles
        t = self.rollup_extended
        e = self.engagement_extended.drop("first_engagement_date", "last_engagement_date")
        c = self.clv_split.select("customer_id", "estimated_clv", "monthly_revenue")
        joined = features.left_join_all(
            p.select("customer_id", "age_group", "gender", "acquisition_channel", "loyalty_tier"),
            [t.drop("first_order_date", "last_order_date"), e, c],
        )
        filled = features.fill_numeric(joined)
        return filled.withColumn("engagement_index", features.engagement_index_expression()).withColumn(
            "purchase_intensity", features.purchase_intensity_expression()
        )

    @cached_property
    def rfm_seven(self) -> DataFrame:
        return self._keep(rfm_ops.rfm_segments_seven(self.profile_rollup_basic))

    @cached_property
    def rfm_nine(self) -> DataFrame:
        return self._keep(rfm_ops.rfm_segments_nine(self.profile_rollup_extended))

    @cached_property
    def feature_rows(self) -> DataFrame:
        """(customer_id, features) with the 20 clustering features, logs applied."""
        return self.profile_metrics.select("customer_id", features.feature_vector(self.profile_metrics).alias("features"))

    @cached_property
    def scaled(self) -> DataFrame:
        """(customer_id, scaled) z-scored features, materialised once for the models."""
        out = features.standardize(self.feature_rows).select("customer_id", "scaled")
        return written(out)

    @cached_property
    def unified_basic(self) -> DataFrame:
        shares = affinity.category_share_columns(self.signed_lines, self.categories, prefix="pct_")
        entropy = affinity.category_diversity(self.signed_lines)
        clv = self.clv_scaled.select("customer_id", "estimated_clv", "monthly_revenue", "expected_lifetime_months")
        joined = features.left_join_all(
            self.sources.profiles,
            [self.rollup_basic, self.engagement_basic, self.activity_columns, shares, entropy, clv],
        )
        return features.fill_numeric(joined)

    @cached_property
    def unified_extended(self) -> DataFrame:
        shares = affinity.category_share_columns(self.gross_lines, self.categories, prefix="pct_spend_", digits=4)
        clv = self.clv_split.select("customer_id", "estimated_clv", "monthly_revenue", "expected_lifetime_months")
        tiers = self.clv_tiers.select("customer_id", "clv_tier")
        joined = features.left_join_all(
            self.sources.profiles,
            [self.rollup_extended, self.engagement_extended, self.activity_columns, shares, self.favorite, clv, tiers],
        )
        filled = features.fill_numeric(joined)
        filled = filled.withColumn("engagement_index", features.engagement_index_expression()).withColumn(
            "purchase_intensity", features.purchase_intensity_expression()
        )
        return features.label_encode(filled, features.ENCODED_COLUMNS)
