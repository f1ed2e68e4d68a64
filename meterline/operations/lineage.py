"""Lineage reports. The job id links a load's output rows, its control row and its run result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.functions.measures import coalesce_zero
from meterline.operators.merge import greatest_per_key
from meterline.operators.timeline import count_matches
from meterline.plans.audit import result_id
from meterline.plans.warehouse import joined_target
from meterline.sources.raw import Sources, union_all


def load_lineage(spark: SparkSession, raw_location: str) -> DataFrame:
    """Reconcile control rows with run results by job id, flagging loads without a result and results without a load."""
    sources = Sources(spark, raw_location)
    control = (
        sources.load_control()
        .distinct()
        .withColumnRenamed("lst_updtd_job_id", "job_id")
    )
    loads = control.groupBy("job_id").agg(
        F.count("*").alias("control_rows"),
        F.max("tgt_tbl_name").alias("target"),
        F.max("lst_tgt_prtn_hr_val").alias("hour_label"),
    )
    results = sources.run_results().distinct()
    job_results = results.groupBy(result_id().alias("job_id")).agg(
        F.count("*").alias("results"),
        F.max(F.struct("completed_at", "status"))["status"].alias("status"),
    )
    match_status = (
        F.when(F.isnull("results"), "control_only")
        .when(F.isnull("control_rows"), "result_only")
        .otherwise("both")
    )
    return (
        loads.dropna(subset="job_id")
        .join(job_results.dropna(subset="job_id"), "job_id", "full")
        .select(
            "job_id",
            coalesce_zero("control_rows").alias("control_rows"),
            coalesce_zero("results").alias("results"),
            "target",
            "hour_label",
            "status",
            match_status.alias("link"),
        )
    )


def partition_lineage(spark: SparkSession, raw_location: str) -> DataFrame:
    """Return each hourly partition of the joined tables with the job that recorded it and that job's latest status."""
    sources = Sources(spark, raw_location)
    keys = ["region", "event_date_hour"]
    matched = count_matches(sources.flows(), sources.records()).filter(
        F.col("matches") > 0
    )
    partitions = matched.groupBy(*keys).agg(
        F.sum(F.col("flows") * F.col("matches")).alias("row_count")
    )

    control = sources.load_control().withColumnRenamed(
        "lst_tgt_prtn_hr_val", "event_date_hour"
    )
    regional_control = union_all(
        control.filter(F.col("tgt_tbl_name") == joined_target(region)).withColumn(
            "region", F.lit(region)
        )
        for region in sources.regions
    )
    loads = regional_control.groupBy(*keys).agg(
        F.max("lst_updtd_job_id").alias("job_id")
    )
    results = sources.run_results().withColumn("job_id", result_id())
    latest_results = greatest_per_key(
        results, ["job_id"], ["completed_at", "status", "execution_time"]
    )

    lineage = partitions.join(
        loads.join(latest_results, "job_id", "left"), keys, "left"
    )
    return lineage.select(*keys, "row_count", "job_id", "status", "execution_time")
