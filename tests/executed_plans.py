"""Helpers for inspecting executed Spark query plans."""

from pyspark.sql import SparkSession


def get_write_plans(spark: SparkSession, folder: str) -> list[str]:
    """Return the physical plans of recent writes to ``folder``."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(30)
    )
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    )
    return [
        plan
        for plan in plans
        if "InsertIntoHadoopFsRelation" in plan and f"Arguments: file:{folder}" in plan
    ]
