"""Jobs that report, blend and explain the target users' recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matinee.operators import presentation
from matinee.plans.inputs import create_recommender, create_targets_only_recommender
from matinee.session import run_concurrently
from matinee.sources.scratch import materialize, new_scratch_path
from matinee.sources.sinks import export


def recommendation_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write each target's text report to the new directory ``output`` and return its lines."""
    recommender = create_recommender(
        spark, folder, "ratings", "catalog", "votes", "lemmas"
    )
    lines = materialize(
        presentation.report_lines(recommender.all(), recommender.data.catalog)
    )
    reports = presentation.render_reports(lines).select("report")
    export(reports, output or new_scratch_path(spark, "reports"), "text")
    return lines.drop("opens_section")


def blend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each target's four recommendation lists into one, deduplicated by film."""
    recommender = create_recommender(
        spark, folder, "ratings", "catalog", "votes", "lemmas"
    )
    data = recommender.data
    recommendations = recommender.all()
    return presentation.blend(
        materialize(recommendations),
        recommender.tastes.profile,
        data.links,
        data.catalog,
    )


def explain_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each content and plot score by shared genres, people and plot terms."""
    recommender = create_targets_only_recommender(spark, folder, "catalog", "lemmas")

    def explain_content() -> DataFrame:
        reasons = presentation.content_reasons(
            recommender.content(), recommender.data.catalog
        )
        return reasons.withColumn("strategy", lit("content"))

    def explain_plot() -> DataFrame:
        index = recommender.plot_index()
        reasons = presentation.plot_reasons(
            recommender.plot(index), index, recommender.tastes
        )
        return reasons.withColumn("strategy", lit("plot"))

    content_reasons, plot_reasons = run_concurrently(
        spark, explain_content, explain_plot
    )
    return content_reasons.unionByName(plot_reasons).select(
        "target_id", "strategy", "seed_id", "catalog_id", "kind", "detail", "points"
    )
