"""Parse the change feed of film inserts and updates, which arrive as raw CSV lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, length, struct, when

from matinee.functions.fields import prevent_inlining, parse_csv_record, are_non_empty
from matinee.operators.cleaning import MIN_PLOT_CHARS, parse_catalog
from matinee.sources.tables import TEXT_COLUMNS

FEED_FIELDS = TEXT_COLUMNS["film_catalog"]


def parse_feed(feed: DataFrame, min_chars: int = MIN_PLOT_CHARS) -> DataFrame:
    """Parse each distinct message into its seven fields and a validation ``status``.

    The status is the first match among 'malformed', 'header', 'incomplete', 'short_plot', 'ok'.
    """
    messages = feed.select("update_id", "changed_at", "csv_line").distinct()
    records = messages.withColumn(
        "record", prevent_inlining(parse_csv_record("csv_line", len(FEED_FIELDS)))
    )
    status = (
        when(isnull("record"), "malformed")
        .when(col("imdb_title_id") == "imdb_title_id", "header")
        .when(~are_non_empty(*FEED_FIELDS), "incomplete")
        .when(length("description") <= min_chars, "short_plot")
        .otherwise("ok")
    )
    parsed = records.withColumns(
        {name: get("record", i) for i, name in enumerate(FEED_FIELDS)}
    )
    return parsed.withColumn("status", status).drop("record")


def get_latest_updates(parsed: DataFrame) -> DataFrame:
    """Return each film's latest valid update as a catalog row, plus ``changed_at, update_id``."""
    id_col, *value_cols = FEED_FIELDS
    latest = F.max(struct("changed_at", "update_id", *value_cols)).alias("kept")
    latest_updates = (
        parsed.filter("status = 'ok'")
        .groupBy(id_col)
        .agg(latest)
        .select(id_col, "kept.*")
    )
    return parse_catalog(latest_updates, "changed_at", "update_id")
