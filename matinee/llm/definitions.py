"""DuckDB reference queries for the jobs that can be expressed in SQL."""

from importlib.resources import files


def load_job_sql(job: str) -> str:
    """Load the query in ``sql/<job>.sql``. It expects views named after the corpus tables."""
    return files(__package__).joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")
