"""End-to-end pipeline from raw files to a table of four recommendation lists per target user."""

from collections.abc import Sequence
from functools import partial
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, lit

from matinee.data import FilmData
from matinee.operators.cleaning import CLEANERS, load_targets
from matinee.options import STRATEGIES
from matinee.recommend import Recommender, Settings, combine_recommendations
from matinee.session import run_concurrently
from matinee.sources.files import RawFiles, english_stop_words
from matinee.sources.scratch import scratch_scope
from matinee.sources.store import TableStore

RECOMMENDATIONS = "recommendations"


class PipelineRun:
    """A single attempt at running the pipeline.

    The clean tables and each strategy's results are committed to a staging store under ``output``.
    Nothing is visible to readers of ``output`` until ``publish`` completes all four strategies.
    With ``resume``, an attempt with the same files, targets and settings reuses completed stages;
    otherwise it starts from scratch. ``attempt`` is the 1-based attempt number within the run.
    """

    def __init__(
        self,
        files: RawFiles,
        targets: DataFrame,
        output: str,
        stop_words: DataFrame | None = None,
        settings: Settings | None = None,
        resume: bool = False,
    ):
        self._spark = spark = files.spark
        self._files = files
        self._targets = load_targets(targets)
        self._stop_words = (
            english_stop_words(spark) if stop_words is None else stop_words
        )
        self._settings = settings or Settings()
        self._published = TableStore(spark, output)
        self._work = TableStore(spark, f"{self._published.folder}/work")

        fingerprint = self._fingerprint()
        is_resuming = resume and self._work.notes.get("request") == fingerprint
        self._run_id = self._work.notes["run_id"] if is_resuming else uuid4().hex
        self.attempt = self._work.notes["attempt"] + 1 if is_resuming else 1
        if not self.is_published:
            metadata = {
                "request": fingerprint,
                "run_id": self._run_id,
                "attempt": self.attempt,
            }
            with self._work.transaction(**metadata) as txn:
                if not is_resuming:
                    txn.forget(*CLEANERS, *STRATEGIES)

    @property
    def is_published(self) -> bool:
        return self._published.notes.get("run_id") == self._run_id

    def data(self) -> FilmData:
        """Return the clean tables, building them from the raw files unless already staged."""
        if not all(name in self._work for name in CLEANERS):
            self._store_clean_tables()
        return FilmData(self._work.read).replacing(stop_words=self._stop_words)

    def store_lists(self, strategies: Sequence[str] = STRATEGIES) -> None:
        """Run the strategies that have no staged results, committing each as it completes."""
        recommender = Recommender(self.data(), self._targets, self._settings)

        def stage_recommendations(strategy: str) -> None:
            attempt = lit(self.attempt).cast("long")
            recommendations = recommender.strategy(strategy)
            self._work.publish(strategy, recommendations.withColumn("attempt", attempt))

        pending = [strategy for strategy in strategies if strategy not in self._work]
        with scratch_scope(self._spark):
            run_concurrently(
                self._spark,
                *(partial(stage_recommendations, strategy) for strategy in pending),
            )

    def publish(self) -> DataFrame:
        """Run pending strategies, publish 'recommendations' to ``output`` and return the table."""
        if not self.is_published:
            self.store_lists()
            recommendations = combine_recommendations(
                *map(self._work.read, STRATEGIES)
            ).hint("rebalance")
            self._published.publish(
                RECOMMENDATIONS, recommendations, run_id=self._run_id
            )
        return self._published.read(RECOMMENDATIONS)

    def _store_clean_tables(self) -> None:
        self._files.check_columns()
        clean_data = FilmData.from_raw(self._files.read)
        with scratch_scope(self._spark), self._work.transaction() as txn:

            def stage_table(name: str) -> None:
                txn.replace(name, clean_data.table(name))

            run_concurrently(
                self._spark, *(partial(stage_table, name) for name in CLEANERS)
            )

    def _fingerprint(self) -> str:
        """Hash everything the result depends on: file listing, targets, stop words and settings."""
        hashes = self._targets.selectExpr(
            "xxhash64('target', target_id) AS hash"
        ).union(self._stop_words.selectExpr("xxhash64('stop word', word) AS hash"))
        combined_hash = hashes.distinct().select(bit_xor("hash")).first()[0]
        return sha256(
            repr((self._files.listing(), combined_hash, self._settings)).encode()
        ).hexdigest()


def recommend_all(
    spark: SparkSession,
    input_folder: str,
    targets: DataFrame,
    output: str,
    stop_words: DataFrame | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run the pipeline from scratch, overwrite the recommendations table and return it."""
    run = PipelineRun(
        RawFiles(spark, input_folder), targets, output, stop_words, settings
    )
    return run.publish().drop("attempt")
