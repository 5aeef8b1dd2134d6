"""Document frequencies, updated incrementally from the catalog feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from matinee.data import FilmData
from matinee.operators.merging import CATALOG, start_catalog, upsert_catalog
from matinee.operators.plot import STANDARD_SCORING
from matinee.operators.plot_text import term_counts
from matinee.sources.scratch import materialize
from matinee.sources.store import TableStore, Transaction
from matinee.streaming.job import IncrementalJob

_TERM_COUNTS_TABLE = "term_counts"


class LivePlotTermCounts(IncrementalJob):
    """Maintain each term's document frequency and ``idf`` over the current film plots.

    The job is initialized from ``data.catalog``. Each batch upserts its films into the stored
    catalog, subtracts the terms of the replaced plots and adds those of the new plots.
    """

    source = "catalog_feed"

    def __init__(self, store: TableStore, data: FilmData):
        super().__init__(store)
        self._lemmas = data.lemmas
        start_catalog(store, data.catalog)
        if _TERM_COUNTS_TABLE not in store:
            store.publish(
                _TERM_COUNTS_TABLE,
                _sum_document_frequencies(self._holders(store.read(CATALOG), 1)),
                ["term"],
            )

    def update(self, txn: Transaction, batch: DataFrame) -> None:
        films = upsert_catalog(txn, batch)
        replaced = self.store.read(CATALOG, matching=films.select("catalog_id"))
        deltas = _sum_document_frequencies(
            self._holders(films, 1).union(self._holders(replaced, -1))
        )
        deltas = materialize(deltas.filter("df <> 0"))
        counts = _sum_document_frequencies(
            txn.read(_TERM_COUNTS_TABLE, matching=deltas.select("term")).union(deltas)
        )
        txn.upsert(
            _TERM_COUNTS_TABLE,
            counts.filter("df > 0"),
            ["term"],
            withdraw=deltas.filter("df < 0"),
        )

    def result(self) -> DataFrame:
        n_films = self.store.read(CATALOG).count()
        counts = self.store.read(_TERM_COUNTS_TABLE).withColumn("n_docs", lit(n_films))
        return counts.select(
            "term", "df", STANDARD_SCORING.inverse_document_frequency().alias("idf")
        )

    def _holders(self, films: DataFrame, sign: int) -> DataFrame:
        return term_counts(films, self._lemmas).select("term", lit(sign).alias("df"))


def _sum_document_frequencies(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(F.sum("df").alias("df"))
