"""From raw documents to token ids for training: filter, deduplicate, sanitize, mix and encode.

Each stage takes a Spark session, the previous stage's output, and the corpus table directory. All
stages except the last preserve the input columns, including any extra ones. Every stage supports
text of any length, nulls in any column, and empty input, which produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from matinee import build_session
from matinee.llm import pieces, privacy, simhash
from matinee.llm.queries import PRODUCTION_MIX, train_quality_classifier
from matinee.llm.tables import read_table
from matinee.sources.scratch import short_lived_shuffles, replace_materialized


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labeled documents in ``sf_dir``.

    Rows whose text is null or has no words are always dropped. If there are no labels, all other
    rows are kept. Duplicate rows are kept or dropped together.
    """
    return train_quality_classifier(spark, sf_dir).keep_good(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash of four-word shingles, linking documents within Hamming distance 4.

    Keeps the row with the smallest id (nulls last) in each connected group. Exact duplicates are
    grouped together, as are all rows whose text is null or has no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and identifying terms, then recompute ``n_chars``.

    After deduplication, most entities appear in only one document. Their terms are still scored,
    based on how rare they are in the remaining documents.

    All rows are preserved, including duplicates, and text without PII is unchanged. ``n_chars`` is
    null when the text is null.
    """
    return privacy.sanitize(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights. Upsampled copies keep their id.

    A null source is treated as a separate source, null text counts as zero words, and duplicate
    rows are sampled together.
    """
    return PRODUCTION_MIX.apply(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id, ids, n_tokens`` and the SHA-256 of the decoded text.

    Null or empty text encodes to just the end-of-sequence id. Duplicate rows are preserved.
    """
    return pieces.encode(docs, pieces.load_model(), round_trip=True).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            docs = replace_materialized(docs, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
