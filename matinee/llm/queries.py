"""End-to-end jobs that run the operators on a folder of corpus tables with production settings.

Where an operator returns long texts or lists, its job returns their counts and SHA-256 digests,
so that two runs can be compared without moving the corpus.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
)

from matinee.llm import chat, pieces, privacy, quality
from matinee.llm.embedding_dedup import group_similar_embeddings
from matinee.llm.expressions import let
from matinee.llm.extraction import extract_text
from matinee.llm.mixing import Mix, cyclic_weights
from matinee.llm.pivot_search import quantize, find_top_inner_products
from matinee.llm.simhash import group_by_simhash
from matinee.llm.substrings import remove_repeated_passages
from matinee.llm.tables import read_table

# Split a budget of all corpus words by the weights 5, 2, 1, 5, ..., up to three epochs per source.
PRODUCTION_MIX = Mix(cyclic_weights([5, 2, 1]), share=1.0, max_epochs=3.0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five inner-product neighbors of every 50th embedding, quantized at scale 256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return find_top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    return pieces.encode(documents, pieces.load_model(), round_trip=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    scores = train_quality_classifier(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_classifier(
    spark: SparkSession, folder: str
) -> quality.QualityClassifier:
    """Train the classifier on three quarters of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out())
    return quality.QualityClassifier.fit(read_table(spark, folder, "documents"), labels)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 50-word windows seen in an earlier one, and hash the rest."""
    cleaned = remove_repeated_passages(read_table(spark, folder, "documents"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, a digest of those spans, and all spans to redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return privacy.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in privacy.PATTERNS
        ),
        _sha256(serialize_spans(filter_spans(*privacy.PATTERNS))).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = group_by_simhash(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count the production mix takes from each document, and its source's target."""
    repetitions = PRODUCTION_MIX.repetitions(read_table(spark, folder, "documents"))
    return repetitions.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's same-label matches (cosine threshold 0.98) and near-duplicate group."""
    return group_similar_embeddings(read_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length."""
    texts = extract_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


JOBS = (
    nearest_vectors,
    piece_digests,
    quality_scores,
    repeated_passages,
    personal_data,
    simhash_components,
    source_mix,
    embedding_components,
    page_texts,
)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and digests of their turns and loss text."""

    def summarize_turns(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
        )
        return struct(
            size(turns).cast("long").alias("n_turns"),
            _sha256(array_join(lines, "")).alias("turns_sha256"),
        )

    parsed = formatted.select(
        "conv_id",
        let(chat.parse_turns(col("text")), summarize_turns).alias("turns"),
        chat.extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
        length("text").cast("long").alias("formatted_chars"),
    )
    return parsed.select(
        "conv_id",
        "turns.*",
        length("loss").cast("long").alias("loss_chars"),
        _sha256(col("loss")).alias("loss_sha256"),
        "formatted_chars",
    )


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
