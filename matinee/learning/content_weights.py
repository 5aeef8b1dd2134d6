"""Learn feature weights for year, genre, director and cast from ratings."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, inline, lit

from matinee.learning.matrices import gram_matrix
from matinee.operators.content import (
    with_content_features,
    with_content_scores,
    with_pair_attributes,
)
from matinee.operators.joins import skew_join
from matinee.operators.profiles import UserPreferences

FEATURES = {
    "intercept": "1",
    "year": "year_score",
    "genre": "genre_overlap",
    "director": "same_director",
    "cast": "cast_overlap",
    "bonus": "bonus",
}


def fit_content_weights(
    preferences: UserPreferences, catalog: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of ratings on each film's similarity to the user's top seed film.

    The normal equations are aggregated in a single pass and solved exactly. The L2 penalty applies
    to all weights, including the intercept, so they are all 0 when there is no training data.
    """
    top_seeds = preferences.seeds.filter("seed_rank = 1")
    pairs = skew_join(preferences.profile, top_seeds, "user_id").filter(
        "catalog_id <> seed_id"
    )
    examples = with_content_scores(
        with_content_features(with_pair_attributes(pairs, catalog))
    )
    vector = array(
        *(F.expr(f"double({expr})") for expr in [*FEATURES.values(), "rating"])
    )
    dim = len(FEATURES)
    gram = gram_matrix(examples.select(vector.alias("vector")), dim + 1)
    weights = np.linalg.solve(gram[:dim, :dim] + penalty * np.eye(dim), gram[:dim, dim])
    feature_weights = arrays_zip(
        lit(list(FEATURES)).alias("feature"), lit(weights).alias("weight")
    )
    n_examples = lit(round(gram[0, 0])).cast("long").alias("n_examples")
    return catalog.sparkSession.range(1, numPartitions=1).select(
        inline(feature_weights), n_examples
    )
