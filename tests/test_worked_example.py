"""Tests on ten synthetic films and six users, small enough to verify every score by hand."""

import pytest

from matinee import FilmData, Recommender, Settings
from matinee.operators.collaborative import find_item_neighbors, predict
from matinee.operators.plot import TEXTBOOK_SCORING
from matinee.operators.similarity import target_similarities
from matinee.sources.files import RawFiles, english_stop_words, create_word_list
from tests.support import collect_rows

FILES = {
    "film_catalog.csv": """\
imdb_title_id,title,year,genre,director,actors,description
tt01,Star Pilot,2000,"Action, Sci-Fi",Ray Lee,"Ann, Bob",A young pilot fights robots in deep space.
tt02,Paris Hearts,1995,"Drama, Romance",Kim Roy,"Cat, Dan",\
Two strangers find love in the streets of Paris.
tt03,Bad Jokes,1990,Comedy,Max Poe,Eve,A tired clown tells jokes to an empty room.
tt04,Star Pilot II,2002,"Action, Sci-Fi, War",Ray Lee,"Ann, Bob, Eve",\
The pilot returns to space to fight robots and more robots.
tt05,Rome Hearts,1995,"Drama, Romance",Max Poe,Cat,Two painters found love in the ruins of old Rome.
tt06,Quiet Farm,2010,Drama,Ray Lee,Fay,A young farmer builds a robot in the barn.
tt07,Night Shift,TV 2019,Horror,"Kim Roy, Max Poe",Dan,A guard walks the streets of Paris at night.
tt08,Cold Sea,2001,Action,Zoe Fox,Bob,Divers hunt for gold under the cold sea.
tt09,Too Short,2000,Action,Ray Lee,Ann,Exactly thirty characters long
tt10,No Director,2000,Action,,Ann,A young pilot fights robots in deep space again.
""",
    "ratings.csv": """userId,movieId,rating,timestamp
        121,1,5.0,100 121,2,4.5,101 121,3,3.0,102 121,3,1.0,103 121,9,5.0,104
        1,1,5.0,105 1,2,4.0,106 1,4,5.0,107 1,5,3.0,108
        2,1,4.0,109 2,3,2.0,110 2,4,4.0,111 2,6,2.0,112
        3,2,2.0,113 3,3,5.0,114 3,4,1.0,115 3,5,4.5,116 3,7,4.0,117
        4,3,4.0,118 4,4,2.0,119 4,6,5.0,120
        5,8,5.0,121""".split(),
    "movie_links.csv": [
        "tmdbId,movieId,imdbId",
        *(f",{item},0{item}" for item in range(1, 10)),
    ],
    "movie_titles.csv": [
        "movieId,title,genres",
        "4,Star Pilot II (2002),Action|Sci-Fi|War",
        "5,Rome Hearts (1995),Drama|Romance",
        "7,Night Shift,Horror",
    ],
    "film_votes.csv": [
        "imdb_title_id,total_votes,"
        + ",".join(f"votes_{stars}" for stars in range(10, 0, -1)),
        "tt01,100,100,0,0,0,0,0,0,0,0,0",
        "tt04,100,20,30,50,0,0,0,0,0,0,0",
        "tt05,51,0,0,0,51,0,0,0,0,0,0",
        "tt06,50,50,0,0,0,0,0,0,0,0,0",
        "tt07,200,0,200,0,0,0,0,0,0,0,0",
        "tt08,80,40,0,0,0,0,0,0,0,0,20",
        "tt09,500,500,0,0,0,0,0,0,0,0,0",
    ],
    "lemma_lines.txt": [
        "fight\tfights",
        "robot\trobots",
        "street\tstreets",
        "stranger\tstrangers",
        "find\tfound",
    ],
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("example")
    for filename, content in FILES.items():
        (input_dir / filename).write_text(
            content if isinstance(content, str) else "\n".join(content)
        )
    source_data = FilmData.from_raw(RawFiles(spark, str(input_dir)).read)
    materialized_data = source_data.stored(
        "ratings", "links", "catalog", "votes", "titles", "lemmas"
    )
    return materialized_data.replacing(stop_words=english_stop_words(spark))


@pytest.fixture(scope="module")
def target(spark):
    return create_word_list(spark, ["121"], "target_id")


def collect_scores(recommendations_df):
    """Return the scores ordered by seed ID and catalog ID."""
    return [
        score
        for *_, score in collect_rows(
            recommendations_df, "seed_id", "catalog_id", "score"
        )
    ]


def approx_list(*values):
    return pytest.approx(list(values), abs=1e-6)


def test_catalog_requires_all_fields_and_description_over_30_chars(data):
    years = dict(collect_rows(data.catalog, "catalog_id", "release_year"))
    assert list(years) == [f"tt0{film}" for film in range(1, 9)]
    assert years["tt07"] == 0


def test_seeds_are_highest_rated_catalog_films(data, target):
    assert collect_rows(Recommender(data, target).tastes.seeds) == [
        ("121", 1, "tt01"),
        ("121", 2, "tt02"),
    ]


def test_content_scores(data, target):
    recommendations_df = Recommender(data, target, Settings(n_content=9)).content()
    assert collect_scores(recommendations_df) == approx_list(
        *(6.25, 0.142857, 1.583333, 0.0005, 2.333333),
        *(0.111111, 4.0, 1.058824, 1.000501, 0.125),
    )


def test_plot_scores(data, target):
    recommendations_df = Recommender(data, target, Settings(n_plot=9)).plot()
    assert collect_scores(recommendations_df) == approx_list(
        *(0.217995, 0, 0.111111, 0, 0), *(0, 0.139794, 0, 0.155327, 0)
    )


def test_textbook_plot_scores(data, target):
    recommendations_df = Recommender(
        data, target, Settings(n_plot=9, plot_scoring=TEXTBOOK_SCORING)
    ).plot()
    assert collect_scores(recommendations_df) == approx_list(
        *(0.262981, 0, 0.121879, 0, 0), *(0, 0.209691, 0, 0.155327, 0)
    )


@pytest.mark.parametrize(
    ("similarity", "expected"),
    [
        ("cosine", (0.588228, 0.412098, 0.203771, 0.070642)),
        ("pearson", (0.123948, 0.597948, -0.496098, -0.132631)),
    ],
)
def test_similarities_cover_peers_with_co_rated_items(
    data, target, similarity, expected
):
    similarity_by_peer = dict(
        collect_rows(
            target_similarities(data.ratings, target, similarity), "peer_id", "sim"
        )
    )
    assert list(similarity_by_peer) == ["1", "2", "3", "4"]
    assert list(similarity_by_peer.values()) == approx_list(*expected)


def test_predictions_by_all_four_methods(data, target):
    predictions_df = predict(find_item_neighbors(data.ratings, target)).drop(
        "target_id"
    )
    assert {item: values for item, *values in collect_rows(predictions_df)} == {
        "4": approx_list(3, 3.333333, 0.401365, 3.980827, 4.194405),
        "5": approx_list(2, 3.75, 0.395999, 3.385931, 3.255354),
        "6": approx_list(2, 3.5, 0.241370, 2.439005, 3.216449),
        "7": approx_list(1, 4.0, 0.203771, 4.0, 4.575),
        "8": [1, 5.0, 0.0, None, None],
    }


def test_top_rated_divides_by_declared_total_votes(data, target):
    actual = collect_rows(
        Recommender(data, target).top_rated(), "rank", "catalog_id", "score"
    )
    assert actual == [(1, "tt04", 8.7), (2, "tt05", 7.0), (3, "tt08", 5.25)]


@pytest.mark.parametrize("option", [{"method": "median"}, {"similarity": "jaccard"}])
def test_unknown_options_are_rejected(option):
    with pytest.raises(ValueError, match="must be one of"):
        Settings(**option)
