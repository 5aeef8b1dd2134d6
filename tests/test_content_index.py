"""Test content-based search against brute-force pairwise scoring in plain Python."""

from collections import Counter, namedtuple
from functools import partial
from random import Random

import pytest

from matinee.operators.content_index import ContentIndex
from matinee.operators.trait_sets import tail_subsets
from matinee.session import run_concurrently
from tests.support import assert_same_rows, create_df, collect_rows, work_done

SCHEMA = (
    "catalog_id STRING, release_year INT, genres ARRAY<STRING>, director STRING, "
    "actors ARRAY<STRING>, tie_break STRING"
)
Film = namedtuple("Film", "id year genres director actors tie_break")

NEAR_YEARS = [0, *range(1990, 2002)]
FAR_YEARS = [*NEAR_YEARS * 4, 45_000, 20_190_101, 999_999_999]

# Each case is (max films per rare trait, number of head traits, top n, whether members are seeds).
CASES = {
    "all_traits_rare": (1000, 5, FAR_YEARS, 3, False),
    "all_traits_common": (0, 5, NEAR_YEARS, 3, False),
    "long_tails": (8, 2, FAR_YEARS, 3, False),
    "single_best": (30, 5, NEAR_YEARS, 1, False),
    "deep": (30, 3, FAR_YEARS, 40, False),
    "deeper_than_the_catalog": (30, 3, NEAR_YEARS, 1001, False),
    "seeds_for_new_films": (12, 3, FAR_YEARS, 4, True),
    "seeds_by_common_traits": (0, 3, FAR_YEARS, 4, True),
}


def make_random_films(rng, years, count, prefix=""):
    films = [
        Film(
            f"{prefix}{i}",
            rng.choice(years),
            rng.choices("DDDCAW", k=rng.randint(0, 3)),
            rng.choice(["hot", f"d{rng.randrange(40)}"]),
            [f"a{int(rng.random() ** 3 * 60)}" for _ in range(rng.randint(0, 7))],
            rng.choice("xyz"),
        )
        for i in range(count)
    ]
    max_traits_film = max(films, key=lambda film: len(film.genres + film.actors))
    return films + [
        max_traits_film._replace(id=f"{prefix}copy{i}") for i in range(count // 2)
    ]


def score(seed, film):
    genre_overlap = (Counter(seed.genres) & Counter(film.genres)).total()
    cast_overlap = (Counter(seed.actors) & Counter(film.actors)).total()
    full_matches = [genre_overlap == len(seed.genres), cast_overlap == len(seed.actors)]
    same_director = seed.director == film.director
    bonus = 1 if all(full_matches) else 0.5 if any(full_matches) or same_director else 0
    return (
        1 / (2 + abs(seed.year - film.year))
        + genre_overlap
        + cast_overlap
        + same_director
        + bonus
    )


def brute_force(queries, members, n, score_fn):
    for query in queries:
        scored = [
            (score_fn(query, film), film) for film in members if film.id != query.id
        ]
        scored.sort(
            key=lambda pair: (-round(pair[0], 9), pair[1].tie_break, pair[1].id)
        )
        for rank, (similarity, film) in enumerate(scored[:n], 1):
            yield query.id, rank, film.id, similarity


@pytest.fixture(scope="module")
def searches(spark):
    """Map each case to its actual index results and expected brute-force results."""

    def search(max_rare_films, head_traits, years, n, members_are_seeds):
        rng = Random(max_rare_films + n)
        queries = members = make_random_films(rng, years, 160)
        if members_are_seeds:
            queries = make_random_films(rng, range(1980, 2010), 50, "new")
        dfs = (create_df(spark, films, SCHEMA) for films in (queries, members))
        index = ContentIndex(*dfs, members_are_seeds, max_rare_films, head_traits)
        score_fn = (
            (lambda film, seed: score(seed, film)) if members_are_seeds else score
        )
        return collect_rows(index.best(n)), brute_force(queries, members, n, score_fn)

    search_fns = (partial(search, *case) for case in CASES.values())
    return dict(zip(CASES, run_concurrently(spark, *search_fns)))


@pytest.mark.parametrize("case", CASES)
def test_index_matches_brute_force(searches, case):
    assert_same_rows(*searches[case])


def test_tail_subsets_cover_all_shared_sets_and_scale_near_linearly(spark, tmp_path):
    rng, output_row_counts = Random(1), []
    for n_films in (600, 4800):
        casts = [sorted(rng.sample(range(100, 200), 6)) for _ in range(n_films)]
        films = create_df(
            spark, [(list(map(str, cast)),) for cast in casts], "common ARRAY<STRING>"
        )
        with work_done(spark, tmp_path / str(n_films)) as metrics:
            actual = collect_rows(tail_subsets(films, films, head_traits=2, crowd=4))
        output_row_counts.append(metrics["made"])
    blocks = {
        (tuple(map(int, common)), tuple(map(int, block))) for common, block in actual
    }
    for cast in casts[:100]:
        shared_sets = {
            tuple(sorted({*cast} & {*other}))
            for other in casts
            if {*cast[2:]} & {*other}
        }
        assert {(tuple(cast), block) for block in shared_sets} <= blocks
    assert output_row_counts[1] < 8**1.35 * output_row_counts[0]
