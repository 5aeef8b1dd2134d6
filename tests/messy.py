"""Small synthetic raw tables covering a wide range of data quality issues.

Low-cardinality genres, people, words and ratings make ties, duplicates and full overlaps common.
"""

import csv
import io
from datetime import UTC, datetime, timedelta
from random import Random

N_FILMS = 70
N_USERS = 45

_YEARS = [
    "1999",
    "2000",
    "2000",
    "2001",
    "2004",
    "1950",
    " 1999",
    "TV 2019",
    "20190101",
    "007",
]
_GENRES = [
    "Drama",
    "Drama",
    "Drama",
    "Comedy",
    "Action",
    "drama",
    " War ",
    "",
    "Sci-Fi",
]
_ACTORS = [
    "Ann",
    "Ann",
    "Bob",
    "Cy",
    "Dee",
    "Éva",
    "1:Ann",
    "",
    "Gus",
    "Hal",
    "Ida",
    "Drama",
]
_DIRECTORS = ["Ray", "Kim", "Ray, Kim", "ray", "Ann", "Zoe", "Max"]
_WORDS = [
    *(
        "the",
        "The",
        "a",
        "him.",
        "him",
        "-",
        "",
        "robot",
        "robots",
        "Robots",
        "robots,",
        "found",
    ),
    *(
        "find",
        "finds",
        "love",
        "Love",
        "love,",
        "sci-fi",
        "ÉTÉ",
        "été",
        "x\ty",
        "a b",
        "🎬",
    ),
    *("ran", "run", "running", "mice", "mouse"),
    *('"quoted"', "back\\slash", "icecream", "ice", "new"),
    *(f"word{i}" for i in range(60)),
]
_LEMMA_LINES = [
    *("robot\trobots", "find\tfound", "find\tfinds", "", "no tab", "\tform", "lemma\t"),
    *(
        "fund\tfound\tthird",
        "run\tran",
        "ran\trunning",
        "mouse\tmice",
        "love\tLove",
        "love\tlove",
    ),
    *(
        "ice cream\ticecream",
        "robot\trobots",
        "word1\tword2",
        "word2\tword1",
        'say\t"quoted"',
    ),
]
_RATINGS = [
    "0.0",
    "0.5",
    "1",
    "2.0",
    "3.0",
    "3.0",
    "4",
    "4.0",
    "4.5",
    "5.0",
    "5.0",
    " 3.50 ",
    "7.25",
]
_BAD_RATINGS = [
    None,
    "",
    "NaN",
    "-1",
    "4,5",
    "4.",
    ".5",
    "1e1",
    "4\n",
    "\t4",
    "٤",
    "1234567890",
]
_BAD_TIMES = [None, "", "1700000000000", "2024-01-01", " 1700000000", "1700000000\n"]
_DECEMBER_2024 = 1_733_011_200


def make_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    links = [
        (str(item), f"{item:07d}") for item in range(N_FILMS + 12) if item % 17 != 5
    ]
    links += [
        ("1", "0000002"),
        ("3", "0000004"),
        ("8", "8"),
        ("9", None),
        ("", "0000001"),
    ]
    titles = [
        "Up (2009)",
        "Up  (2009) ",
        "(1999)",
        "Saga (2001-2003)",
        "1984",
        "Up (2009)\n",
        "",
        None,
    ]
    targets = [
        "0",
        "1",
        "2",
        "2",
        "3",
        "10",
        "9",
        "flat",
        "zero",
        "alone",
        "nobody",
        "01",
        None,
    ]
    return {
        "ratings": _make_ratings(rng),
        "film_catalog": _catalog(rng),
        "film_votes": _make_votes(rng),
        "movie_links": links + links[:4],
        "movie_titles": [
            (str(rng.randrange(90)), rng.choice(titles)) for _ in range(120)
        ],
        "catalog_feed": _make_feed(rng),
        "lemma_lines": rng.sample(list(enumerate(_LEMMA_LINES, 1)), len(_LEMMA_LINES)),
        "stop_words": [("the",), ("a",), ("him",)],
        "target_users": [(target,) for target in targets],
    }


def csv_line(fields: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _make_film(rng: Random, film_id: int) -> tuple:
    def make_list_field(candidates: list[str], max_items: int) -> str:
        sampled = rng.choices(candidates, k=rng.randint(0, max_items))
        return ", ".join(sampled) + rng.choice(["", "", ",", ",,"]) or ","

    plot = " ".join(rng.choices(_WORDS, k=rng.randint(7, 16)))
    plot = rng.choices(
        [plot, "!?" * 20, f"{'unheard' * 5}{film_id}", "x" * 30], [20, 1, 1, 1]
    )[0]
    title = rng.choice(["Straße", 'A "Film", Too', "Up", "Two\nLines", " padded "])
    people = (rng.choice(_DIRECTORS), make_list_field(_ACTORS, 5))
    return (
        f"tt{film_id:07d}",
        title,
        rng.choice(_YEARS),
        make_list_field(_GENRES, 4),
        *people,
        plot,
    )


def _catalog(rng: Random) -> list[tuple]:
    films = [_make_film(rng, film_id) for film_id in [*range(N_FILMS), 3, 3, 11]]
    for column in range(7):
        for film_id, missing_value in ((N_FILMS + column, None), (20 + column, "")):
            film = _make_film(rng, film_id)
            films.append((*film[:column], missing_value, *film[column + 1 :]))
    return films + films[:3]


def _make_votes(rng: Random) -> list[tuple]:
    rows = []
    for film_id in [*range(2, N_FILMS + 4), 5, 5, 6, 7]:
        counts = [str(rng.choice([0, 0, 10, 20])) for _ in range(10)]
        total = rng.choice(
            ["0", "50", "51", "100", "100", "100", "999999999", "1,204", None]
        )
        rows.append((f"tt{film_id:07d}", total, *counts))
    return [
        *rows,
        ("tt0000001", "90", "87.0", *["1"] * 9),
        (None, "90", *["9"] * 10),
        rows[0],
    ]


def _make_ratings(rng: Random) -> list[tuple]:
    def make_timestamp() -> str | None:
        offset = 86_400 * rng.randint(-20, 3) + rng.choice(
            [-1, 0, 1, 1800, 1801, 3600, 3601]
        )
        return (
            rng.choice(_BAD_TIMES)
            if rng.random() < 0.1
            else str(_DECEMBER_2024 + offset)
        )

    rows = []
    for user in range(N_USERS):
        all_items = list(range(N_FILMS + 8))
        sampled_items = rng.choices(
            [7] * 20 + list(range(N_FILMS + 20)), k=rng.randint(1, 18)
        )
        for item in {0: all_items, 1: all_items[4:]}.get(user, sampled_items):
            rows.append((str(user), str(item), rng.choice(_RATINGS), make_timestamp()))
    rows += [
        (*row[:2], rng.choice(_RATINGS), make_timestamp())
        for row in rng.choices(rows, k=80)
    ]
    rows += [
        (*row[:2], rng.choice(_RATINGS), row[3]) for row in rng.choices(rows, k=20)
    ]
    rows += [("2", "30", bad_rating, "9999999999") for bad_rating in _BAD_RATINGS]
    rows += [("flat", str(item), "0.1", make_timestamp()) for item in (7, 8, 9)]
    rows += [("zero", str(item), "0", make_timestamp()) for item in (7, 11, 500)]
    rows += [
        ("alone", "alone", "4", make_timestamp()),
        (None, "7", "4", "1"),
        ("3", "", "4", "1"),
    ]
    rows += [(None, None, None, None), *rng.choices(rows, k=20)]
    return rng.sample(rows, len(rows))


def _make_feed(rng: Random) -> list[tuple]:
    lines = [
        csv_line(_make_film(rng, rng.randrange(55, N_FILMS + 15))) for _ in range(40)
    ]
    lines += [
        None,
        "",
        lines[0][:25],
        lines[1] + ",extra",
        'tt1,a"b,1,g,d,a,' + "p" * 40,
    ]
    lines += ['tt1,"a"b,1,g,d,a,' + "p" * 40, 'tt1,"",1,,d,a,' + "p" * 40, ",,,,,,"]
    lines += ["imdb_title_id,title,release_year,genre,director,actors,description"]
    start = datetime(2024, 1, 1, tzinfo=UTC)
    messages = [
        (i, start + timedelta(rng.randrange(4)), line) for i, line in enumerate(lines)
    ]
    return messages + rng.choices(messages, k=8)
