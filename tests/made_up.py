"""Small synthetic test datasets, including deliberately malformed lines."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratewright.sources.dataset import (
    FEED_SCHEMA,
    LINES_SCHEMA,
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    REQUESTS_SCHEMA,
)

SECONDS_PER_DAY = 86_400
SECONDS_PER_YEAR = 31_557_600
NEW_YEAR_2025 = 1_735_689_600

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "movie_lines": LINES_SCHEMA,
    "rating_feed": FEED_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}

EDGE_CASE_TITLES = [
    None,
    "",
    "7",
    "2012",
    "Tide (1995) ",
    "Tide (1995-)",
    "Tide 1995.",
    "Tide ( 99 )",
    "Tide (-199)",
    "Tide (١٩٩٥)",
    "Tide (199 )",
    "Tide (2150)",
    '"Quoted" \\ Night\t(1989)',
    " 🎬 Été (2001)",
    "Reel (2003🎬",
]
EDGE_CASE_GENRES = [
    None,
    "",
    "|",
    " Farce | farce |FARCE",
    "ÉPOQUE|époque",
    "Chase|Farce",
    "Farce|Chase",
    "🎬",
    "￮",
    "A|B|C",
]

EDGE_CASE_RATING_LINES = [
    "",
    "user::movie::rating::time",
    " 3 :: 2::4.00 ::1500000000 ",
    "003::0002::04.50::0000000007",
    "3::2::NaN::1500000000",
    "3::2::3,5::1500000000",
    "3::2::5.5::1500000000",
    "3::2::4.::1500000000",
    "3::2::4.5000000000000000001::1500000000",
    "3::2::4::1500000000000",
    "3::2::4::\t1500000000",
    "3:::2::4::1500000000",
    '"3::2::4::1500000000',
    "3::2::4",
    "3::2::4::1500000000::",
    "٣::2::4::1500000000",
    "1234567890123456789::2::4::1500000000",
    "123456789012345678::2::0::0",
    "::::::",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "id::title::genres",
    "::No id (1999)::Farce",
    "901",
    "902::Short (2001)",
    "903::A::B (2000)::Farce",
    ' 904 ::"Quoted" Night (1989):: Farce ',
    "905::￮ (2001)::Farce",
    "905::🎬 (2001)::Farce",
    "0905:::colon::",
]


def to_utc_datetime(seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=seconds)


ONE_ROW_TABLES = {
    "ratings": [(1, 10, 4.0, 1_500_000_000)],
    "movies": [(10, "Tide (1995)", "Farce")],
    "rating_lines": [(1, "1::10::3.5::1600000000")],
    "movie_lines": [(1, "10::Tide (1995)::Farce")],
    "rating_feed": [(1, 1, 10, 5.0, NEW_YEAR_2025, to_utc_datetime(NEW_YEAR_2025))],
    "score_requests": [(1, 1, 10, NEW_YEAR_2025)],
}


def write_rows(path: Path, rows: list, schema: str) -> None:
    fields = [field.split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    # Streaming queries ignore hidden files, so write to one and rename it to avoid partial reads.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.table(columns), temp_path)
    temp_path.rename(path)


def write_dataset(data_dir: Path, **tables: list) -> str:
    """Write every dataset table as Parquet, using an empty table for any not provided."""
    for name, schema in SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate tables with hot user and movie keys, a heavily duplicated row, extreme IDs and timestamps, and nulls."""
    rng = random.Random(seed)
    user_ids = [*range(1, 90), -4, 0, 2**40 + 1, 2**62]
    movie_ids = [*range(1, 100), -9, 2**33, 2**61 + 5]

    def sample_ids() -> tuple[int, int]:
        return (
            3 if rng.random() < 0.3 else rng.choice(user_ids),
            2 if rng.random() < 0.3 else rng.choice(movie_ids),
        )

    def sample_rating(user: int, movie: int) -> float | None:
        return (
            None
            if rng.random() < 0.03
            else min(10, max(0, 4 + user % 3 + movie % 4 + rng.randint(-4, 2))) / 2
        )

    def sample_timestamp() -> int | None:
        edge_cases = [None, 0, 946_684_799, 946_684_800, 9_999_999_999]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.05
            else NEW_YEAR_2025
            - rng.randrange(SECONDS_PER_DAY * 40, 6 * SECONDS_PER_YEAR)
        )

    ratings = [
        (*ids, sample_rating(*ids), sample_timestamp())
        for ids in (sample_ids() for _ in range(1_800))
    ]
    ratings += (
        [(5, 2, 4.0, 1_600_000_000)] * 500
        + ratings[:40]
        + [(500 + i, 700 + i % 7, 3.0, 5) for i in range(30)]
    )
    rng.shuffle(ratings)

    titles = EDGE_CASE_TITLES + [
        f"Movie {i} ({1985 + rng.randrange(40)})" for i in range(80)
    ]
    catalog_ids = [*movie_ids[8:], 2, 800]
    movies = [
        (movie, rng.choice(titles), rng.choice(EDGE_CASE_GENRES))
        for movie in catalog_ids[len(EDGE_CASE_TITLES) :]
    ]
    movies += [
        (movie, title, "Farce")
        for movie, title in zip(catalog_ids, EDGE_CASE_TITLES, strict=False)
    ]

    raw_ratings = [
        *ratings[:150],
        *(
            (*ids, sample_rating(*ids), sample_timestamp())
            for ids in (sample_ids() for _ in range(900))
        ),
    ]
    rating_lines = [
        (rng.choice([1, 2, 10]), "::".join(map(str, row))) for row in raw_ratings
    ]
    rating_lines += [(2, line) for line in EDGE_CASE_RATING_LINES * 2] + [
        (7, "unreadable")
    ]
    serialized_movies = [
        f"{movie}::{title or ''}::{genres or ''}"
        for movie, title, genres in movies[20:]
    ]
    movie_lines = [(rng.choice([1, 2, 10]), line) for line in serialized_movies] + [
        (1, line) for line in EDGE_CASE_MOVIE_LINES
    ]
    movie_lines += [
        (2, f"{movie}::Retitled (2004)::Chase") for movie in catalog_ids[::7]
    ]

    feed = []
    for event_id in rng.sample(range(10**12), 700):
        user, movie = (
            sample_ids()
            if rng.random() < 0.9
            else (rng.randrange(300, 305), rng.choice([2, 800, 801]))
        )
        ts = NEW_YEAR_2025 + rng.randrange(-240, 240) * 3_600
        delay = rng.choice(
            [
                0,
                0,
                0,
                0,
                -3 * SECONDS_PER_DAY,
                SECONDS_PER_DAY,
                SECONDS_PER_DAY + 0.001,
                9 * SECONDS_PER_DAY,
            ]
        )
        rating = sample_rating(user, movie)
        received_at = to_utc_datetime(ts + delay)
        feed.append(
            (
                event_id,
                user,
                movie,
                rating,
                None if rng.random() < 0.03 else ts,
                received_at,
            )
        )
    lead_times = [0, 1, 3_600, SECONDS_PER_DAY, SECONDS_PER_DAY + 1, -1]
    requests = [
        (
            i,
            None if i % 17 == 0 else user,
            movie,
            (ts or NEW_YEAR_2025) - rng.choice(lead_times),
        )
        for i, (_, user, movie, _, ts, _) in enumerate(feed[:250])
    ]
    return {
        "ratings": ratings,
        "movies": movies,
        "rating_lines": rating_lines,
        "movie_lines": movie_lines,
        "rating_feed": feed + feed[:30] * 2,
        "score_requests": requests,
    }
