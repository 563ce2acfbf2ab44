"""Small synthetic input tables with skewed keys and edge-case rows."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from likeminded.sources.tables import SCHEMAS

BASE_TIMESTAMP = 1_704_067_200
HOUR, DAY, YEAR = 3600, 86_400, 31_557_600
LARGEST, SMALLEST = 2**63 - 1, -(2**63)

USER_IDS = [SMALLEST, -7, *range(2, 40), 5_000_000_001, LARGEST]
MOVIE_IDS = [SMALLEST, -3, *range(2, 70), 5_000_000_005, LARGEST]
VALID_RATINGS = [half_stars / 2 for half_stars in range(1, 11)]
EDGE_CASE_RATINGS = [None, math.nan, math.inf, -math.inf, 0.0, -1.0, 10.0, 3.2]
EDGE_CASE_TIMESTAMPS = [None, 0, -5, BASE_TIMESTAMP * 1000, LARGEST, SMALLEST]

TITLES = [
    'Say "Hi", Zoé (2004)',
    "  Padded (1999)  ",
    "Back\\slash\\",
    'Ends in \\"',
    "Line\nbreak\r (2001)",
    "Year then line feed (2002)\n",
    "(1984)",
    "Range (1990-1995)",
    "Unclosed (2010",
    "Twice (1950) (1951)",
    "Wide digits (２０００)",
    "\ufeffMarked",
    "#not a comment",
    'Quoted, with a \0"NUL"',
    "null",
    '""',
    "東京 🎬 (2020)",
    "Long " * 2000 + "(2011)",
    " ",
    "",
    None,
]
GENRES = [
    "Comedy",
    "Drama|Crime",
    " comedy |COMEDY|Horror|",
    "Action|Drama|Épopée",
    "(no genres listed)",
    "(No Genres Listed)|Sport",
    "Unknown",
    "|",
    "",
    None,
]
TAGS = [
    "Slow",
    " slow ",
    "SLOW\t",
    "é",
    "e\u0301",
    "007",
    "null",
    'a, "b"',
    "x\ny",
    "🙂",
    "ｚ",
    " ",
]

# Raw CSV lines, including deliberately malformed records.
RATING_LINES = [
    "\ufeffuserId,movieId,rating,timestamp\r",
    "1,2,3.5,1704067200",
    "1,2,3.5,1704067200",
    ' "007" , 08 ,"05.00",0\r',
    "999999999999999999,1,0.50,9999999999",
    "1000000000000000000,1,1,1",
    "1,2,3.50000000000000000001,4",
    "1,2,0.0,4",
    "1,2,5.5,4",
    "1,2,3.,4",
    "1,2,.5,4",
    "1,2,NaN,4",
    "1,2,3,12345678901",
    "1,2,3,4\n",
    "1,2,3,4\r\r",
    "\ufeff\ufeff1,2,3,4",
    '" 1",2,3,4',
    '""1"",2,3,4',
    '",2,3,4',
    "-1,2,x,y",
    "١,2,3,4",
    "\t1,2,3,4",
    "1,2,3",
    "1,2,3,4,",
    ",,,",
    " userId,movieId,rating,timestamp",
    "error " * 3000,
    "\t",
    "   ",
    "\r",
    "",
    None,
]
MOVIE_LINES = [
    "\ufeffmovieId,title,genres\r",
    '2,"Corrected, The ""Cut"" (2001)",Drama',
    "3,First try,Drama",
    "003,Second try,\r",
    '"900","New",""',
    "901, kept spaces ,Back\\slash",
    '902,"' + 'a ""long"" one, ' * 3000 + '",Drama',
    '903,"Unclosed,Drama',
    '904,Stray " quote,Drama',
    '905,"Closed" early,Drama',
    '906,"",Drama',
    "907,,Drama",
    "908,Two fields",
    "909,Four,fields,here",
    " 910,Padded id,Drama",
    '911,"""",Drama',
    "x,Bad id,Drama",
    "  ",
    None,
]


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    arrow_types = {"BIGINT": pa.int64(), "DOUBLE": pa.float64(), "STRING": pa.string()}
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema(
            [(column, arrow_types[sql_type]) for column, sql_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate input tables with hot keys (movie 1, user 1) and one rating duplicated 300 times."""
    rng = random.Random(5)
    catalog_ids = [1, *MOVIE_IDS[:-4], 777]
    return {
        "ratings": _generate_ratings(rng),
        "rating_feed": _generate_feed(rng),
        "movies": [
            (movie, TITLES[i % len(TITLES)], rng.choice(GENRES))
            for i, movie in enumerate(catalog_ids)
        ],
        "movie_links": [
            (1, "0000001", 7),
            (2, None, 7),
            (3, "12345678", None),
            (88, "0000088", 8),
        ],
        "movie_tags": [
            (
                rng.choice(USER_IDS),
                rng.choice([1, 1, 2, 3, 778]),
                rng.choice([*TAGS, "", None]),
                rng.choice([*EDGE_CASE_TIMESTAMPS, BASE_TIMESTAMP]),
            )
            for _ in range(200)
        ],
        "rating_lines": _make_line_rows(RATING_LINES),
        "movie_lines": _make_line_rows(MOVIE_LINES),
    }


def _generate_ratings(rng: random.Random) -> list[tuple]:
    def sample_timestamp() -> int | None:
        if rng.random() < 0.05:
            return rng.choice(EDGE_CASE_TIMESTAMPS)
        return BASE_TIMESTAMP - rng.randrange(15) * YEAR - rng.randrange(1, 4) * DAY

    def sample_rating(user: int, movie: int) -> float | None:
        if rng.random() < 0.04:
            return rng.choice(EDGE_CASE_RATINGS)
        base_rating = random.Random(f"{user % 3} {movie}").choice(VALID_RATINGS)
        return min(5.0, max(0.5, base_rating + rng.choice([-1, -0.5, 0, 0, 0.5, 1])))

    movies_by_user = {
        user: [1, *rng.sample(MOVIE_IDS, rng.randrange(2, 40))] for user in USER_IDS
    }
    movies_by_user[1] = [1, *MOVIE_IDS[8:], *range(100, 160)]
    movies_by_user |= {user: [1] for user in range(50, 56)} | {
        56: [1, 2],
        57: [1, 2],
        58: [200],
    }
    rows = [
        (user, movie, sample_rating(user, movie), sample_timestamp())
        for user in movies_by_user
        for movie in movies_by_user[user]
    ]

    rerated_rows = [
        (user, movie, rng.choice(VALID_RATINGS), timestamp)
        for user, movie, _, timestamp in rows[::17]
    ]
    rerated_rows += [
        (user, 1, rating, sample_timestamp())
        for user in (50, 51)
        for rating in (1.0, 4.0)
    ]
    source_user = max(USER_IDS, key=lambda user: len(movies_by_user[user]))
    copied_rows = [
        (clone_user, *row[1:])
        for clone_user in (60, 61)
        for row in rows
        if row[0] == source_user
    ]
    constant_rows = [(62, movie, 3.2, sample_timestamp()) for movie in MOVIE_IDS[:25]]
    burst_rows = [(user, 300, 5.0, BASE_TIMESTAMP - DAY + user) for user in range(2, 9)]
    burst_rows += [
        (user, 300, 1.0, BASE_TIMESTAMP - user * DAY) for user in range(9, 16)
    ]
    invalid_rows = [(63, 2, None, None), (63, 3, math.nan, 0)]
    rows += (
        rerated_rows
        + copied_rows[:-2]
        + constant_rows
        + burst_rows
        + invalid_rows
        + rows[::23]
        + [constant_rows[5]] * 300
    )
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random) -> list[tuple]:
    events = []
    for event_id in rng.sample(range(1, 2000), 600):
        logged_at = BASE_TIMESTAMP + rng.randrange(6 * 48) * 1800
        delay = rng.choice(
            [0, 0, 0, 1, -1, HOUR, -HOUR, HOUR + 1, DAY, -DAY, DAY + 1, 9 * YEAR]
        )
        kind = rng.choice(["rate"] * 16 + ["retract", "retract", "Rate", None])
        events.append(
            (
                event_id,
                rng.choice([1, 1, 1, 1, 1, 1, 99, *USER_IDS[:10], LARGEST]),
                rng.choice([1, 1, 1, 1, 1, 1, 999, *MOVIE_IDS[:20]]),
                kind,
                rng.choice(EDGE_CASE_RATINGS if rng.random() < 0.1 else VALID_RATINGS),
                (
                    rng.choice(EDGE_CASE_TIMESTAMPS)
                    if rng.random() < 0.04
                    else logged_at - delay
                ),
                logged_at,
            )
        )
    for event_id, timestamp in enumerate(
        [0, -DAY - 1, BASE_TIMESTAMP * 1000, -(10**12), 10**15], start=2000
    ):
        events.append((event_id, 2, 2, "rate", 3.0, timestamp, timestamp))
    return events + events[::9] + events[:1] * 100


def _make_line_rows(lines: list[str | None]) -> list[tuple]:
    files = {"a.csv": lines, "A.csv": lines[:1], "a again.csv": lines[:3]}
    numbered_lines = [
        (name, line_no, text)
        for name in files
        for line_no, text in enumerate(files[name], start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines, start=1)]
