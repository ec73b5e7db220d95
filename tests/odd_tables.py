"""A small synthetic ratings dataset covering edge cases and data quality problems.

One account holds a third of the ratings (key skew) and IDs use all 64 bits. The malformed lines and corrupt zip
files are intentional.
"""

from __future__ import annotations

import random
import zipfile

from tests.support import INF, NAN, make_zip_bytes

SHARED_ACCOUNT_ID = 7
USER_IDS = [0, -3, 2**62 + 1, 2**62 + 2, *range(100, 230)]
SECONDS_PER_DAY = 86_400
FEED_START_TS = 1_546_300_800

EDGE_CASE_MOVIES = [
    (0, "Zero (1990)", "Drama"),
    (-5, "Beta 3000 (1995)", "drama| Comedy |Drama||"),
    (2**62 + 7, "1492: Gamma (1960)", "ÉPIQUE|épique"),
    (4, "2001: Delta (1968)  ", ""),
    (5, '"Epsilon", Été 🎬', None),
    (6, "Zeta 20000 (1954)", "A::B"),
    (7, None, "Drama"),
    (8, "", "|"),
    (9, "٢٠٠١ Eta 0042 (1988)", "Comedy"),
    (10, "Theta (1900)\n", "Comedy"),
    (11, "Iota (2018-2020)", "Drama"),
]
OVERRIDES = [
    (3, -5, 1995),
    (1, -5, 1895),
    (2, 2**62 + 7, 1960),
    (9, 4, 2968),
    (5, 999, 1971),
    (6, 0, 1990),
    (7, 12345, 1),
]

EDGE_CASE_RATING_LINES = [
    "",
    "user::item::stars::time",
    "100,20,3,1554139413",
    "100::20::3",
    "100::20::3::1554139413::",
    " 100 :: 20 :: 3.5 :: 1554139413 ",
    "100:::20::4::1",
    '"100"::20::NA::-1',
    "100::999::NaN::",
    "100::20::3,5::1234567890123456789",
    "\t100::20::1e1::٣",
    "100::20::0::5\u0085",
    "-3::-5::-0.0::007",
    "100::20::4.::+5",
    "::::::",
]
EDGE_CASE_MOVIE_LINES = [
    "",
    "abc::Bad Id (1999)::Drama",
    " 20 ::Revised (1980)::Drama",
    "20::Revised Again (1981)::Drama::Extra",
    "0::Zero (1990)::Drama",
    '5::"Epsilon", Été 🎬',
    "7",
    "8::::|",
    "5000::New: One Colon (2001)::",
]


def make_edge_case_tables(seed: int = 11) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    regular_movies = [
        (
            item_id,
            f"Film {chr(45 + item_id)} ({1900 + 2 * item_id})",
            rng.choice(["Drama", "Comedy|Drama", "Space"]),
        )
        for item_id in range(20, 56)
    ]
    movies = [*EDGE_CASE_MOVIES, *regular_movies, (70, "Never Rated (1960)", "Space")]
    rated_item_ids = [movie[0] for movie in movies[:-1]] + [999, 998]

    def generate_rating(
        user_ids: list[int], item_ids: list[int], start_ts: int, end_ts: int
    ) -> tuple:
        user_id = SHARED_ACCOUNT_ID if rng.random() < 1 / 3 else rng.choice(user_ids)
        item_id = rng.choice(item_ids)
        rating = (
            min(10, max(1, round(6 + user_id % 3 - item_id % 4 + rng.gauss(0, 1.5))))
            / 2
        )
        values = [user_id, item_id, rating, rng.randrange(start_ts, end_ts)]
        if rng.random() < 0.12:
            field_index = rng.randrange(4)
            values[field_index] = rng.choice(
                [
                    [None],
                    [None],
                    [None, NAN, INF, -INF, 0.0, 3.75, 10.0],
                    [None, 0, -1],
                ][field_index]
            )
        return tuple(values)

    history = [
        generate_rating(USER_IDS, rated_item_ids, 852_076_800, FEED_START_TS)
        for _ in range(5200)
    ]
    history += [history[0]] * 40 + [
        (100, 20, 4.0, 946_684_799),
        (100, 20, 3.0, 946_684_800),
    ]
    history += [
        (1000 + n, 2000 + n + offset, 3.0 + offset, 10**9)
        for n in range(30)
        for offset in (0, 1)
    ]
    history += [(3000 + n, 4000 + n, 2.5, 10**9) for n in range(30)]
    rating_ids = rng.sample(range(-50, 10**6), len(history) - 1) + [2**63 - 1]

    events = [
        generate_rating(
            [*USER_IDS[:20], 555],
            [*rated_item_ids[:14], 70, 777],
            FEED_START_TS,
            FEED_START_TS + 9 * SECONDS_PER_DAY,
        )
        for _ in range(500)
    ]
    events += [
        *rng.sample(history, 40),
        (100, 20, 1.0, FEED_START_TS),
        (100, 20, 2.0, FEED_START_TS),
    ]
    delays = [0, 5, 3600, 3601, -50, 7 * SECONDS_PER_DAY, 7 * SECONDS_PER_DAY + 1]
    feed = [
        (n, *event, max(event[3] or 0, FEED_START_TS) + rng.choice(delays))
        for n, event in enumerate(events)
    ]
    feed += rng.sample(feed, 60) + [feed[3]] * 250
    rng.shuffle(feed)

    requests = [
        (
            user_id,
            item_id,
            (ts or 0) - rng.choice([-1, 0, 100, SECONDS_PER_DAY, SECONDS_PER_DAY + 1]),
        )
        for user_id, item_id, _, ts in events[:250]
    ]
    rating_lines = EDGE_CASE_RATING_LINES * 2 + [
        "::".join(map(str, row)) for row in history[:150]
    ]
    return {
        "ratings": [(rating_id, *row) for rating_id, row in zip(rating_ids, history)],
        "movies": movies,
        "year_overrides": OVERRIDES,
        "rating_feed": feed,
        "score_requests": [
            (n, *request) for n, request in enumerate(requests + requests[:20])
        ],
        "rating_lines": [
            (n, f"drop {n % 3}/_ratings.dat", line)
            for n, line in enumerate(rating_lines)
        ]
        + [(-1, "blank.dat", "")],
        "movie_lines": [
            (n, f"drop-{n % 2}/movies.dat", line)
            for n, line in enumerate(EDGE_CASE_MOVIE_LINES)
        ],
        "rating_archives": [
            (n, f"inbox/export-{n}.zip", content)
            for n, content in enumerate(_build_archives(history, regular_movies), 1)
        ],
    }


def _build_archives(history: list[tuple], movies: list[tuple]) -> list[bytes]:
    def serialise_rows(rows: list[tuple], line_ending: str = "\n") -> bytes:
        return "".join("::".join(map(str, row)) + line_ending for row in rows).encode()

    def make_export_zip(
        ratings_data: bytes, movies_data: bytes, compression: int = zipfile.ZIP_DEFLATED
    ) -> bytes:
        return make_zip_bytes(
            {"export/ratings.dat": ratings_data, "export/movies.dat": movies_data},
            compression,
        )

    valid_zip = make_export_zip(serialise_rows(history[:900]), serialise_rows(movies))
    uncompressed_zip = make_export_zip(
        b"1::20::3::4\n", b"20::Damaged (1999)::Drama\n", zipfile.ZIP_STORED
    )
    return [
        valid_zip,
        make_export_zip(
            serialise_rows(history[900:1300], "\r\n"),
            "\r".join(EDGE_CASE_MOVIE_LINES).encode(),
            zipfile.ZIP_STORED,
        ),
        make_export_zip(
            "\n".join(EDGE_CASE_RATING_LINES).encode() + b"\n\n",
            b"21::Caf\xe9 \xf0\x9f (1977)::Drama",
        ),
        make_zip_bytes(
            {
                "export/ratings.dat": serialise_rows(history[1300:1400]),
                "old/export/movies.dat": b"22::Ignored::\n",
            }
        ),
        make_zip_bytes({"export/movies.dat": b""}),
        valid_zip[: len(valid_zip) // 2],
        uncompressed_zip.replace(b"Damaged", b"damaged"),
        b"not a zip file",
        b"",
    ]
