"""Small test tables of edge-case rows. All text and malformed lines are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lexigraph.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "long": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

WORDS = [
    *(
        "the",
        "The",
        "the,",
        "of",
        "cat",
        "Cat",
        '"cat"',
        "dog",
        "fish",
        "null",
        "NaN",
        "...",
    ),
    *(
        "x\vy",
        "p\u00a0q",
        "é",
        "e\u0301",
        "\uff5e",
        "\U00010400",
        "\ufeffmark",
        "end.\u2028",
    ),
    *("ΟΔΟΣ", "οδος", "«İz»", "a\\b", "w" * 3000),
]
PAGES = [
    *(
        "a.example/",
        "a.example/x",
        "a.example/X",
        "a.example/x/y",
        "b.example/",
        "b.example/1",
    ),
    *(
        "17",
        "017",
        "/rootless",
        'c.example/"q",',
        "c.example/\u00a0",
        "c.example/\U0001f33f",
    ),
    *("c.example/\uff5e", "\ufeffd.example/", "null"),
]
HUB_PAGE = "hub.example/"


def march_utc(day: int) -> datetime:
    """Return midnight UTC on the given day of March 2025."""
    return datetime(2025, 3, day, tzinfo=UTC)


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table, ddl in SCHEMAS.items():
        fields = (column.split() for column in ddl.split(","))
        schema = pa.schema(
            (name, _ARROW_TYPES[type_name]) for name, type_name in fields
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def generate_table_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, with nulls, duplicates, ties, a hot key and unusual characters."""
    rng = random.Random(seed)
    stopword_lines = [
        "the",
        "the",
        "of ",
        "",
        None,
        "cat dog",
        "Fish!",
        "dog\r",
        "cat\nfish",
        "unused",
    ]
    search_queries = [
        "cat",
        "dog cat",
        "cat\tdog cat",
        "the",
        "the fish",
        "",
        None,
        "nowhere cat",
    ]
    reviews = [
        (rng.choice([*PAGES, None, "stranger"]), rng.choice("xyX"), rng.random() < 0.3)
        for _ in range(16)
    ]
    reviews += [
        ("stranger", "no anchors", False),
        (HUB_PAGE, None, None),
        ("chain-0", "", False),
    ]
    sources = ["s", "S", "", None, "\U00010400", "\uff5e"]
    return {
        "corpus_left": _generate_corpus(rng, 60),
        "corpus_right": _generate_corpus(rng, 40),
        "stopword_lines": list(enumerate(stopword_lines)),
        "count_lines": [
            (i, f"run-{i % 2}", line) for i, line in enumerate(_build_count_lines())
        ],
        "adjacency_lines": list(enumerate(_generate_adjacency_lines(rng))),
        "rank_state_lines": list(enumerate(_generate_state_lines(rng))),
        "recrawl_lines": _with_duplicates(rng, _fetches(rng)),
        "link_pairs": _with_duplicates(rng, _generate_sightings(rng)),
        "page_reviews": [(i, *review) for i, review in enumerate(reviews)],
        "search_lines": list(enumerate(search_queries)),
        "documents": [(rng.choice(sources), _random_text(rng)) for _ in range(90)],
    }


def _random_text(rng: random.Random) -> str | None:
    words = rng.choices(WORDS, range(len(WORDS), 0, -1), k=rng.randrange(9))
    text = "".join(
        word + rng.choice([" ", " ", "  ", "\t", "\n", "\r", "\f"]) for word in words
    )
    return None if rng.random() < 0.05 else text


def _random_timestamp(rng: random.Random) -> datetime | None:
    midnight = march_utc(rng.randint(1, 3))
    offset = rng.choice(
        [timedelta(0), timedelta(microseconds=-1), timedelta(minutes=50)]
    )
    return None if rng.random() < 0.1 else midnight + offset


def _random_line(rng: random.Random, *leading_fields: str) -> str:
    fields = [*leading_fields, *rng.choices(PAGES, k=rng.randrange(5))]
    delimiters = ["\t", "\t", "\t\t", " ", "\v", "\r", "\n", "\f"]
    return rng.choice(["", "", " "]) + "".join(
        field + rng.choice(delimiters) for field in fields
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 10


def _generate_corpus(rng: random.Random, size: int) -> list[tuple]:
    pages = [*PAGES, None, "stranger", *[HUB_PAGE] * 8]
    rows = [
        (i, rng.choice(pages), _random_timestamp(rng), _random_text(rng))
        for i in range(size)
    ]
    rows.append((-5, "wordless", datetime(1969, 12, 31, 23, tzinfo=UTC), " "))
    return [(size, HUB_PAGE, None, "\ufeffmark first"), *_with_duplicates(rng, rows)]


def _build_count_lines() -> list[str | None]:
    max_long = str(2**63 - 1)
    return [
        *(
            "\ufeffmark\t1",
            "cat\t2",
            "cat\t2",
            "cat\t+5",
            "the\t005",
            "\t7",
            "two words\t0",
        ),
        *("x\t-3", "x\t-0"),
        *(
            f"dog\t{max_long}",
            f"big\t{max_long}",
            "big\t1",
            f"low\t{-(2**63)}",
            '"q"\t2',
            "z\t" + "0" * 30,
        ),
        *(
            None,
            "",
            "cat",
            "cat\t",
            "cat\t 1",
            "cat\t1 ",
            "cat\t1.0",
            "cat\t1\t2",
            "cat\t\u0663",
        ),
        *(
            f"cat\t{2**63}",
            "cat\t1\r",
            "a\t1\nb\t2",
            "cat\t1\u2028",
            "cat\t+",
            "cat\t1e3",
        ),
    ]


def _generate_adjacency_lines(rng: random.Random) -> list[str | None]:
    return [
        *(_random_line(rng, rng.choice(PAGES)) for _ in range(20)),
        "\t".join(
            [HUB_PAGE, *rng.choices(PAGES, k=60), *(f"leaf/{i}" for i in range(30))]
        ),
        *(f"chain-{i}\tchain-{i + 1}" for i in range(4)),
        *(
            "twice\tdropped-target",
            f"twice\t{HUB_PAGE}",
            "loop-a\tloop-b",
            "loop-b\tloop-a",
            "alone",
        ),
        *(
            "selfish\tselfish\tselfish",
            "feeder\tloop-a\tloop-a\tselfish",
            None,
            "",
            " \t",
        ),
    ]


def _generate_state_lines(rng: random.Random) -> list[str | None]:
    ranks = [
        "1",
        "1.0E0",
        "+1.",
        ".5",
        "2.5E-5",
        "0.0375",
        "0",
        "-0.0",
        "-0.11",
        "1e-999",
    ]
    invalid_ranks = [
        "NaN",
        "-Infinity",
        "1e999",
        "0,25",
        "1.5E",
        "1d",
        "0x1p3",
        "inf",
        ".",
        "1\u0085",
    ]
    return [
        *(
            _random_line(rng, rng.choice(PAGES), rank)
            for rank in ranks * 2 + invalid_ranks
        ),
        "\t".join([HUB_PAGE, "3", *rng.choices(PAGES, k=40)]),
        *("rankless", "rankless\t", "ends-in-tab\t0.25\t", None, "", "\v"),
    ]


def _fetches(rng: random.Random) -> list[tuple]:
    lines = [
        _random_line(rng, rng.choice([*PAGES[:9], "new", "newer"])) for _ in range(30)
    ]
    return [
        (i, _random_timestamp(rng), rng.choice([True, False, False, None]), line)
        for i, line in enumerate([*lines, None, " "])
    ]


def _generate_sightings(rng: random.Random) -> list[tuple]:
    pages = [*PAGES, *[HUB_PAGE] * 10, None, "", "padded ", "x\vy"]
    return [
        (i, _random_timestamp(rng), rng.choice(pages), rng.choice(pages))
        for i in range(120)
    ]
