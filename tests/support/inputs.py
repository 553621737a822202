"""Input row builders. All pages, records and log lines, including malformed ones, are synthetic test data."""

import json
import os
import uuid
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cataloom.record import FIELD_BY_COLUMN
from cataloom.sources.tables import SCHEMAS

SITE = "https://catalog.example"
START = datetime(2025, 3, 8, 22)
ABSENT = object()
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, table_name: str, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def add_file(folder, table_name: str, rows) -> Path:
    """Append rows to a table as a new Parquet file and return its path."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), file)
    return file


def write_file(file: Path, table_name: str, rows) -> None:
    """Write table rows to the given Parquet file, overwriting it if it exists."""
    file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), file)


def corrupt_files(files) -> None:
    """Zero out the files so reads fail, preserving their sizes and timestamps."""
    for file in list(files):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def write_tables(folder, **tables) -> str:
    """Write every table, splitting its rows round-robin across two files. Omitted tables are empty."""
    for table_name in SCHEMAS:
        for offset in (0, 1):
            add_file(folder, table_name, tables.get(table_name, [])[offset::2])
    return str(folder)


def card(
    number: int,
    info="12话 / 2004年4月9日 / Ann Lee / Bo",
    score="8.4",
    votes="(1,234人评分)",
    href=None,
) -> str:
    href = f"/subject/{number}" if href is None else href
    return f"""<li><img src="//img.example/{number}.jpg"><h3><a href="{href}"> Title {number} </a></h3>
        <span class="rank">Rank {number}</span><p class="info tip"> {info} </p>
        <p class="rateInfo"><small class="fade">{score}</small><span class="tip_j">{votes}</span></p></li>"""


def list_page(*cards: str) -> str:
    return f'<html><body><ul id="browserItemList">{"".join(cards)}</ul></body></html>'


def person(person_id, name: str) -> str:
    return f'<a class="l" href="/person/{person_id}">{name}</a>'


def detail_page(media_type: str, *rows: tuple[str, str]) -> str:
    infobox = "".join(
        f'<li><span class="tip">{label} </span>{links}</li>' for label, links in rows
    )
    return f'<div id="headerSubject"><h1>x <small> {media_type} </small></h1></div><ul id="infobox">{infobox}</ul>'


def characters_page(*roles: tuple[str, str]) -> str:
    return "".join(
        f'<div><a href="/person/0">Avatar</a><p>{link}</p>{label}</div>'
        for link, label in roles
    )


def response(
    request_id: int,
    path: str,
    html: str | None,
    status: int | None = 200,
    hour: int = 0,
) -> tuple:
    return request_id, 1, SITE + path, START + timedelta(hours=hour), status, html


def listing(listing_id: int, total_pages: int, name: str = "a") -> tuple:
    return listing_id, f"{SITE}/{name}?page={{}}", total_pages


def record(number: int = 1, **changes) -> str:
    """Build a JSON line in the crawler's output format. Set a field to ``ABSENT`` to omit its key."""
    values = {
        "cover_url": f"https://img.example/{number}.jpg",
        "title": f"Title {number}",
        "rank": number,
        "episodes": 12,
        "air_date": "2004年4月9日",
        "director": "Ann",
        "writers": ["Bo"],
        "score": 8.5,
        "votes": 10,
        "detail_url": f"{SITE}/subject/{number}",
        "media_type": "TV",
        "voice_actors": ["Fay"],
    } | changes
    doc = {
        FIELD_BY_COLUMN[name].key if name in FIELD_BY_COLUMN else name: value
        for name, value in values.items()
        if value is not ABSENT
    }
    return json.dumps(doc, ensure_ascii=False)


def make_line_rows(
    lines, file_path: str = "a.json", listing_id: int = 1, hour: int = 0
) -> list[tuple]:
    return [
        (file_path, pos, listing_id, START + timedelta(hours=hour), line)
        for pos, line in enumerate(lines)
    ]


def make_lines_df(spark, lines):
    return make_dataframe(spark, "dataset_lines", make_line_rows(lines))


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build small, low-cardinality tables so that ties, duplicates and malformed values often occur together."""
    rng = Random(7)
    bodies = ["[3, 1, 1]", "[]", " [\n 2\n]\n", "[-0, -7]"]
    bodies += ["", "[1, 2", '["2"]', "[1.0]", "[1, 2147483648, 2]", "[01]", "[1] [2]"]
    nav = '<nav><div><ul><li><a href="/a?x&amp;y"> A <b>b</b></a><li>plain<ul><li><a>B</a></ul></ul><ul><li>no</nav>'
    return {
        "listings": [
            listing(*row)
            for row in [(1, 9), (2, 3), (3, 0), (4, -2), (5, 7, "b"), (6, 2, "c")]
        ],
        "progress": [(1, 1, 4)] * 2
        + [
            (1, 3, 4),
            (1, 3, 6),
            (1, 40, 6),
            (3, 1, 2),
            (5, 2, 9),
            (5, 0, 9),
            (77, 1, 1),
        ],
        "progress_files": [
            (number, START, body) for number, body in enumerate(bodies, 1)
        ],
        "responses": _make_edge_case_responses(rng),
        "captures": [
            (number, SITE, None, rng.randbytes(number % 7) if number else None)
            for number in range(300)
        ],
        "dataset_lines": _make_edge_case_lines(rng),
        "crawl_log": _make_edge_case_log(rng),
        "pages": [
            (1, "u", nav),
            (2, "u", nav[:48]),
            (3, None, None),
            (4, "v", ""),
            (5, "w", "<ul><li>x</ul><nav>"),
        ],
    }


_NAMES = ["Ann Lee", "AnnLee", "Bo", "Cy", "Di", "Éva", "𠮷田", "ｚ", "", "未知"]


def _make_edge_case_responses(rng: Random) -> list[tuple]:
    pick = rng.choice

    def make_person_link() -> str:
        return person(pick([1, 1, 2, 3, "04", 5, 6, "x"]), pick(_NAMES))

    def make_card() -> str:
        number = pick([1, 1, *range(1, 16)])
        info = pick(
            [
                "12话 / 2004年4月9日 / Ann Lee / Bo",
                "1988 / Ann",
                "",
                "１３话 // 2004/4/9",
                "3话/x/Bo/Ann Lee",
            ]
        )
        href = pick(
            [None] * 8
            + [
                "",
                f"subject/{number}/",
                f"/a/../subject/{number}",
                "/a?page=1",
                "/elsewhere",
            ]
        )
        markup = card(
            number,
            info,
            pick(["8.4", "8.4", "7", "９.１", "N/A", ""]),
            pick(["(5人评分)", "(少于10人评分)"]),
            href,
        )
        mutations = [("", "")] * 5 + [
            ("h3>", "h4>"),
            ("href=", "name="),
            ("rateInfo", "x"),
            ("</li>", ""),
            ("</p>", ""),
        ]
        return markup.replace(
            *pick(mutations + [("fade", "grey"), ("//img", ""), ("Rank ", "Rank")])
        )

    def make_list_page() -> str:
        return list_page(*(make_card() for _ in range(rng.randrange(9))))

    def make_detail_page() -> str:
        labels = rng.choices(
            ["导演:", "导演:", "脚本:", "脚本:", "导演：", "原作:"], k=rng.randrange(5)
        )
        rows = [
            (label, "、".join(make_person_link() for _ in range(rng.randrange(3))))
            for label in labels
        ]
        return detail_page(pick(["TV", "OVA", ""]), *rows)

    def make_characters_page() -> str:
        labels = ["<small>CV</small>", "", "英配", "<b>中配</b><i> 粤配 </i>"]
        return characters_page(
            *((make_person_link(), pick(labels)) for _ in range(rng.randrange(6)))
        )

    paths = [
        (f"/{name}?page={page}", make_list_page)
        for name in "ab"
        for page in range(1, 9)
    ]
    paths.append(("/elsewhere", make_detail_page))
    for number in range(1, 15):
        paths += [
            (f"/subject/{number}{suffix}", make_detail_page) for suffix in ("", "/")
        ]
        paths += [(f"/subject/{number}/characters", make_characters_page)] * (
            number != 3
        )
    rows = []
    for request_id, (path, make_page) in enumerate(
        paths * 2 + [("/subject/1", lambda: detail_page(pick("AB")))] * 70
    ):
        statuses = pick(
            [[200]] * 12 + [[503, None, 200], [429] * 6, [404], [500, None], [203]]
        )
        fetched_at = START + timedelta(minutes=pick([0, 0, 59, 60, 270, 1500]))
        for attempt, status in enumerate(statuses, 1):
            body = pick(
                [make_page()] * 15 + [None, "", "<!-- <ul id=infobox> -->please wait"]
            )
            rows += [
                (request_id, attempt, SITE + path, fetched_at, status, body)
            ] * pick([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _make_edge_case_lines(rng: Random) -> list[tuple]:
    pick = rng.choice

    def make_record() -> str:
        number = pick([1, rng.randrange(60), rng.randrange(60)])
        actors = [
            f"Actor {number // 6 * 3 + offset}"
            for offset in range(5 if number < 45 else 3)
        ]
        return record(
            number,
            title=pick([f"Title {number}"] * 4 + ['a, "b"\n\\c ', "未知", None, 7]),
            rank=pick([*range(-1, 30), "7", 5.0]),
            episodes=pick([12, 12, 13, 1, 0, -1, 12.0, 2.5, False, None]),
            air_date=pick(
                [
                    "2004年4月9日",
                    "2004-2-30",
                    " 1999.1.2 (x)",
                    "2004年",
                    "1999-12",
                    "2004/4",
                    "Bo",
                    "",
                    None,
                ]
            ),
            director=pick(
                [
                    f"Director {number // 2}",
                    f"Director {number // 2}、未知、Director {number // 3}",
                    "",
                    [],
                ]
            ),
            writers=pick(
                [
                    [],
                    [],
                    [f"Director {number // 2}"],
                    [pick(_NAMES)],
                    ["Bo", None],
                    "未知",
                ]
            ),
            score=pick([8.5, 8.5, 7, 7.0, 6.1, 0.0, "0", None]),
            votes=pick([10, 10, 20, 0, ABSENT]),
            detail_url=pick([f"{SITE}/subject/{number}"] * 12 + ["", None]),
            media_type=pick(["TV", "TV", "OVA", "tv", "all", "未知", "", {}, ABSENT]),
            voice_actors=pick(
                [rng.choices([*actors, "", "未知"], k=9)] * 6 + [[], ABSENT]
            ),
            note=pick([ABSENT] * 9 + [{"by": [1, 2.0]}, True]),
        )

    rows = []
    for file_pos in range(700):
        line = make_record()
        malformed = [
            "",
            " \r",
            "\xa0",
            line[:-9],
            line * 2,
            f"[{line}]",
            "null",
            BYTE_ORDER_MARK + line,
            line[:-1] + ",}",
        ]
        line = pick(
            [line] * 8
            + [
                record(2),
                f"\t{line}\r",
                '{"评分": 0, ' + record(2)[1:],
                "{}",
                pick(malformed),
            ]
        )
        file_path = pick(
            ["archive.json", "archive.json", "b.json", "𠮷.json", "ｚ.json"]
        )
        appended_at = START + timedelta(days=pick([0, 0, 1, 2, 30, 31]))
        rows.append(
            (file_path, file_pos * 1_003, pick([1, 1, 2, 5]), appended_at, line)
        )
    return (
        rows
        + make_line_rows(["oops", ""], "bad.json", 1)
        + make_line_rows([record(70)], "one.json", 9)
    )


def _make_edge_case_log(rng: Random) -> list[tuple]:
    messages = ["page {} requested: https://x/{}"] * 4 + ["page {} gave {} records"] * 4
    messages += ["run started, {} pages already done", "page {} already done"]
    messages += ["page {} has no list", "page {} left pending"]
    messages += [
        "status 50{} from https://x/{}",
        "no answer from https://x (a (b) {})",
        "card dropped: [{}]",
    ]
    messages += [
        "run finished: out",
        "run finished:",
        "page 1234567890 has no list",
        "Page {} has no list",
        "",
    ]
    rows, logged_at = [], START
    for line_no in range(1, 600):
        logged_at += timedelta(
            milliseconds=rng.choice([0, 500, 500, 1250, 900_000, -20])
        )
        invalid_timestamps = ["2025-02-30 01:00:00,000", "2025-03-01 24:00:00,000"]
        timestamp = rng.choice(
            [f"{logged_at:%Y-%m-%d %H:%M:%S,%f}"[:-3]] * 20 + invalid_timestamps
        )
        level = rng.choice(["INFO"] * 5 + ["WARNING", "ERROR", "DEBUG"])
        line = f"{timestamp} [{level}] {rng.choice(messages).format(rng.randrange(2), rng.randrange(30))}"
        rows.append(
            (
                rng.choice([1, 1, 2, 3]),
                line_no,
                rng.choice([line] * 12 + [line + " \r", " " + line, ""]),
            )
        )
    return rows
