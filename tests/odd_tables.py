"""Generate small versions of the site's tables with edge cases and skewed keys.

All data is synthetic, including the deliberately corrupted text. Movie `1`, user `1`, delivery 1
and one working folder are hot keys, each accounting for about a third of their table's rows.
"""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.schemas import GENRES
from reelrank.sources.tables import TABLE_SCHEMAS
from tests.support import seconds, utc

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["01", "1 ", "", "é", "～", "\U0001f3ac"]
MOVIE_IDS = [str(n) for n in range(2, 34)] + EDGE_CASE_IDS
USER_IDS = [str(n) for n in range(2, 150)] + EDGE_CASE_IDS
EDGE_CASE_RATINGS = [None, None, -1, 0, 6, 10]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    86_399,
    4_102_444_800,
    253_402_300_799,
    253_402_300_800,
    -62_135_596_801,
    1_704_067_200_000,
    2**63 - 1,
    -(2**63),
]
TITLES = [
    None,
    "",
    "Plain",
    " plain ",
    "PLAIN",
    "Two  spaces",
    "two spaces",
    "Café",
    "Café",
    "A|B",
    'Say "hi"',
    '"Quoted"',
    "#1 hit",
    "Line break",
    " Hard space ",
    "霧 🎬",
    "title|genre|avg_rating",
    "Long " * 1200,
]
RELEASE_DATES = [
    None,
    "",
    "07-Mar-1988",
    "7-mar-1999",
    "29-FEB-2000",
    "29-Feb-1900",
    "31-Apr-2011",
    "00-Jan-1990",
    "10-Oct-1582",
    "01-Jan-0999",
    "01-Jan-1995 ",
    "01-Jan-1995\n",
    "01-Foo-1995",
    "1995-01-01",
]
NUMERIC_STRINGS = [
    "",
    " ",
    " 3",
    "3 ",
    "3.5",
    "+4",
    "-1",
    "007",
    "x",
    '"2"',
    "1e3",
    "2147483648",
    "-",
]
FOLDERS = [
    "working/run_2",
    "with space",
    "plus+and%25",
    "key=value",
    "../escape",
    "_hidden/.dot",
    "glob[*]{a}",
    "colon:name",
    "é/霧",
    "/absolute",
    "double//slash/",
    "",
]
FILE_NAMES = [
    "part-0.csv",
    "part-10.csv",
    "part-2.csv",
    "Z.csv",
    "_under.csv",
    ".dot.csv",
    "é +%.csv",
    "COPY.CSV",
    "part-1.csv.tmp",
    "_SUCCESS",
    "_SUCCESS ",
    "csv",
]


class EdgeCaseTables:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def write(self, output_dir):
        for name in TABLE_SCHEMAS:
            write_table(output_dir, name, getattr(self, name)())

    def mostly(self, default, edge_cases, edge_case_rate=0.06):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def identifier(self, other_ids):
        sampled_id = self.random.choice(["1", *self.random.choices(other_ids, k=2)])
        return self.mostly(sampled_id, [None], 0.02)

    def rating(self, timestamp):
        return (
            self.identifier(USER_IDS),
            self.identifier(MOVIE_IDS),
            self.mostly(self.random.choice([1, 2, 3, 4, 4, 5, 5]), EDGE_CASE_RATINGS),
            self.mostly(timestamp, EDGE_CASE_TIMESTAMPS, 0.03),
        )

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 15)
        self.random.shuffle(rows)
        return rows

    def ratings(self):
        start = seconds(2024, 1, 1)
        rows = [
            self.rating(start + self.random.randrange(150 * 86_400))
            for _ in range(7000)
        ]
        burst = [
            (user, "7", 1, seconds(2024, 9, 1, 23, 59, 59)) for user in USER_IDS[:30]
        ]
        ties = [
            (user, item, 5, start)
            for item in ("tie a", "tie b")
            for user in USER_IDS[:50]
        ]
        near_threshold = [(user, "near", 3, start) for user in USER_IDS[:47]]
        chain = [
            (f"c{n // 2}", f"link{(n + 1) // 2 * 7 % 31}", 4, start) for n in range(60)
        ]
        extremes = [("2", "huge", 2**31 - 1, start)] * 2 + [
            ("2", "only null", None, start)
        ]
        near_zero_mean = [(None, "tiny", int(n == 0), start) for n in range(2000)]
        collusion_ring = [
            (f"ring {user}", item, 2, start)
            for i, user in enumerate(EDGE_CASE_IDS)
            for item in MOVIE_IDS[14 + i // 2 :]
        ]
        edge_case_rows = (
            burst
            + ties
            + near_threshold
            + chain
            + extremes
            + near_zero_mean
            + collusion_ring
        )
        return self.with_copies(rows) + edge_case_rows

    def movie(self, movie_id):
        flags = [
            self.mostly(int(self.random.random() < 0.15), [None, 2, -1], 0.02)
            for _ in GENRES
        ]
        title = self.random.choice(TITLES)
        release_date = self.random.choice(RELEASE_DATES)
        return (movie_id, title, release_date, None, "http://films.example/", *flags)

    def movies(self):
        special_ids = ["tie a", "tie b", "huge", "only null", "tiny", "unrated", None]
        rows = [
            self.movie(movie_id)
            for movie_id in [*MOVIE_IDS[2:], *special_ids * 2, *["1"] * 20]
        ]
        return self.with_copies(rows) + [
            ("flagless", "   ", None, None, None, *[None] * 19)
        ]

    def user(self, user_id):
        return (
            user_id,
            self.mostly(
                self.random.randrange(1, 60), [None, 0, -5, 120, 121, 1984], 0.15
            ),
            self.mostly(
                self.random.choice("MF"), [None, "m", "", "(none)", "(all)"], 0.15
            ),
            self.mostly(
                self.random.choice(["baker", "nurse"]), [None, "Baker", "a|b"], 0.15
            ),
            self.mostly(
                "01234", [None, "1234", "ÄB123", "🎬🎬🎬🎬🎬", "12345-6789"], 0.15
            ),
        )

    def users(self):
        user_ids = [
            *USER_IDS[5:],
            *USER_IDS[20:30],
            *["1"] * 70,
            "inactive",
            None,
            None,
        ]
        return self.with_copies([self.user(user_id) for user_id in user_ids])

    def occupations(self):
        return [("baker",), ("nurse",), ("pilot",)]

    def line(self, record, separator):
        def format_field(value):
            if isinstance(value, int):
                return self.mostly(str(value), NUMERIC_STRINGS, 0.02)
            text = (value or "").replace("\n", "")
            needs_quotes = (
                separator in text or '"' in text or self.random.random() < 0.05
            )
            return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

        fields = [format_field(value) for value in record]
        malformed_rows = [
            fields[:2],
            fields[:-1],
            [*fields, ""],
            [*fields, "extra"],
            [",".join("abc")],
        ]
        line = separator.join(self.mostly(fields, malformed_rows))
        return self.mostly(line, ["", "  ", " \t ", "#note", separator * 3], 0.03)

    def delivered(self, lines):
        delivery_ids = [1, 1, 2, 3, -4, 2**40]
        line_ids = self.random.sample(range(-50, 10**6), len(lines))
        return [
            (id_, self.random.choice(delivery_ids), line)
            for id_, line in zip(line_ids, lines)
        ]

    def rating_lines(self):
        lines = [self.line(self.rating(seconds(2024, 3, 1)), "\t") for _ in range(4500)]
        return self.delivered(
            [*lines, "user_id\titem_id\trating\ttimestamp", '"a\tb"\t2\t3\t4']
        )

    def movie_lines(self):
        lines = [
            self.line(self.movie(id_), "|").encode() for id_ in ["1", *MOVIE_IDS] * 2
        ]
        corrupted_titles = [
            b"Caf\xe9",
            b"cut \xe9\x9c",
            b"\xf0\x9f\x8e",
            b"\x80\xff",
            b"\xc3\xa9 \xe9",
        ]
        return self.delivered(
            lines + [b"5|" + title + b"||||1|1" for title in corrupted_titles]
        )

    def user_lines(self):
        return self.delivered(
            [self.line(self.user(user_id), "|") for user_id in USER_IDS]
        )

    def rating_feed(self):
        delays = [86_400, 86_401, -300, -301, 20 * 86_400, 1800, 1801, 3600]
        rows = []
        for rating_id in self.random.sample(range(10**5), 5000):
            received_at = utc(2025, 1, 1) + datetime.timedelta(
                minutes=10 * self.random.randrange(1500),
                milliseconds=self.mostly(0, [1, 999], 0.3),
            )
            event_time = int(received_at.timestamp()) - self.mostly(0, delays, 0.3)
            user_id, item_id, rating, timestamp = self.rating(event_time)
            item_id = self.mostly(item_id, ["near", "new", "tie a"], 0.05)
            rows.append((rating_id, user_id, item_id, rating, timestamp, received_at))
        return self.with_copies(rows)

    def movie_updates(self):
        rows = []
        for update_id in self.random.sample(range(1000), 150):
            minutes = 20 * self.random.randrange(12) ** 2
            changed_at = utc(2025, 1, 1) + datetime.timedelta(minutes=minutes)
            movie_id = self.identifier([*MOVIE_IDS[::2], "new"]) or ""
            is_deleted = self.random.random() < 0.2
            fields = (movie_id, *[None] * 23) if is_deleted else self.movie(movie_id)
            rows.append((update_id, changed_at, is_deleted, *fields))
        return self.with_copies(rows)

    def store_objects(self):
        objects = [
            (2, "u.data"),
            (2, "u.item "),
            (3, "U.DATA"),
            (3, "u.user"),
            (9, "u.data"),
        ]
        return [
            (delivery_id, name, 10, utc(2025, 1, 1)) for delivery_id, name in objects
        ]

    def work_files(self):
        lines = [
            "Plain|drama|4",
            '"A|B"|war|5',
            '"Say \\"hi\\""|war|+3',
            "Form\x0cfeed|war| 3",
            "#1|war|1",
            "Line break||x",
            "title|genre|rating",
            "",
            " ",
            "short",
            "a|b|2|extra",
            "||",
        ]

        def generate_content():
            newline = self.random.choice(["\n", "\n", "\r\n", "\r"])
            header = "title|genre|rating"
            header_lines = self.mostly([header], [["", header], ["other"]], 0.2)
            text = newline.join(
                header_lines + self.random.choices(lines, k=self.random.randrange(6))
            )
            return self.mostly(text + newline, [text, "", newline], 0.4)

        file_names = {folder: self.random.sample(FILE_NAMES, 6) for folder in FOLDERS}
        file_names["working/run_1"] = [f"part-{n}.csv" for n in range(40)]
        rows = [
            (folder, name, generate_content())
            for folder in file_names
            for name in file_names[folder]
        ]
        return [*rows, ("no data", "_SUCCESS", ""), ("only empty", "part-0.csv", "")]


def write_table(output_dir, name, rows):
    schema = TABLE_SCHEMAS[name]
    schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), Path(output_dir, f"{name}.parquet")
    )
