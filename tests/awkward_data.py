"""Generate small input tables that consist mostly of edge cases.

All names, figures and malformed text are synthetic. Values are sampled from short lists so that
ties, duplicates and key collisions are common.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reelmart.schemas import INPUT_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

TITLES = [
    *(
        "Alpha",
        "alpha",
        " Alpha",
        "Alpha  ",
        "Alphas",
        "Alpah",
        "Al  pha",
        "Beta, The",
        "N/A",
        "",
    ),
    *(
        '"Quoted" Film',
        "Back \\ Slash",
        "Café",
        "Café",
        "映画",
        "映像",
        "🎬 Take",
        "Ａ Wide",
    ),
    *("Tab\tTitle", "100%", "It's", "x" * 200, "x" * 199 + "🎬", "y" * 201, "-"),
    *(f"Plain Film {number}" for number in range(1, 30)),
]
PEOPLE = ["Ari", "ari", "Bo", "Bo ", "Cy", "Dée", "", "N/A", "Eve=Eve", "🎭", "Ｚ"]
GENRES = ["Drama", "drama", "Action", "Comedy", "", "Sci-Fi", "intercept"]
DISTRIBUTORS = [
    "-",
    "North",
    "north",
    "South, Ltd.",
    " East",
    "Wést",
    "New One",
    "Another",
]
REVIEWERS = [
    "Site A",
    "site a",
    "Site B",
    "Site B ",
    "IMDb",
    "",
    "Fresh Voice",
    "r" * 256,
]
AGE_RATINGS = ["PG", "R", "N/A", "Not Rated", "NOT RATED", "", None]
AMOUNTS = [0, 1, -1, 5, 5, 7, 100, 101, 250, -400, 9000, 3_000_000_000]
DAYS = [date(2020, 12, 20) + timedelta(days) for days in range(45)] + [
    date(1999, 2, 28)
]
REFRESHES = [datetime(2023, month, 1) for month in range(1, 7)]
TIMES = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 2, 14, 59, 999999),
    datetime(2024, 6, 30, 23, 59, 59, 999999),
    datetime(2024, 7, 1),
    datetime(2024, 7, 1, 0, 0, 0, 1),
    datetime(2024, 11, 3, 1, 29, 59),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 11, 3, 1, 45),
]
FILE_NAMES = [
    "a",
    "A",
    "_hidden",
    ".dot",
    "in/folder",
    "../up",
    "a b+c%20",
    "x:y=z",
    "é*",
    "🎬",
]

DOCUMENT_VALUES = {
    "Title": ["A Film"] * 12 + ["", "N/A", "t" * 200, "t" * 201, None, 1984],
    "Year": [
        "2020",
        "2018-2020",
        "2018–2021",
        "2019-",
        "2019–",
        "N/A",
        "19",
        "0000",
        "x",
        2001,
    ],
    "Rated": AGE_RATINGS * 2 + ["Far too long"],
    "Released": [
        "06 Mar 2020",
        "6 MAR 2020",
        "25 dec 2020",
        "31 Feb 2020",
        "2020-03-06",
        "N/A",
    ],
    "DVD": [
        "01 Jan 2021",
        "29 Feb 2024",
        "1 March 2020",
        "01 Jan 1500",
        "n/a",
        "",
        None,
    ],
    "Runtime": ["101 min", "1 h 30 min", "N/A", "", "9" * 20 + " min"],
    "Genre": [
        "Drama",
        "Drama, Action",
        "Drama, Drama",
        "Drama,Action",
        "Drama, ",
        "",
        "N/A",
    ],
    "Director": ["Ari", "Ari, Bo", "N/A", None],
    "Writer": ["Cy", "Cy, N/A", "N/A"],
    "Actors": ["Ari, Bo, Cy", "Dée,  Bo", "🎭", "N/A"],
    "Plot": ['One line.\nAnother "line".', "N/A", ""],
    "Language": ["Elvish", "", "N/A"],
    "Country": ["Utopia", "Utopia, Erewhon"],
    "Awards": ["1 win", "N/A"],
    "Poster": ["N/A", "https://posters.invalid/1.jpg"],
    "imdbRating": ["8.7", "8.65", "1.15", "10", " 7.0 ", "N/A", "NaN", "", None, 6.5],
    "imdbVotes": ["1,234", "12", "N/A", "1.5"],
    "imdbID": ["x1", "x2", "N/A"] * 4 + ["i" * 51],
    "Type": ["movie", "movie", "series", "Series", None],
    "BoxOffice": ["$1,234,567", "$9,999,999,999", "£1,234", "N/A", "$"],
    "Production": ["N/A", "Studio"] * 6 + ["p" * 201],
    "genre": ["Decoy"],
    "Extra.Key": [{"nested": [1, None]}, True, None],
}
RATING_VALUES = [
    *(
        "91%",
        "150%",
        " 64 ",
        "-3",
        "8.7/10",
        "57/100",
        "2/3",
        " 7 / 10 ",
        ".5/1",
        "-1/3",
        "5/0",
    ),
    *("7.5", "87.5%", "N/A", "", "1/2/3", "B+", "9" * 20, None, 80),
]
BAD_FIELDS = [
    ["", "NULL", '"null"', "i" * 37, '"open'],
    [
        "2021-02-30",
        "2021-1-5",
        "05/01/2021",
        " 2021-01-05",
        "2021-01-05 00:00",
        "0000-01-01",
        "",
    ],
    ['""', "null", '"closed"early', "Null", 'bare"quote', "line\rbreak", " "],
    ["12.5", '"1,204"', " 5", "1e3", "9223372036854775808", "+7", "-0", "007", "٣", ""],
    ["", "many", "NULL", '"3"'],
    ["", '"NULL"', "d" * 100, "d" * 101, '"cut, off'],
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> None:
    """Write every input table as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, ddl in INPUT_TABLES.items():
        columns = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            [(column, ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")


def write(output_dir: Path, seed: int) -> None:
    write_tables(output_dir, _DataGenerator(seed).tables())


class _DataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        raw_rows = [self.raw_row() for _ in range(900)]
        hot_key = {"id": "run0", "revenue_date": DAYS[0], "title": TITLES[0]}
        raw_rows += [{**self.raw_row(), **hot_key} for _ in range(300)]
        return {
            "revenue_files": self.archive(self.csv_texts()),
            "movie_detail_files": self.archive(self.json_texts()),
            "lookup_responses": [
                self.answer(title) for title in self.sample(TITLES, 46)
            ],
            "raw_revenues_per_day": raw_rows + self.sample(raw_rows, 60),
            "revenue_changes": self.changes(self.raw_row, ("id", "revenue_date"), 900),
            "detail_changes": self.changes(self.detail_row, ("title",), 150),
            **self.star(),
        }

    def document(self, title: str | None = None) -> dict:
        keys = [key for key in DOCUMENT_VALUES if self.random() < 0.93]
        document = {
            key: self.choice(DOCUMENT_VALUES[key])
            for key in self.sample(keys, len(keys))
        }
        ratings = [
            {
                "Source": self.choice([*REVIEWERS, None]),
                "Value": self.choice(RATING_VALUES),
            }
            for _ in range(self.randrange(6))
        ]
        document["Ratings"] = self.choice(
            [ratings] * 6 + [[*ratings, None, "x", {}], "N/A", None]
        )
        document["Response"] = "True"
        return document if title is None else {**document, "APICallTitle": title}

    def json_text(self, value) -> str:
        return json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 2])
        )

    def json_texts(self) -> list[str]:
        titles = self.sample(TITLES, 30)
        refetched = [self.document(title) for title in titles[:10]]
        invalid_elements = [
            None,
            "retry",
            7,
            [],
            {},
            {"APICallTitle": 5},
            {"APICallTitle": None},
        ]
        invalid_elements += [
            {"apicalltitle": "Alpha"},
            json.dumps(refetched[0]),
            [refetched[1]],
        ]
        texts = ["", " ", "[]", "null", "42", '"text"']
        texts += ["[1] trailing", "[1],[2]", "[1]]", "{'a': 1}"]
        texts += [self.json_text(refetched[0]), self.json_text(refetched)[:-9]]
        for _ in range(14):
            elements = [self.document(self.choice(titles[10:])) for _ in range(5)]
            elements += [
                dict(reversed(doc.items())) for doc in self.sample(refetched, 2)
            ]
            elements += self.sample(refetched, 2) + self.sample(invalid_elements, 2)
            texts.append(self.json_text(self.sample(elements, len(elements))))
        return texts

    def csv_line(self) -> str:
        row = self.raw_row()
        columns = ("id", "revenue_date", "title", "revenue", "theaters", "distributor")
        fields = [str(row[column]) for column in columns]
        for index, field in enumerate(fields):
            if self.random() < 0.06:
                fields[index] = self.choice(BAD_FIELDS[index])
            elif "," in field or '"' in field or self.random() < 0.1:
                fields[index] = '"' + field.replace('"', '""') + '"'
        malformed_rows = [
            fields[:4],
            [*fields, "extra", '"'],
            [""],
            [" "],
            [";".join(fields)],
        ]
        return ",".join(self.choice([fields] * 25 + malformed_rows))

    def csv_texts(self) -> list[str]:
        header = "id,date,title,revenue,theaters,distributor"
        texts = ["", header, header + "\r\n\r\n", f"{header}\n{header}\n", "\n\n"]
        for _ in range(16):
            first_line = self.choice([header, "﻿" + header, "", self.csv_line()])
            line_ending = self.choice(["\n", "\r\n"])
            lines = [
                first_line,
                *(self.csv_line() for _ in range(self.choice([1, 5, 80]))),
            ]
            texts.append(line_ending.join(lines) + self.choice([line_ending, ""]))
        return texts

    def archive(self, texts: list[str]) -> list[dict]:
        return [
            {
                "source_name": f"{self.choice(FILE_NAMES)}{index}",
                "source_modified_date": self.choice(TIMES),
                "arrived_at": self.choice(TIMES),
                "file_text": text,
            }
            for index, text in enumerate(texts)
        ]

    def answer(self, title: str) -> dict:
        success = self.json_text(self.document(self.choice([None, "Some Other Title"])))
        failures = [
            None,
            "",
            "<html>",
            success[:-1],
            success + "x",
            f"[{success}]",
            '"True"',
            "{}",
        ]
        failures += [
            '{"Response": true}',
            '{"Response": "False", "Error": "Not found"}',
        ]
        body = self.choice([success] * 20 + failures)
        return {
            "title": title,
            "http_status": self.choice([200, 503, None]),
            "body": body,
        }

    def lineage(self) -> dict:
        return {
            "stg_created_date": self.choice(TIMES),
            "source_name": self.choice(FILE_NAMES[:4]),
            "source_modified_date": self.choice(TIMES[1:5]),
        }

    def raw_row(self) -> dict:
        run_index = int(len(TITLES) * self.random() ** 2)
        return {
            "id": f"run{run_index}",
            "revenue_date": self.choice(DAYS[:14] * 3 + DAYS),
            "title": self.choice(
                [TITLES[run_index]] * 3 + [TITLES[run_index // 3 * 3]]
            ),
            "revenue": self.choice(AMOUNTS),
            "theaters": self.randrange(3),
            "distributor": self.choice(DISTRIBUTORS),
            **self.lineage(),
        }

    def detail_row(self) -> dict:
        title = self.choice([*TITLES[:-8], None])
        text = self.json_text(self.document(title))
        response = self.choice(
            [text] * 20 + [None, text[:-2], text + "}", f"[{text}]", "null"]
        )
        return {"title": title, "response": response, **self.lineage()}

    def changes(self, make_row, key_columns: tuple[str, ...], count: int) -> list[dict]:
        unique = {}
        for _ in range(count):
            row = make_row()
            row["refreshed_at"] = self.choice(REFRESHES)
            row["change_action"] = self.choice(
                ["INSERT"] * 7 + ["DELETE"] * 3 + ["insert"]
            )
            row["is_update"] = self.random() < 0.4
            unique[
                tuple(
                    row[col] for col in (*key_columns, "refreshed_at", "change_action")
                )
            ] = row
        return list(unique.values())

    def members(self, names: list[str]) -> list | None:
        return self.choice(
            [None, [], *(self.choices([*names, None], k=k) for k in (1, 2, 3, 5))]
        )

    def film(self, title: str) -> dict:
        return {
            "title": title,
            "full_title": title.upper(),
            "start_year_date_id": self.choice(
                [date(2020, 1, 1), date(2021, 1, 1), None]
            ),
            "end_year_date_id": self.choice([date(2022, 1, 1), None]),
            "rated": self.choice(AGE_RATINGS),
            "release_date_id": self.choice([*DAYS[8:16], DAYS[-1], None]),
            "genre": self.members(GENRES),
            "directors": self.members(PEOPLE),
            "writers": self.members(PEOPLE),
            "actors": self.members(PEOPLE),
            "countries": self.members(["Utopia", "Erewhon"]),
            "plot": self.choice(
                ["A duel at dawn.", "A wedding, a duel.", "", "...", "N/A", None]
            ),
            "imdb_id": self.choice(
                [*(f"x{number}" for number in range(14)), "N/A", None]
            ),
            "dvd_release_date_id": self.choice([*DAYS[:3], None]),
            "boxoffice": self.choice([None, 0, 10_000, 9_000_000_000, 15_000_000_000]),
        }

    def stored(self, rows) -> list[dict]:
        audit_columns = {
            "created_date": datetime(2020, 1, 1),
            "updated_date": datetime(2022, 1, 1),
        }
        return [
            {"id": 2 * index - 3, **audit_columns, **row}
            for index, row in enumerate(rows)
        ]

    def star(self) -> dict[str, list[dict]]:
        def sample_foreign_key(num_keys: int) -> int:
            return 2 * int(num_keys * self.random() ** 1.5) - 5

        scores = (
            {
                "movie_id": sample_foreign_key(36),
                "reviewer_id": sample_foreign_key(7),
                "score_percent": self.choice([-1, 0, 55, 55, 59, 90, 100, 150]),
            }
            for _ in range(160)
        )
        facts = (
            {
                "movie_id": sample_foreign_key(30),
                "distributor_id": self.choice([sample_foreign_key(9), None]),
                "date_id": self.choice(
                    DAYS[self.choice([0, 12, 12, 12, 12, 12, 12]) : -1]
                ),
                "revenue": self.choice(AMOUNTS),
                "theaters_number": self.randrange(3),
            }
            for _ in range(800)
        )
        return {
            "dim_dates": self.stored(
                {"date_value": day} for day in self.choices(DAYS, k=60)
            ),
            "dim_distributors": self.stored(
                {"distributor": name} for name in [*DISTRIBUTORS[:5], "North"]
            ),
            "dim_movies_reviewers": self.stored(
                {"reviewer": name}
                for name in [*self.sample(REVIEWERS[:6], 4), "Site A", "Site A"]
            ),
            "dim_movies": self.stored(map(self.film, self.sample(TITLES, 32))),
            "dim_reviews_results": self.stored(scores),
            "fact_revenues": self.stored(facts),
        }
