"""Small synthetic test tables with many nulls, malformed values and ties on a few keys."""

import random
from datetime import date, datetime

from tests.workbooks import build_csv, build_inline_string_rows, build_workbook

COMMENTS = [
    *[
        None,
        "",
        "ok",
        "ok",
        "calm in bag",
        "Released",
        "hndld",
        "Handled",
        "handled twice",
    ]
    * 3,
    *[
        "NA",
        " NA\t",
        " ok ",
        "OK",
        "o k",
        "bag, in calm",
        "calm calm bag",
        "\t",
        "?!",
        "größer 元気 🌲",
    ],
    *[
        'say "hi", twice',
        '"',
        "back\\slash\\",
        '\\"',
        "#1",
        "a\r\nb",
        "\nok\n",
        "lone\rreturn",
    ],
    *["P1234 0930", "p1234 p1234, 1:15 pm p1236", "trap12345", "P0001;29:99", "p123"],
    *[
        "PV H1234 PT 9:30",
        "pv: h1234; j1235",
        "Scat H123 and H124 pr-1h15pm",
        "scat h999 0930",
    ],
    *[
        "PV 1234 1235",
        "pv h 1234 at 10h45",
        "PV\tH77777\nPT 12:30pm",
        "PV lost",
        "upvalley 12",
    ],
    *[
        "PV H1234, H1235 H1235 x12345y",
        "pt 930",
        "calm (9:30)",
        "(10:30:15)",
        "(250g) PV J100",
    ],
    *["(:::) (9:30)", "(9:30\n) (8:15 or so)", "(9:30", "x" * 5000 + " PV Z999 (7:05)"],
]
RECAPTURE_NOTES = [{"comments": "Released"}, {"comments": "hndld"}, {"comments": None}]
TAGS = [
    None,
    "A1",
    "A1",
    "A2",
    "A2",
    "B1",
    "B12",
    "a1",
    " A2 ",
    "A1\t",
    "AB21",
    "",
    "-",
    "RIP",
]
VIAL_IDS = [
    *[
        None,
        "",
        " ",
        "NA",
        "?",
        "No vial",
        "unknown",
        "V1, none",
        "V1,",
        "V2,\tV3 ,V2\r\n",
        " V4 ",
    ],
    *["v5", "V005", "V40000", "V99999", "V1234567890", "W7", "é1", "H1234", "P1234"],
]
RAW_TIMES = [
    *[
        None,
        "",
        "930",
        " 0930\t",
        "930.7",
        "-9.3e2",
        "+.5",
        "12d",
        "NaN",
        "9:30",
        "9:30:00",
        "3pm",
    ],
    *[
        "1:05 PM",
        "1:05pm or so",
        "12:30 AM",
        "0:30 am",
        "13:05:00 pm",
        "24:00:00",
        "1:60 pm",
    ],
    *[
        "1:15pm ",
        "00:45",
        "2147483647",
        "2147483648",
        "0000000000000930",
        "９:３０",
        "930\n",
    ],
]
X_POSITIONS = [
    *[
        "2.5",
        "B.5",
        "b.45000000000000000000000000000000000000001",
        " 2.45 ",
        "2.4",
        "2.35",
    ]
    * 2,
    *[
        None,
        "",
        "?",
        "AB.5",
        "Z",
        "-0.04",
        "007",
        "1234567890",
        "999999999.94",
        "3.",
        "2,5",
    ],
]
TIMESTAMPS = [
    None,
    datetime(2010, 6, 8, 23, 59),
    datetime(2010, 6, 9),
    datetime(2019, 1, 1, 0, 0, 0, 1),
]
SHEET_YEARS = {
    "2006": [2006],
    "2007": [2007],
    "2009_2011": [2009, 2011],
    "2010": [2010],
}
CAPTURE_IDS = [*range(-5, 1195), 2**63 - 1]


class _RowGenerator(random.Random):
    def day(self, years):
        if self.random() < 0.1:
            return self.choice(
                [None, date(2005, 12, 31), date(2006, 1, 1), date(2011, 12, 31)]
            )
        return date(
            self.choice(years), *self.choice([(6, 1), (6, 1), (6, 1), (6, 3), (7, 1)])
        )

    def tag(self):
        return self.choice(TAGS) if self.random() < 0.8 else f"C{self.randrange(300)}"

    def vial_id(self):
        return (
            self.choice(VIAL_IDS)
            if self.random() < 0.4
            else f"V{self.randrange(10, 900)}"
        )

    def trapping(self):
        return {
            "grid": self.choice(["G"] * 8 + ["g", None]),
            "obs": self.choice(["AB"] * 8 + ["", None]),
            "tag_left": self.tag(),
            "tag_right": self.tag(),
            "locy": self.choice(["1.0", "1.0", "1", None]),
            "comments": self.choice(COMMENTS),
        }

    def weight(self):
        return self.choice([250.0, 250.0, 251.5, 0.0, -0.0, -1.0, 2500.0, None])

    def capture(self, capture_id):
        return self.trapping() | {
            "capture_id": capture_id,
            "subject_id": self.choice([None, 1, 1, -(2**63), *range(2, 12)]),
            "capture_date": self.day([*range(2006, 2012), *range(2006, 2019)]),
            "wgt": self.weight(),
            "locx": self.choice(["2.5", "2.4", "0.0", None]),
            "entered_at": self.choice(TIMESTAMPS),
        }

    def captures(self):
        rows = []
        for capture_id in self.sample(CAPTURE_IDS, len(CAPTURE_IDS)):
            row = self.capture(capture_id)
            if rows and self.random() < 0.25:
                recapture_overrides = self.choice(
                    [*RECAPTURE_NOTES, {}, {"wgt": row["wgt"]}]
                )
                row = rows[-1] | recapture_overrides | {"capture_id": capture_id}
            rows.append(row)
        return rows

    def sheet_row(self, sample_id, years, captures):
        row = self.trapping() | {"sample_date": self.day(years)}
        if self.random() < 0.5:
            capture = self.choice(captures)
            copied_columns = [
                name for name in row if name in capture and self.random() < 0.9
            ]
            row |= {name: capture[name] for name in copied_columns} | {
                "sample_date": capture["capture_date"]
            }
            if row["comments"] and self.random() < 0.3:
                row["comments"] = row["comments"].upper() + self.choice(
                    ["", " too", " and so on"]
                )
        return row | {
            "sample_id": sample_id,
            "source_file": self.choice(
                ["a.xlsx", "B.xlsx", "é.xlsx", "🌲.xlsx", "Ａ.xlsx"]
            ),
            "source_row": self.randrange(2, 20),
            "vial_id": self.vial_id(),
            "raw_time": self.choice(RAW_TIMES),
            "locx": self.choice(X_POSITIONS),
            "weight": self.weight(),
            "sheet_year": self.choice([*years * 5, 2008, 2012, None]),
        }

    def vial_record(self):
        return {
            "subject_id": self.choice([None, 1, 2]),
            "capture_id": self.choice([None, None, 2**63 - 1, *range(150)]),
            "year": self.choice([2010] * 8 + [2011, None]),
            "vial_number": self.choice([1, 1, 2, None]),
            "vial_id": self.vial_id(),
            "sample_time": self.choice([None, None, None, 930, 0, 2359, 2360, 975, -5]),
            "comments": self.choice(COMMENTS),
            "delivered_at": self.choice(TIMESTAMPS),
        }

    def vial_records(self):
        rows = [self.vial_record() for _ in range(250)] + [{}, {}]
        for row in self.sample(rows, 120):
            column, value = self.choice(list(self.vial_record().items()))
            rows.append(row | {column: value})
        return rows

    def lab_file(self, file_id, sheet_rows, records):
        name_template = self.choice(
            ["lab_2010_{}.csv", "lab_2010_{}.xlsx", "vials_{}.csv", "lab_2007_{}.xlsx"]
        )
        header_map = {
            "Grid": "grid",
            "Date": "sample_date",
            "Obs": "obs",
            "Taglft": "tag_left",
        }
        header_map |= {
            "Tag R": "tag_right",
            "LocX": "locx",
            " LocY": "locy",
            "SqWt": "weight",
        }
        header_map |= {
            "Vial": "vial_id",
            "Comments": "comments",
            "Ptime": "raw_time",
            "Time": "grid",
        }
        header_map |= {"Year": "sheet_year", "": "obs", "NA": "obs"}
        if name_template.startswith("vials"):
            sheet_rows = [
                row | {"year": self.choice([2010, 2010, "n/a", 2**31, "+7"])}
                for row in records
            ]
            header_map = {column: column for column in records[0]}
        headers = self.sample(list(header_map), len(header_map) - self.randrange(2))
        sampled_rows = self.sample(sheet_rows, self.randrange(12))
        rows = [
            headers,
            *(
                [row.get(header_map[header]) for header in headers]
                for row in sampled_rows
            ),
        ]
        rows.insert(
            self.randrange(1, len(rows) + 1),
            self.choice([[], ["short"], [*headers, "long"]]),
        )
        content = (
            build_csv(rows)
            if name_template.endswith("csv")
            else build_workbook({"Data": build_inline_string_rows(rows)})
        )
        # Deliberately corrupt file contents: null, empty, truncated, or in the wrong encoding.
        corrupt_contents = [
            None,
            b"",
            content[: len(content) * 2 // 3],
            "Grid\nG".encode("utf-16"),
        ]
        return {
            "file_id": file_id,
            "file_name": self.choice(
                [name_template] * 9 + [name_template.upper()]
            ).format(self.randrange(6)),
            "received_at": self.choice(TIMESTAMPS),
            "content": self.choice([content] * 12 + corrupt_contents),
        }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    captures = generator.captures()
    tables = {"captures": captures, "vial_records": generator.vial_records()}
    tables["captures_2012"] = [
        generator.capture(capture_id)
        | {
            "capture_date": generator.day([2012]),
            "vial_id": generator.vial_id(),
            "raw_time": raw_time,
        }
        for capture_id, raw_time in enumerate(RAW_TIMES * 4, start=1150)
    ]
    for layout, years in SHEET_YEARS.items():
        season_captures = [
            row
            for row in captures
            if row["capture_date"] and row["capture_date"].year in years
        ]
        tables[f"sheet_{layout}"] = [
            generator.sheet_row(sample_id, years, season_captures)
            for sample_id in range(250)
        ]
    edits = [
        generator.capture(generator.choice([*[None] * 8, *range(1000, 1250)]))
        | {
            "edit_id": edit_id,
            "edited_at": generator.choice(TIMESTAMPS),
            "edit_kind": generator.choice(
                ["upsert"] * 5 + ["delete"] * 2 + ["UPSERT", None]
            ),
        }
        for edit_id in range(-10, 390)
    ]
    tables["capture_edits"] = edits + generator.sample(edits, 40)
    tables["link_reviews"] = [
        {
            "review_id": review_id,
            "layout": generator.choice(["2009_2011", "2010", "2010", None]),
            "sample_id": generator.choice([None, *range(25)]),
            "capture_id": generator.choice(
                [None, 5000, *(row["capture_id"] for row in season_captures)]
            ),
            "is_match": generator.choice(
                [True, False, False, False, False, False, None]
            ),
        }
        for review_id in range(3000)
    ]
    tables["lab_files"] = [
        generator.lab_file(file_id, tables["sheet_2010"], tables["vial_records"])
        for file_id in range(90)
    ]
    return tables
