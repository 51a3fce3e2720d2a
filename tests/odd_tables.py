"""Small, randomly generated tables of edge-case values.

All data is synthetic, including the deliberately malformed JSON and CSV. The value pools are
small, so key collisions, duplicate rows and boundary values occur frequently.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playledger.operators.exports import REQUIRED_HEADERS
from playledger.schemas import AD_RECORD_STRING_FIELDS, INPUT_SCHEMAS, METRICS

GAMES = ["tarnwick", "moplings", "quibloo"] * 3 + ["Tarnwick", "", "a/b=ü %", "ab"]
UIDS = [
    None,
    "",
    " ",
    "12",
    "007",
    "true",
    "null",
    "U1",
    "u1 ",
    "访客",
    'a,"b"\r\nc',
    "[x",
    "{}",
]
UIDS += [f"u{number}" for number in range(25)]
BAD_PAYLOADS = [
    None,
    "",
    "{",
    '{"uid":"u1"',
    '{"uid":"u1"} x',
    "{'uid':'u1'}",
    "12",
    "null",
    "[]",
]
BAD_PAYLOADS += [
    '[{"uid":"u1"}]',
    '{"uid":{"id":"u1"}}',
    '{"uid":["u1"]}',
    '{"x":{"uid":"u1"}}',
]

ADS = [
    "a - GP",
    "A - GP",
    "a - GP ",
    'b, "c" - iOS',
    "two\nlines - Écran",
    "no os",
    "",
    "灯 - 夜",
]
CAMPAIGNS = ["GP-Tarnwick-SG-1", "iOS-Quiblo-US-2", "gp-moplings-x"] * 4
CAMPAIGNS += [
    "GP-Studio",
    "Télé-Tanwick-",
    "no os-ac-",
    " GP-a-",
    "",
    'GP-x,"y"\r\n-z- ',
    "a - GP",
]
ATTRIBUTION_SETTINGS = [
    "1d_view_1d_click",
    "1d_click",
    "skan",
    "7d_click",
    "SKAN",
    None,
]
ACTION_TYPES = ["mobile_app_install"] * 3
ACTION_TYPES += ["x_mobile_app_install.y", "Mobile_App_Install", "", None]
COUNTS = [
    "1",
    "2",
    "007",
    "+3",
    "-4",
    " 5 ",
    "-0",
    "1.5",
    "2.0",
    "n/a",
    "",
    "6\n",
    "1" * 16,
    None,
]
NUMBERS = ["0", "1", "3", "12.5", "250", "-2.25", " 7 ", "+4", "0.000000001", "", None]
BAD_NUMBERS = [
    "1,234",
    "--",
    " ",
    "1e3",
    ".5",
    "5.",
    "1\n",
    "\t1",
    "١",
    "1|2",
    "1" * 16,
    "0.0000000001",
]
BAD_DAYS = [
    "",
    "2/27/2024",
    "2024-02-30",
    "2024-3-1",
    " 2024-03-01",
    "2024-03-01\n",
    "20240301",
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet; those missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), schema=to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


class EdgeCaseTableGenerator(random.Random):
    """Seeded random generator for all input tables."""

    def tables(self) -> dict[str, list[dict]]:
        activity = self.repeated(
            [row for _ in range(260) for row in self.snapshot_rows()]
        )
        return {
            "register_log": self.repeated([self.event() for _ in range(350)]),
            "login_log": self.repeated([self.event() for _ in range(2500)]),
            "user_registry": self.repeated(
                [row for row in activity if self.random() < 0.8]
            ),
            "user_activity": [row for row in activity if self.random() < 0.9],
            "ad_list": [self.listing() for _ in range(12)],
            "ad_insights": self.repeated([self.report() for _ in range(600)]),
            "ad_responses": [
                self.response(response_id) for response_id in range(-5, 60)
            ],
            "ad_exports": [self.export(export_id) for export_id in range(-5, 25)],
            "ads_staging": self.repeated([self.staged_row() for _ in range(900)]),
            "budget_staging": [
                {**self.staged_row(), "imp_date": "2024-03-12"} for _ in range(90)
            ],
        }

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def rarely(self, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def instant(self) -> datetime:
        """Return a timestamp near local midnight, on or near an hour or half-hour boundary."""
        days = self.choice([-9, -3, -2, -1, 0, 0, 0, 1, 1, 2, 6, 7, 8, 16, 30, 31, 32])
        minutes = self.choice([-90, -60, -30, -10, 0, 0, 10, 30, 60, 120])
        offset = timedelta(
            days=days, minutes=minutes, microseconds=self.choice([-1, 0, 0, 1])
        )
        return datetime(2024, 2, 29, 16, tzinfo=UTC) + offset

    def event(self) -> dict:
        is_bot = self.random() < 0.3
        fields = {
            "uid": "u1" if is_bot else self.choice([*UIDS, 12, True, -3]),
            "platform": self.choice(
                ["android", "ios"] * 3 + ["Android", "web", None, ["ios"]]
            ),
            "other": self.choice([1, "x", {"uid": "u2"}]),
        }
        payload = json.dumps(
            dict(self.sample(list(fields.items()), k=3)),
            separators=self.choice([(",", ":"), (", ", " : ")]),
            ensure_ascii=self.random() < 0.5,
        )
        event_time = self.instant()
        return {
            "game_name": "moplings" if is_bot else self.choice(GAMES),
            "time": self.rarely([None], event_time),
            "data": self.rarely(BAD_PAYLOADS, payload),
            "received_at": event_time
            + timedelta(seconds=self.choice([-1, 0, 2.5, 7200, 200_000])),
        }

    def snapshot_rows(self) -> list[dict]:
        age_days = self.choice(
            [-2, -1, 0, 1, 2, 3, 6, 7, 8, 13, 26, 27, 28, 45, 61, 95, 700]
        )
        reg_date = date(2024, 2, 29) - timedelta(days=age_days)
        login_rate = self.choice([0, 0.05, 0.15, 0.5, 1])
        history = "1" + "".join(
            str(int(self.random() < login_rate)) for _ in range(age_days + 3)
        )
        user = {
            "reg_date": reg_date,
            "game_name": self.choice(GAMES),
            "os": self.choice(["gp", "gp", "ios", "ios", None, ""]),
            "uid": self.choice(UIDS),
        }
        rows = []
        for day in (
            date(2024, 2, 25),
            date(2024, 2, 28),
            date(2024, 2, 29),
            date(2024, 3, 1),
        ):
            bitmap = history[: max(0, (day - reg_date).days + 1)]
            bad_bitmaps = [
                None,
                "",
                bitmap + "1",
                "0" + bitmap[1:],
                bitmap[:-1] + "é",
                bitmap[:-1] + "\n",
            ]
            if self.random() < 0.9:
                rows.append(
                    {
                        **user,
                        "dtstatdate": day,
                        "bitmap": self.rarely(bad_bitmaps, bitmap),
                    }
                )
        return rows

    def listing(self) -> dict:
        name = self.choice([*ADS, "idle"])
        setting = self.choice(ATTRIBUTION_SETTINGS)
        return {"ad_name": name, "attribution_setting": setting}

    def day_text(self, days: list[str]) -> str:
        return self.rarely(BAD_DAYS, f"2024-{self.choice(days)}")

    def report_day(self) -> str:
        return self.day_text("02-22 02-23 02-27 02-27 03-01 03-01 03-31 04-01".split())

    def figures(self) -> dict:
        return {
            **{
                name: self.rarely(BAD_NUMBERS, self.choice(NUMBERS)) for name in METRICS
            },
            "campaign_name": self.choice(CAMPAIGNS),
            "adset_name": self.choice(["set", " padded ", "back\\slash", "#", None]),
            "age": self.choice(["18-24", "65+", "", None]),
            "gender": self.choice(["male", "female", None]),
        }

    def report(self) -> dict:
        windows = ("1d_click", "1d_view", "skan_click")
        actions = [
            {
                "action_type": self.choice(ACTION_TYPES),
                **{w: self.choice(COUNTS) for w in windows},
            }
            for _ in range(self.randrange(4))
        ]
        day = self.report_day()
        duplicate_fields = {"campaign_name": "GP-Tarnwick-SG-1", "spend": "1.000000001"}
        return {
            **(duplicate_fields if self.random() < 0.15 else self.figures()),
            **self.rarely([{"campaign_name": None}], {}),
            "ad_name": self.choice(ADS),
            "attribution_setting": self.choice(ATTRIBUTION_SETTINGS),
            "date_start": day,
            "date_stop": day,
            "actions": self.rarely([None, [None, *actions]], actions),
        }

    def response(self, response_id: int) -> dict:
        field_names = [*AD_RECORD_STRING_FIELDS.names, "actions"]
        malformed_records = [
            None,
            3,
            [],
            {"spend": 12, "actions": "none"},
            {"actions": [1, {}]},
        ]
        records = [
            (
                {
                    name: value
                    for name, value in self.report().items()
                    if name in field_names
                }
                if self.random() < 0.8
                else self.choice(malformed_records)
            )
            for _ in range(self.randrange(4))
        ]
        body = json.dumps(
            {"paging": {"data": []}, "data": records}, indent=self.choice([None, 1])
        )
        bad_bodies = [None, "", body[:-1], body + "}", f"[{body}]"]
        bad_bodies += ['{"data":{}}', '{"error":{"code":1}}']
        return {
            "response_id": response_id,
            "ad_name": self.choice(ADS),
            "report_day": self.choice(
                [date(2024, 2, 27), date(2024, 3, 1), date(2024, 5, 5)]
            ),
            "fetched_at": datetime(2024, 6, self.choice([1, 2]), tzinfo=UTC),
            "body": self.choice(bad_bodies) if self.random() < 0.3 else body,
        }

    def export(self, export_id: int) -> dict:
        headers = [*REQUIRED_HEADERS, "Notes", "Age"]
        self.shuffle(headers)
        lines = [headers[: self.rarely([8], None)]]
        for _ in range(self.randrange(12)):
            values = {
                **self.figures(),
                "campaign_name": self.choice([*ADS, "N/A", '5" - GP']),
            }
            values["date_start"] = values["date_stop"] = self.report_day()
            cells = [values.get(REQUIRED_HEADERS.get(name)) or "" for name in headers]
            lines.append(self.rarely([[], [""], cells[:4], [*cells, "extra"]], cells))
        line_sep = self.choice(["\n", "\r\n"])
        text = line_sep.join(",".join(map(self.csv_cell, line)) for line in lines)
        text = (
            self.choice(["", "﻿", line_sep])
            + text
            + self.choice(["", line_sep, ',"open\n - x'])
        )
        return {
            "export_id": export_id,
            "file_name": "ads.csv",
            "content": self.rarely([""], text),
        }

    def csv_cell(self, text: str) -> str:
        should_quote = self.random() < 0.1 or any(char in text for char in ",\r\n")
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def staged_row(self) -> dict:
        day = self.day_text(
            [f"02-{number:02}" for number in range(10, 30) if number != 14]
        )
        return {
            **self.figures(),
            "imp_date": self.rarely([None, "2024-03-01", "2024-03-15"], day),
            "os": self.choice(["gp", "gp", "ios", "android", ""]),
            "date_start": day,
            "date_stop": None,
        }
