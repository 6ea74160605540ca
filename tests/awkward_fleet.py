"""Synthetic test data for a small sensor fleet, covering the edge cases that the tables' key constraints allow.

The data has nulls in nullable columns, ties on every sort key, boundary values, orphaned foreign keys,
and one skewed sensor with a third of the readings and rules. Its date range spans the start of
daylight saving time in the test session's time zone.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from weirwatch import tables
from weirwatch.vocabulary import KNOWN_TYPES

START = datetime(2024, 3, 7, 22)
SENSOR_IDS = [f"s{i}" for i in range(14)] + ["S1", "s1 ", "", "é💧"]
GATEWAY_IDS = ["g0", "g1", "g2", "g3", "G1", "s1", "ç"]
SENSOR_NAMES = ["Temperatura", "umidade", "VENTO", "Vento ", "Nível", "", None]
NUMERIC_STRINGS = [
    "0",
    "-0.0",
    "1",
    "1.0",
    " 2.5 ",
    "2.50",
    "3.",
    ".5",
    "-4",
    "1e1",
    "+7",
    "55",
    "100",
    "101",
    "0.15",
    "6.55",
]
INVALID_NUMERIC_STRINGS = [
    None,
    "",
    "nan",
    "inf",
    "2,5",
    "1.5d",
    "0x1p3",
    "1e999",
    "1\n",
    "\t1",
]
DRIVERS = [sensor_type.name for sensor_type in KNOWN_TYPES] + [
    "reset",
    "Wind",
    "driver_temp",
    "driver_vento",
    None,
]
MALFORMED_PAYLOADS = [
    b"",
    b"null",
    b"{}",
    b"[{}]",
    b"7",
    b'{"type":"log"',
    b'{"type":"log"} x',
    b"\xff\xfe",
]


def write_tables(output_dir: Path, rows_by_table: dict[tables.Table, list]) -> Path:
    """Write one Parquet file per table to ``output_dir``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )
    return output_dir


class EdgeCaseFleetGenerator(random.Random):
    """Generates fleet tables deterministically from a seed."""

    def all_tables(self) -> dict[tables.Table, list]:
        rows_by_table = {
            tables.ENVIRONMENTS: [
                (env_id, self.choice(["Dam", "Dam", None]), self.stamp())
                for env_id in (3, 1, 2, 9)
            ],
            tables.SENSOR_TYPES: [
                (t.id, t.name, self.maybe(t.description), self.maybe(t.unit))
                for t in KNOWN_TYPES
            ],
            tables.GATEWAYS: self.gateways(),
            tables.SENSORS: self.sensors(),
            tables.SENSOR_LABELS: list(
                zip(
                    ["s0", "s1", "s2", "s3", "s13"],
                    ["TEMPERATURA", "UMIDADE", "VENTO", "N", "X"],
                )
            ),
            tables.SENSOR_DATA: self.readings(),
            tables.GATEWAY_LOGS: self.logs(),
            tables.ALERT_RULES: self.rules(),
            tables.SUBSCRIBERS: [
                (1, "a", True),
                (2, "a", True),
                (4, None, True),
                (5, "b", False),
                (9, "c", None),
            ],
            tables.BOT_REQUESTS: self.requests(),
            tables.REMOVAL_REQUESTS: [
                (1, 2, None, None, 2, START),
                (2, 77, "g3", "s13", 9, START),
                (3, 2, "lost", "s4", 2, START),
                (4, None, None, None, None, START),
            ],
            tables.RAW_MESSAGES: self.messages(),
        }
        for rows in rows_by_table.values():
            self.shuffle(rows)
        return rows_by_table

    def maybe(self, value, probability=0.9):
        return value if self.random() < probability else None

    def moment(self) -> datetime:
        """Return a timestamp on, near or midway between 10-minute boundaries, skewed toward a few peak hours."""
        hour = self.choice([0, 1, 2, 51, 52, 53, self.randrange(110)])
        seconds = self.choice([-1, 0, 0, 0, 1, 300, 0.25, -0.5])
        return START + timedelta(
            hours=hour, minutes=10 * self.randrange(6), seconds=seconds
        )

    def stamp(self):
        return self.maybe(self.moment(), 0.95)

    def sensor(self) -> str:
        return "s0" if self.random() < 1 / 3 else self.choice(SENSOR_IDS)

    def number(self):
        return self.choice(
            NUMERIC_STRINGS if self.random() < 0.85 else INVALID_NUMERIC_STRINGS
        )

    def gateways(self) -> list:
        names = [
            "Dam",
            None,
            "temporary_name_g2",
            "temporary_name_g3",
            "temporary_name_g1",
        ]
        return [
            (*row, self.stamp(), self.stamp())
            for row in zip(GATEWAY_IDS, [1, 1, 2, None, 77], names)
        ]

    def sensors(self) -> list:
        station_rows = [
            ("s0", "g0", 1, "Temperatura"),
            ("s1", "g0", 2, "Umidade"),
            ("s2", "g0", 6, "Vento"),
        ]
        fixed_rows = [
            ("s3", "g1", 5, "Nível"),
            ("s4", None, None, "temporary_name_s4"),
            ("s5", "g2", 1, "Umidade"),
        ]
        random_rows = [
            (
                sensor_id,
                self.maybe(self.choice(GATEWAY_IDS)),
                self.choice([1, 2, 5, 6, 9, None]),
                self.choice(SENSOR_NAMES),
            )
            for sensor_id in SENSOR_IDS[6:]
            if sensor_id not in ("s12", "s13")
        ]
        return [
            (*row, self.maybe("probe", 0.5), self.stamp(), self.stamp())
            for row in station_rows + fixed_rows + random_rows
        ]

    def readings(self) -> list:
        rows = []
        for _ in range(700):
            received_at = self.moment()
            delay = self.choice(
                [
                    0,
                    0,
                    0,
                    0,
                    -1,
                    600,
                    601,
                    3 * 3600,
                    365 * 86400,
                    365 * 86400 + 1,
                    60 * 365 * 86400,
                ]
            )
            measured_at = received_at - timedelta(seconds=delay)
            if measured_at.year < 1970 or self.random() < 0.5:
                measured_at = measured_at.replace(microsecond=0)
            row = (
                self.maybe(self.sensor(), 0.97),
                self.number(),
                self.maybe(measured_at, 0.97),
                self.maybe(received_at, 0.97),
            )
            rows += [row] * self.choice([1, 1, 1, 2])
        for hour in range(0, 110, 2):
            ts = START + timedelta(hours=hour)
            rows += [("s0", str(hour % 9), ts, ts), ("s1", str(80 - hour % 7), ts, ts)]
            if hour < 30:
                rows.append(
                    (
                        "retired",
                        (
                            "21"
                            if hour % 4 and hour != 14
                            else "21.0" if hour != 14 else "5"
                        ),
                        ts,
                        ts,
                    )
                )
        reading_ids = sorted(self.sample(range(-100, 5000), len(rows)))
        return [(reading_id, *row) for reading_id, row in zip(reading_ids, rows)]

    def logs(self) -> list:
        texts = [
            None,
            "",
            " \t",
            "Pin 7 LOW",
            "pin  12 low\r\n",
            "pin # low",
            "PRESSÃO ٣ 1.5",
            "boot\n at 3",
        ]
        rows = []
        for _ in range(70):
            gateway_id = self.maybe(self.choice([*GATEWAY_IDS, "g0", "g0", "lost"]))
            ts = self.moment()
            ts -= timedelta(seconds=90)
            for _ in range(self.choice([1, 3, 5, 9])):
                ts += timedelta(seconds=self.choice([0, 1, 30, 59, 59, 59, 60]))
                rows.append((gateway_id, self.choice(texts), self.maybe(ts, 0.97)))
        self.shuffle(rows)
        return [(log_id, *row) for log_id, row in enumerate(rows)]

    def rules(self) -> list:
        conditions = ["IGUAL", "MENOR_QUE", "MAIOR_QUE"] * 5 + ["igual", None]
        return [
            (
                rule_id,
                self.maybe(self.sensor()),
                self.choice([None, None, 1, 2, 9]),
                self.choice(conditions),
                self.number(),
            )
            for rule_id in self.sample(range(1, 300), 260)
        ]

    def requests(self) -> list:
        labels = [
            "/TEMPERATURA",
            "/UMIDADE",
            "/VENTO",
            "/N",
            "/X",
            "//VENTO",
            "VENTO",
            "/vento",
            None,
        ]
        conditions = ["/IGUAL", "/MENOR_QUE", "/MAIOR_QUE"] * 3 + ["IGUAL", "/", None]
        values = [
            "/23",
            "/23.5",
            "/1e3",
            "/2 ",
            "/123456789012",
            "/1234567890123",
            "/-5",
            "/.5",
            "/1e999",
            "23",
            None,
        ]
        rule_ids = [
            "/007",
            "/" + "0" * 30 + "8",
            "/" + "9" * 19,
            "/1\n",
            "/٣",
            "/",
            "//1",
            None,
        ]
        rows = []
        for seq in range(10, 1300, 3):
            request_type = self.choice(
                ["start", "snapshot", "add", "add", "delete", "delete", "list", "ADD"]
            )
            rule_id = self.choice(
                [self.choice(rule_ids), f"/{self.randrange(290, 320)}"]
            )
            code = self.choice(
                ["a", "A", "b", "c", "", "é" * 16, "x" * 17, f"u{self.randrange(9)}"]
            )
            value = rule_id if request_type == "delete" else self.choice(values)
            row = (
                seq,
                code,
                request_type,
                self.choice(labels),
                self.choice(conditions),
                value,
                self.moment(),
            )
            rows += [row] * self.choice([1, 1, 1, 2])
        return rows

    def messages(self) -> list:
        payloads = []
        for _ in range(900):
            json_bytes = json.dumps(
                self.message(), ensure_ascii=self.random() < 0.3
            ).encode()
            invalid_utf8 = json_bytes[:12] + b"\xff" + json_bytes[12:]
            payloads.append(
                self.choice(
                    [json_bytes] * 17
                    + [invalid_utf8, self.choice(MALFORMED_PAYLOADS), *payloads[-9:-8]]
                )
            )
        return [
            (seq * 3, "telemetry", payload, self.moment())
            for seq, payload in enumerate(payloads)
        ]

    def message(self) -> dict:
        ts = self.moment()
        ts_str = f"{ts.year}-{ts.month}-{ts.day}T{ts.hour}:{ts.minute}:{ts.second}"
        sensor_id = self.choice(
            [self.sensor()] * 6
            + [f"new{self.randrange(12)}", "x" * 36, "x" * 37, None, 7]
        )
        gateway_id = self.choice(
            GATEWAY_IDS + [f"gw{self.randrange(9)}"] * 4 + ["é" * 36, "y" * 37, None]
        )
        data = self.choice([self.number(), self.number(), 23, 0.25, True, {"v": 3}])
        gateway = self.choice(
            [
                {
                    "uuid": gateway_id,
                    "name": self.choice([*SENSOR_NAMES, "n" * 255, "n" * 256]),
                }
            ]
            * 9
            + ["g1", [1]]
        )
        devices = self.choice(
            [[self.device() for _ in range(self.randrange(4))]] * 9
            + [None, "none", {"uuid": "s1"}]
        )
        if self.random() < 0.2:
            fields = self.choice(
                [
                    {"type": "collect", "uuid_sensor": sensor_id, "data": data},
                    {"type": "log", "uuid_gateway": gateway_id, "data": data},
                    {"type": "log", "uuid_gateway": gateway_id, "gateway": gateway},
                    {"type": "configuration", "gateway": gateway, "sensors": devices},
                ]
            )
            return fields | {"date": self.maybe(ts_str.replace("T", " "))}
        ts_suffix = self.choice(
            ["", ".5Z", "Z", "-03:00", "+1", ".x"] * 3 + [" ", "0x"]
        )
        return {
            "type": self.choice(
                ["publication"] * 9
                + ["identification"] * 4
                + ["log"] * 3
                + ["Log", None, 5]
            ),
            "uuid": sensor_id,
            "data": data,
            "gathered_at": self.choice(
                [ts_str + ts_suffix] * 20
                + ["2023-2-29T1:1:1", "2024-3-4T12:5", 17, None]
            ),
            "gateway": gateway,
            "devices": devices,
            "tries": self.choice([1, 1, 2, "3", 1.5, "many", None]),
            "git": self.choice(
                [
                    None,
                    None,
                    "x",
                    {"token": self.choice(["", "made-up-1", "made-up-2", None])},
                ]
            ),
            "broker_mqtt": self.choice(
                [None, None, {"pass": f"made-up-{self.randrange(40)}"}]
            ),
        }

    def device(self):
        sensor_id = self.choice(
            [self.choice(SENSOR_IDS[4:])] * 3
            + [f"new{self.randrange(6, 150)}"] * 9
            + [None, "z" * 37]
        )
        entry = {
            "uuid": sensor_id,
            "name": self.choice(SENSOR_NAMES * 4 + ["n" * 256, 5]),
            "driver": self.choice(DRIVERS),
            "status": self.choice([True, True, "true", False, None, "on"]),
            "operation_time": self.choice(
                [{"period": p} for p in (600, 600, "60", 0, -5, 1.5, 2**63)] + [None, 3]
            ),
        }
        return self.choice([entry] * 12 + [None, 4, "probe", []])
