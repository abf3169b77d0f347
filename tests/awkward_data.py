"""Small synthetic test tables covering the edge cases their schemas allow.

The data is skewed: a third of the rows share a symbol, timestamp or volume, or duplicate a single record. Volumes can
be negative, timestamps fall on and around window boundaries, events arrive out of order, and the feeds and CSV lines
are deliberately corrupted. Volumes are multiples of 0.25, so that floating-point sums and their ties are exact.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tickloom.functions.times import HOUR, MICROSECOND, MINUTE, SECOND, floor_datetime
from tickloom.queries.defaults import CLOCK, UTC_CLOCK

SYMBOLS = [
    "ETHUSDT",
    "ETHUSDT ",
    "ethusdt",
    "XBTUSD",
    "",
    "A,\"B'\\",
    "霧兎USDT",
    "ＡUSD",
    "\U0001d538USD",
    "É",
    "É",
]
RARE_SYMBOLS = [f"DATED{i}" for i in range(60)]
UNPARSEABLE_VOLUMES = ["1,234.50", "NaN", " 1", "1d", "0x1"]


class _EdgeCaseGenerator(Random):
    def third(self, hot_value, default):
        return hot_value if self.random() < 1 / 3 else default

    def sometimes(self, value, *edge_values):
        return self.choice(edge_values) if self.random() < 0.06 else value

    def symbol(self) -> str:
        return self.third("XBTUSDT", self.choice(self.third(RARE_SYMBOLS, SYMBOLS)))

    def volume(self) -> float:
        base_volume = round(self.lognormvariate(4, 2) * 4) / 4
        return self.third(
            100.0, self.sometimes(base_volume, 0.0, -1.0, -base_volume - 0.25, 1e6)
        )

    def price(self) -> float | None:
        return self.sometimes(1000 + self.randrange(-40, 40) / 8, None, 0.0, -2.5)

    def time(self, now: datetime) -> datetime:
        step, num_steps = self.choice(
            [(HOUR, 110), (MINUTE, 130), (SECOND, 320), (SECOND / 10, 900)]
        )
        start = self.choice(
            [now, floor_datetime(now, HOUR), floor_datetime(now, MINUTE)]
        )
        event_time = (
            start
            - step * self.randrange(-3, num_steps)
            + MICROSECOND * self.choice([0, 0, 0, 0, 1, -1])
        )
        return self.third(now - HOUR, event_time)

    def arrival(self, event_time: datetime) -> datetime:
        delay = self.third(
            self.choice([-30, -5, 0, 5, 10, 12, 20, 4000]), self.choice([0.05, 0.1])
        )
        return event_time + timedelta(seconds=delay)

    def with_copies(self, rows: list) -> list:
        rows = (
            rows + self.choices(rows, k=len(rows) // 20) + [rows[0]] * (len(rows) // 2)
        )
        return self.sample(rows, len(rows))

    def trade_tick(self, seq: int) -> dict:
        event_time = self.time(UTC_CLOCK)
        return {
            "seq": seq,
            "received_at": self.arrival(event_time),
            "trade_time": self.sometimes(event_time, None),
            "symbol": self.sometimes(self.symbol(), None),
            "side": self.choice(["Buy", "Sell", "buy", None]),
            "price": self.price(),
            "trade_id": self.sometimes(f"t{self.randrange(1200)}", None, "", "0"),
            "home_notional": self.sometimes(self.volume(), None),
            "foreign_notional": self.sometimes(self.volume(), None),
        }

    def quote_tick(self, seq: int) -> tuple:
        event_time = self.time(UTC_CLOCK)
        bid_size, ask_size = (
            self.sometimes(self.randrange(1, 9), None, 0, 2**63 - 1) for _ in range(2)
        )
        symbol = self.sometimes(self.symbol(), None)
        timestamps = self.arrival(event_time), self.sometimes(event_time, None)
        return seq, *timestamps, symbol, bid_size, self.price(), self.price(), ask_size

    def element(self) -> object:
        timestamp = self.time(UTC_CLOCK).isoformat() + self.sometimes(
            "Z", "+02:00", " later"
        )
        fields = {
            "timestamp": self.sometimes(
                timestamp, "2024-02-30T00:00:00.000Z", "2024", 1730000000
            ),
            "symbol": self.symbol(),
            "trdMatchID": f"t{self.randrange(1300, 1900)}",
            "size": self.sometimes(3, 2**40, "3", "unknown", True),
            "foreignNotional": self.sometimes(
                self.volume(), "12.5", "unknown", "NaN", [1], 7
            ),
            "bidPrice": self.sometimes(self.price(), "unknown", {"value": 1}),
            "askPrice": self.price(),
            "origin": {"symbol": "XBTUSDT"},
        }
        record = {
            key: self.sometimes(value, None)
            for key, value in fields.items()
            if self.random() > 0.03
        }
        return self.sometimes(record, None, {}, 5, "text", [record])

    def payload(self, channel: str) -> str | None:
        fields = [
            ("table", self.sometimes(channel, "funding", None)),
            (
                "action",
                self.third(
                    self.choice(["partial", "Partial", "update", "insert ", None, 1]),
                    "insert",
                ),
            ),
            (
                "data",
                self.sometimes(
                    [self.element() for _ in range(self.randrange(5))],
                    None,
                    "text",
                    self.element(),
                ),
            ),
            ("request", {"action": "insert"}),
        ]
        message = dict(
            field for field in self.sample(fields, len(fields)) if self.random() > 0.03
        )
        text = json.dumps(
            message, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        truncated = [text[:-1], text[: len(text) // 2]]
        malformed = [
            None,
            "",
            "pong",
            "null",
            *truncated,
            f"[{text}]",
            f"{text} x",
            f"{text},{text}",
        ]
        return (
            self.choice(malformed)
            if self.random() < 0.15
            else self.sometimes(text, f" {text}\n")
        )

    def csv_line(self) -> str:
        event_time = self.time(CLOCK)
        timestamp = self.choice(
            [str(event_time), event_time.isoformat(), f"{event_time:%m/%d/%Y %H:%M:%S}"]
        )
        fields = [
            self.sometimes(f"t{self.randrange(200)}", ""),
            self.symbol(),
            self.sometimes(
                self.choice(["{}", "{:.9E}"]).format(self.volume()),
                "",
                *UNPARSEABLE_VOLUMES,
            ),
            self.sometimes(
                timestamp,
                "",
                "2024-02-30 10:00:00",
                "2024-10-28",
                "13/01/2024 10:00:00",
                f"{timestamp}Z",
            ),
        ]
        fields = self.sometimes(
            fields, fields[:3], [*fields, ""], [*fields, "more"], [" "], []
        )
        escaped = (text.replace('"', '""') for text in fields)
        quoted = (
            f'"{text}"' if "," in text else self.sometimes(text, f'"{text}"')
            for text in escaped
        )
        return ",".join(quoted)

    def request(self, request_id: int) -> tuple:
        return (
            request_id,
            self.time(CLOCK) + self.choice([0, 1]) * HOUR,
            self.choice(
                [
                    "current_price",
                    "transactions_in_last_n_min",
                    "top_n_highest_volumes",
                    "Current_Price",
                ]
            ),
            self.sometimes(self.symbol(), None, "unknown"),
            self.choice([None, -1, 0, 1, 5, 60, 2**31 - 1]),
            None,
            self.choice([None, -1, 0, 1, 2, 3, 3, 5, 2**31 - 1]),
        )


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table in a data directory, keyed by table name."""
    gen = _EdgeCaseGenerator(seed)
    hot_ts = UTC_CLOCK - HOUR
    duplicate_trade = {
        "seq": -999,
        "received_at": hot_ts,
        "trade_time": hot_ts,
        "symbol": "XBTUSDT",
        "price": 1000.0,
    }
    duplicate_quote = (-999, hot_ts, hot_ts, "XBTUSDT", 1, 1000.0, 1000.5, 2)
    lines = ["trade_id,symbol,trade_volume,currenttimestamp"]
    lines += gen.with_copies(
        [f"t1,XBTUSDT,100,{hot_ts}", *(gen.csv_line() for _ in range(400))]
    )
    return {
        "historical_trades": [
            (f"t{n}", gen.symbol(), gen.volume(), gen.time(CLOCK)) for n in range(1500)
        ],
        "symbol_stats_last_hour": [
            (
                n,
                gen.symbol(),
                gen.randrange(-2, 9),
                gen.volume(),
                floor_datetime(gen.time(CLOCK), HOUR),
            )
            for n in gen.sample(range(-300, 900), 600)
        ],
        "current_price": [
            (symbol, gen.price(), gen.price(), gen.sometimes(gen.time(CLOCK), None))
            for symbol in ["XBTUSDT", *SYMBOLS[1:], *RARE_SYMBOLS[::2]]
        ],
        "trade_feed": [
            (n, gen.time(UTC_CLOCK), gen.payload("trade"))
            for n in gen.sample(range(-200, 900), 400)
        ],
        "quote_feed": [
            (n, gen.time(UTC_CLOCK), gen.payload("quote"))
            for n in gen.sample(range(-200, 900), 400)
        ],
        "trade_ticks": gen.with_copies(
            [
                duplicate_trade | {"trade_id": "copied", "foreign_notional": 5.0},
                *map(gen.trade_tick, range(-100, 900)),
            ]
        ),
        "quote_ticks": gen.with_copies(
            [duplicate_quote, *map(gen.quote_tick, range(-100, 1900))]
        ),
        "trade_csv_lines": [(n, "trades.csv", line) for n, line in enumerate(lines)],
        "api_requests": [gen.request(n) for n in range(600)],
    }
